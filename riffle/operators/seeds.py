"""Seeds of a recommendation: valid plays, scaled, with one chosen per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.operators.model import valid_rows
from riffle.operators.scaling import VEC, scaled_columns
from riffle.operators.search import pick_one
from riffle.schema import FEATURES


def scaled_plays(plays: DataFrame, scales: Sequence[float]) -> DataFrame:
    """Plays with a track id and nine finite features, scaled with training-time scales."""
    return valid_rows(plays).select("*", *scaled_columns(scales))


def archive_identity() -> list[Column]:
    """What tells one archived play row from another, for seed drawing."""
    return [F.col("play_id"), F.unix_micros(F.col("timestamp")), F.col("track_id")]


SEED_COLUMNS = ["track_id", "track_name", *FEATURES]


def choose_seeds(
    plays: DataFrame, by: Sequence[str], scales: Sequence[float], identity: Sequence[Column] | None = None, salt: str = "seed"
) -> DataFrame:
    """One valid play per group (``by`` empty: one for everything), as seed_track_id, key and s0..s8.

    Only the chosen plays are scaled, so the others are shuffled without s0..s8.
    """
    picked = pick_one(valid_rows(plays), by, identity or archive_identity(), salt=salt, columns=SEED_COLUMNS)
    return scaled_plays(picked, scales).select(
        *by, F.col("track_id").alias("seed_track_id"), F.col("track_name").alias("key"), *FEATURES, *VEC
    )


def seed_token_sql(salt: str = "seed") -> str:
    """The seed ranking token in SQL (DuckDB), equal to ``seed_token``'s."""
    text = (
        f"'{salt}:' || coalesce(CAST(play_id AS VARCHAR), '') || ':' || "
        "coalesce(CAST(epoch_us(timestamp) AS VARCHAR), '') || ':' || coalesce(track_id, '')"
    )
    return f"CAST(('0x' || left(md5({text}), 15)) AS BIGINT)"


def conform_plays(plays: DataFrame) -> DataFrame:
    """Play rows in the catalog's naming: ``name`` for the title, ``artists`` as an array of names."""
    artists = F.when(F.col("artist_name").isNull(), F.array().cast("array<string>")).otherwise(
        F.array(F.col("artist_name"))
    )
    return plays.withColumnsRenamed({"track_name": "name"}).withColumn("artists", artists).drop("artist_name")


def drop_metadata(plays: DataFrame) -> DataFrame:
    """Plays without the columns the model does not use; absent columns are ignored."""
    return plays.drop("track_id", "album_image", "timestamp", "mode")
