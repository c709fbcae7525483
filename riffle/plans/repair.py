"""Rebuilding the play archive with one row per actual play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.sinks import materialize
from riffle.plans.catalog import CATALOG_DISPLAY_FIELDS_SQL, LATEST_TRACK_FEATURES_SQL, catalog_display_fields, latest_track_features
from riffle.schema import FEATURES
from riffle.sources.tables import read_history

NUMBERS = ["mode", *FEATURES]
FACTS = ["user_id", "played_at", "track_id", "track_name", "artist_name", "album_image", *NUMBERS]


def earliest_known(columns: list[str], order: list[str]) -> list[Column]:
    """Aggregates that take each column's first known value by ``order``, and the smallest one on ties. NaN is not known."""
    known = {c: F.col(c).isNotNull() & ~F.isnan(c) if c in NUMBERS else F.col(c).isNotNull() for c in columns}
    return [F.min(F.when(known[c], F.struct(*order, c)))[c].alias(c) for c in columns]


def repair_play_archive(spark: SparkSession, base: str) -> DataFrame:
    """One row per play id, however often the play was resent or archived again.

    Each column takes the play's earliest known value, and the smallest one on
    ties. Artists and features that no copy has come from the catalog and the
    feature lookups. The result is written as a new table. Rows without a play id
    cannot be told apart as plays; they are written to a table of their own.
    """
    history = read_history(spark, base)
    materialize(history.where("play_id IS NULL"), "plays-without-id")

    plays = history.where("play_id IS NOT NULL").groupBy("play_id").agg(
        *earliest_known(FACTS, ["timestamp"]), F.min("timestamp").alias("archived_at"), F.count(F.lit(1)).alias("copies")
    )

    artists = catalog_display_fields(spark, base).select(F.col("id").alias("_artist_of"), "primary_artist")
    features = latest_track_features(spark, base).select(
        F.col("id").alias("_features_of"), *[F.nanvl(c, F.lit(None).cast("double")).alias("_" + c) for c in NUMBERS]
    )
    found = plays.join(artists, F.col("track_id") == F.col("_artist_of"), "left").join(
        features, F.col("track_id") == F.col("_features_of"), "left"
    )
    spare = {"artist_name": "primary_artist"} | {c: "_" + c for c in NUMBERS}
    filled = [F.coalesce(c, spare[c]).alias(c) if c in spare else F.col(c) for c in FACTS]
    return materialize(found.select("play_id", *filled, "archived_at", "copies"), "repaired-plays")


def _earliest_sql(column: str) -> str:
    known = f"{column} IS NOT NULL" + (f" AND NOT isnan({column})" if column in NUMBERS else "")
    return f"min(CASE WHEN {known} THEN {{'at': timestamp, 'value': {column}}} END).value AS {column}"


def _filled_sql(column: str) -> str:
    if column in NUMBERS:
        return f"coalesce(p.{column}, CASE WHEN NOT isnan(f.{column}) THEN f.{column} END) AS {column}"
    return f"coalesce(p.{column}, a.primary_artist) AS {column}" if column == "artist_name" else f"p.{column}"


REPAIR_PLAY_ARCHIVE_SQL = f"""
WITH plays AS (
  SELECT play_id, {", ".join(map(_earliest_sql, FACTS))}, min(timestamp) AS archived_at, count(*) AS copies
  FROM play_history WHERE play_id IS NOT NULL GROUP BY play_id
)
SELECT p.play_id, {", ".join(map(_filled_sql, FACTS))}, p.archived_at, p.copies
FROM plays p
LEFT JOIN ({CATALOG_DISPLAY_FIELDS_SQL}) a ON a.id = p.track_id
LEFT JOIN ({LATEST_TRACK_FEATURES_SQL}) f ON f.id = p.track_id
"""
