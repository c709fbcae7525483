"""Decoding the play topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions import json as J
from riffle.functions.vector import all_finite
from riffle.operators.messages import decoded
from riffle.schema import FEATURES, PLAY_FIELDS_INTEGER, PLAY_FIELDS_NUMBER

ARCHIVE_COLUMNS = [
    "partition", "offset", "track_id", "track_name", "artist_name", "album_image", "mode", *FEATURES,
    "user_id", "play_id", "played_at",
]


def play_fields(messages: DataFrame) -> DataFrame:
    """Every message with its typed play fields and ``_valid`` (a JSON object with a string track_id)."""
    spec = dict(
        strings=["track_id", "track_name", "artist_name", "artist", "album_image", "played_at"],
        numbers=PLAY_FIELDS_NUMBER,
        integers=PLAY_FIELDS_INTEGER,
    )
    d = decoded(messages, J.field_schema(**spec))
    d = J.evaluate_once(
        d.select("partition", "offset", "timestamp", "_text", "_obj", "_p", "_v"),
        J.typed_fields(F.col("_p"), F.col("_v"), **spec),
    ).drop("_p", "_v")
    return d.select(
        "partition", "offset", "timestamp", "_text",
        (F.col("_obj") & F.col("track_id").isNotNull()).alias("_valid"),
        "track_id", "track_name",
        F.coalesce("artist_name", "artist").alias("artist_name"),
        "album_image", "mode", *FEATURES, "user_id", "play_id",
        F.col("played_at").try_cast("timestamp").alias("played_at"),
    )


def scorable(plays: DataFrame) -> DataFrame:
    """Valid plays whose nine features are finite numbers."""
    return plays.where(F.col("_valid") & all_finite([F.col(f) for f in FEATURES]))
