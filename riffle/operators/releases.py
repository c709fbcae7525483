"""Which stored model is in service.

Models and their indexes are stored under versions that never change. A release
log beside them names the version in service: each release is one small file
with a higher number, so all readers switch in one step. A job looks the version
up once, when it starts, and keeps it to its end.
"""

from __future__ import annotations

from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle import workspace
from riffle.operators.model import TrackModel, load_model


def latest_release(spark: SparkSession, releases: str) -> tuple[int, str] | None:
    """Number and model version of the latest release in the log, or None before the first."""
    try:
        log = spark.read.text(releases)
        row = log.agg(F.max("release"), F.max_by("value", "release")).first()
    except AnalysisException:
        return None
    return None if row[0] is None else (int(row[0]), row[1])


def put_in_service(spark: SparkSession, releases: str, model: TrackModel) -> None:
    """Switch all readers of the log to ``model``. Earlier releases stay in the log."""
    latest = latest_release(spark, releases)
    for number in count(latest[0] + 1 if latest else 1):
        try:
            line = spark.createDataFrame([(model.version,)], "value string").coalesce(1)
            line.write.mode("errorifexists").text(f"{releases}/release={number}")
            return
        except AnalysisException:
            continue  # another run has taken this number


def model_in_service(spark: SparkSession, releases: str) -> tuple[TrackModel, DataFrame]:
    """The released model and its index."""
    latest = latest_release(spark, releases)
    found = latest and load_model(spark, workspace.path(spark, "models", latest[1]))
    if not found:
        raise LookupError(f"no model is in service at {releases}")
    return found
