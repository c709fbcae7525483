"""Taste profile per 10-second window of the play topic (and per listener)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle import workspace
from riffle.functions.json import to_json_message
from riffle.operators.profile import feature_mean
from riffle.operators.sinks import TopicSink
from riffle.schema import FEATURES
from riffle.streaming.io import TopicSource, latest_batch_rows, publish_batch, read_batches, replay, read_stream, run_to_end, write_batch
from riffle.streaming.plays import play_fields

WINDOW = "10 seconds"
PROFILE_TOPIC = "characteristic"


def window_profiles(messages: DataFrame, by_listener: bool = False, late_limit: str | None = None) -> DataFrame:
    """Streaming means per epoch-aligned window of broker time (and listener).

    By default there is no watermark: a late message still updates its own
    window, and the update-mode output republishes that window; the state
    keeps one small row per window.  ``late_limit`` (for example
    ``"1 day"``) sets a watermark instead, so windows older than that are
    dropped from the state and messages later than that are ignored.
    """
    if late_limit:
        messages = messages.withWatermark("timestamp", late_limit)
    plays = play_fields(messages).where("_valid")
    keys = [F.window("timestamp", WINDOW).alias("w")]
    if by_listener:
        plays = plays.where(F.col("user_id").isNotNull())
        keys.append(F.col("user_id"))
    return plays.groupBy(*keys).agg(*[feature_mean(f) for f in FEATURES])


def start_profiles(
    spark: SparkSession, source: TopicSource, results: str, topic: TopicSink, checkpoint: str,
    by_listener: bool = False, trigger=None, late_limit: str | None = None,
):
    listener = ["user_id"] if by_listener else []
    agg = window_profiles(read_stream(spark, source), by_listener, late_limit)

    def write(df: DataFrame, batch_id: int) -> None:
        out = df.select(F.col("w.start").alias("window_start"), *listener, F.lit(0.0).alias("index"), *FEATURES)
        write_batch(out, results, batch_id)
        written = spark.read.parquet(f"{results}/batch={batch_id}")
        # A late play changes its window. The window's start lets a consumer replace what was published before.
        message = to_json_message("window_start", "index", *FEATURES, *listener)
        publish_batch(written.select(message.alias("value")), topic, batch_id)

    return (
        agg.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def profile_schema(by_listener: bool) -> T.StructType:
    return T.StructType(
        [T.StructField("window_start", T.TimestampType())]
        + ([T.StructField("user_id", T.LongType())] if by_listener else [])
        + [T.StructField("index", T.DoubleType())]
        + [T.StructField(f, T.DoubleType()) for f in FEATURES]
    )


def read_profiles(spark: SparkSession, results: str, by_listener: bool) -> DataFrame:
    """The current profile of every window: the latest update each window received."""
    key = ["window_start", *(["user_id"] if by_listener else [])]
    rows = read_batches(spark, results, profile_schema(by_listener))
    return latest_batch_rows(rows, key).drop("batch")


def _run(spark: SparkSession, base: str, by_listener: bool, name: str) -> DataFrame:
    run = workspace.fresh(spark, "streams", name)
    topic = TopicSink(topic=PROFILE_TOPIC, path=f"{run}/topic")
    run_to_end(start_profiles(spark, replay(spark, base, "play_feed"), f"{run}/results", topic,
                              f"{run}/checkpoint", by_listener))
    return read_profiles(spark, f"{run}/results", by_listener)


def stream_taste_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean raw features per 10-second window of the play topic, published per window."""
    return _run(spark, base, False, "stream_taste_profile")


def stream_taste_profile_by_listener(spark: SparkSession, base: str) -> DataFrame:
    """Mean raw features per 10-second window and listener, published per listener and window."""
    return _run(spark, base, True, "stream_taste_profile_by_listener")
