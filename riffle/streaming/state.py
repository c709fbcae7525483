"""Serving state kept from the result topics: recommendation feeds and taste profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle import workspace
from riffle.operators.feeds import ORDER, feed_entries, live_feeds, profile_updates
from riffle.streaming.io import TopicSource, replay, latest_batch_rows, read_batches, read_stream, run_to_end, write_batch

ENTRY = T.StructType(
    [
        T.StructField("user_id", T.LongType()), T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("distance", T.LongType()),
    ]
)
CLOCK = T.StructType([T.StructField("now", T.TimestampType())])


def start_feed_log(spark: SparkSession, source: TopicSource, entries: str, clock: str, checkpoint: str, trigger=None):
    """Append the valid entries of the recommendations topic, and the topic's clock, per batch.

    Empty, unparseable and incomplete messages are skipped; the checkpoint
    keeps the offsets, so a restart adds no entry twice.
    """
    messages = read_stream(spark, source)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch(feed_entries(df), entries, batch_id)
            write_batch(df.agg(F.max("timestamp").alias("now")), clock, batch_id)
        finally:
            df.unpersist()

    return (
        messages.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_feed_state(spark: SparkSession, entries: str, clock: str, ttl_seconds: int = 600) -> DataFrame:
    """Each live listener's feed; listeners idle for ``ttl_seconds`` before the clock have expired."""
    now = read_batches(spark, clock, CLOCK).agg(F.max("now")).first()[0]
    log = read_batches(spark, entries, ENTRY).drop("batch")
    if now is None:
        return log.select("user_id", "key", F.lit(0).alias("seed_seq"), F.lit(0).alias("entry_seq"),
                          "name", "distance").limit(0)
    return live_feeds(log, now, ttl_seconds).select("user_id", "key", "seed_seq", "entry_seq", "name", "distance")


def recommendation_feed_state(spark: SparkSession, base: str) -> DataFrame:
    """Replay the recommendations topic from its earliest offsets and return the live feeds."""
    run = workspace.fresh(spark, "streams", "recommendation_feed_state")
    run_to_end(start_feed_log(spark, replay(spark, base, "rec_feed"), f"{run}/entries", f"{run}/clock",
                              f"{run}/checkpoint"))
    return read_feed_state(spark, f"{run}/entries", f"{run}/clock")


PROFILE_STATE = T.StructType(
    [
        T.StructField("user_id", T.LongType()), T.StructField("field", T.StringType()),
        T.StructField("value", T.DoubleType()), T.StructField("updated_at", T.TimestampType()),
    ]
)


def start_profile_state(spark: SparkSession, source: TopicSource, results: str, checkpoint: str, trigger=None):
    """Merge profile messages into per-listener, per-field state (update mode, checkpointed).

    A field's state is its value in the latest message carrying it as a
    number; the row with a null field tracks the listener's last message.
    """
    updates = profile_updates(read_stream(spark, source))
    order = F.struct(*ORDER)
    state = updates.groupBy("user_id", "field").agg(F.max_by(F.struct("value", "timestamp"), order).alias("s"))

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(
            df.select("user_id", "field", F.col("s.value").alias("value"), F.col("s.timestamp").alias("updated_at")),
            results,
            batch_id,
        )

    return (
        state.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_profile_state(spark: SparkSession, results: str) -> DataFrame:
    rows = latest_batch_rows(read_batches(spark, results, PROFILE_STATE), ["user_id", "field"]).drop("batch")
    seen = rows.where(F.col("field").isNull()).select(F.col("user_id").alias("_u"), F.col("updated_at").alias("last_seen"))
    vals = rows.where(F.col("field").isNotNull())
    return vals.join(seen, vals["user_id"].eqNullSafe(seen["_u"]), "left").select(
        "user_id", "field", "value", "updated_at", "last_seen"
    )


def profile_state(spark: SparkSession, base: str) -> DataFrame:
    """Replay the profile topic and return every listener's merged taste profile."""
    run = workspace.fresh(spark, "streams", "profile_state")
    run_to_end(start_profile_state(spark, replay(spark, base, "profile_feed"), f"{run}/results",
                                   f"{run}/checkpoint"))
    return read_profile_state(spark, f"{run}/results")
