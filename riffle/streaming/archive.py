"""Archive the play topic: decode, stamp ingest time, append to Parquet, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle import workspace
from riffle.streaming.io import TopicSource, replay, read_batches, read_stream, run_to_end, write_batch
from riffle.streaming.plays import ARCHIVE_COLUMNS, play_fields

QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)


def start_archive(
    spark: SparkSession, source: TopicSource, archive: str, quarantine: str, checkpoint: str, trigger=None
):
    """Start the archiver.  ``ingest_time`` is the batch's processing time, fixed by the checkpoint."""
    plays = play_fields(read_stream(spark, source)).withColumn("ingest_time", F.current_timestamp())

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            write_batch(df.where("_valid").select(*ARCHIVE_COLUMNS, "ingest_time"), archive, batch_id)
            bad = df.where(~F.col("_valid")).select("partition", "offset", "timestamp", F.col("_text").alias("value"))
            write_batch(bad, quarantine, batch_id)
        finally:
            df.unpersist()

    return (
        plays.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def archive_schema(spark: SparkSession) -> T.StructType:
    return T.StructType(
        [
            T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
            *[T.StructField(c, T.StringType()) for c in ["track_id", "track_name", "artist_name", "album_image"]],
            *[T.StructField(c, T.DoubleType()) for c in ARCHIVE_COLUMNS[6:16]],
            T.StructField("user_id", T.LongType()), T.StructField("play_id", T.LongType()),
            T.StructField("played_at", T.TimestampType()), T.StructField("ingest_time", T.TimestampType()),
        ]
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    return read_batches(spark, archive, archive_schema(spark)).drop("batch")


def archive_play_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the archiver over the whole play topic and return the archive it wrote."""
    run = workspace.fresh(spark, "streams", "archive_play_stream")
    run_to_end(
        start_archive(
            spark, replay(spark, base, "play_feed"), f"{run}/archive", f"{run}/quarantine", f"{run}/checkpoint"
        )
    )
    return read_archive(spark, f"{run}/archive")
