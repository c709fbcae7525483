"""Catching the play archive up with the play topic after the archiver was down."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle import workspace
from riffle.plans.repair import FACTS, earliest_known
from riffle.sources.tables import read_history, read_table
from riffle.streaming.plays import play_fields


def missing_plays(messages: DataFrame, archive: DataFrame) -> DataFrame:
    """One row for each play among the topic's ``messages`` whose id no row of ``archive`` has.

    A play is sent many times. Each field takes its first known value, so sending
    a play again only fills gaps. Messages without a play id are left out, since
    they cannot be told apart as plays.
    """
    sent = play_fields(messages).where("_valid AND play_id IS NOT NULL")
    archived = archive.where("play_id IS NOT NULL").select("play_id").distinct()
    order = ["timestamp", "partition", "offset"]
    # Grouped first: a row per play meets the archive, not one per message.
    plays = sent.groupBy("play_id").agg(
        *earliest_known(FACTS, order), F.min("timestamp").alias("sent_at"), F.count("*").alias("messages")
    )
    return plays.join(archived, "play_id", "left_anti")


def backfill_play_archive(spark: SparkSession, base: str, archive: str | None = None) -> DataFrame:
    """Adds every play that the topic still holds and the archive lacks, and returns these plays.

    They are appended to the folder ``archive`` in the archive's own columns (by
    default to a new one, to be read together with the archive), with the time
    they were sent as their ``timestamp``. Rows that are there already stay as they are.
    """
    history = read_history(spark, base)
    found = workspace.fresh(spark, "tables", "missing-plays")
    missing_plays(read_table(spark, base, "play_feed"), history).write.parquet(found)
    plays = spark.read.parquet(found)
    rows = plays.withColumnRenamed("sent_at", "timestamp").select(*history.columns)
    rows.write.mode("append").parquet(archive or workspace.fresh(spark, "tables", "archive-additions"))
    return plays.select("play_id", *FACTS, "sent_at", "messages")
