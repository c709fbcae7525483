"""Serving views rebuilt from the result topics: recommendation feeds and radar profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.feeds import (
    FEED_TTL_SECONDS,
    feed_entries,
    feed_sessions,
    latest_profiles,
    latest_time,
    live_feeds,
)
from riffle import workspace
from riffle.schema import RADAR_FIELDS
from riffle.sources.tables import read_table


def recommendation_feed_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every past feed: all sessions of all listeners, entries grouped by seed title."""
    entries = _fixed(feed_entries(read_table(spark, base, "rec_feed")))
    return feed_sessions(entries).select(
        "user_id", "session_start", "session_end", "key", "seed_seq", "entry_seq", "name", "distance"
    )


def _fixed(df: DataFrame) -> DataFrame:
    """Decode a topic once: the result is read by several later steps."""
    workspace.shared_root(df.sparkSession)
    return df.checkpoint()


def _now(messages: DataFrame):
    return latest_time(messages).first()["_now"]


def live_recommendation_feed(messages: DataFrame, now=None) -> DataFrame:
    """Entries of each live listener's current feed, as of ``now`` (default: the topic's latest time)."""
    now = now if now is not None else _now(messages)
    entries = feed_entries(messages)
    if now is None:
        return feed_sessions(entries).limit(0)
    return live_feeds(entries, now)


def serve_recommendation_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each live listener's dashboard: five newest seed titles with their first five entries."""
    feed = live_recommendation_feed(read_table(spark, base, "rec_feed"))
    seed_rank = (F.col("seeds") - F.col("seed_seq") + 1).cast("int")
    return feed.where((seed_rank <= 5) & (F.col("entry_seq") <= 5)).select(
        "user_id",
        seed_rank.alias("seed_rank"),
        "key",
        F.col("entry_seq").alias("entry_rank"),
        "name",
        "distance",
    )


def radar_profile(messages: DataFrame, now=None, ttl_seconds: int = FEED_TTL_SECONDS) -> DataFrame:
    """Six radar axes per listener: live state values, zeros when idle or missing."""
    now = now if now is not None else _now(messages)
    live = F.col("last_seen") >= F.lit(now) - F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    axes = [
        F.struct(F.lit(i).alias("axis"), F.lit(f).alias("field"), F.coalesce(F.when(live, F.col(f)), F.lit(0.0)).alias("value"))
        for i, f in enumerate(RADAR_FIELDS, 1)
    ]
    return latest_profiles(messages, RADAR_FIELDS).select("user_id", F.inline(F.array(*axes)))


def serve_radar_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each listener's six-axis radar profile; zeros when it has been idle for ten minutes."""
    return radar_profile(read_table(spark, base, "profile_feed"))
