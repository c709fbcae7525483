"""Recommendation feeds and taste-profile state rebuilt from their topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle import workspace
from riffle.functions import json as J
from riffle.operators.messages import decoded
from riffle.operators.sessions import number_in_groups, sessionize
from riffle.schema import FEATURES

ORDER = ["timestamp", "partition", "offset"]
FEED_TTL_SECONDS = 600


def feed_entries(messages: DataFrame) -> DataFrame:
    """Valid feed entries: JSON objects with string name, integer distance and string key.

    The listener is the integer user_id, else one shared null group.
    """
    spec = dict(strings=["name", "key"], integers=["distance", "user_id"])
    d = decoded(messages, J.field_schema(**spec)).where(F.col("_obj"))
    e = J.evaluate_once(d.select(*ORDER, "_p", "_v"), J.typed_fields(F.col("_p"), F.col("_v"), **spec))
    return e.where(F.col("name").isNotNull() & F.col("key").isNotNull() & F.col("distance").isNotNull()).select(
        "user_id", *ORDER, "key", "name", "distance"
    )


def feed_sessions(entries: DataFrame, ttl_seconds: int = FEED_TTL_SECONDS) -> DataFrame:
    """Every entry with its session, seed order and arrival order within its key.

    Columns: user_id, session_start, session_end, key, seed_seq, entry_seq,
    name, distance, seeds (the session's number of keys), plus the order columns.
    """
    return numbered_entries(sessionize(entries, "user_id", "timestamp", ttl_seconds))


def numbered_entries(sessions: DataFrame) -> DataFrame:
    """Add the order of each key's first entry in its session, and of the entries with that key."""
    workspace.shared_root(sessions.sparkSession)
    session = ["user_id", "session_start"]
    s = number_in_groups(sessions, [*session, "key"], ORDER, "entry_seq").checkpoint()
    firsts = number_in_groups(s.where("entry_seq = 1").select(*session, "key", *ORDER), session, ORDER, "seed_seq", total="seeds")
    firsts = firsts.select(F.col("user_id").alias("_u"), F.col("session_start").alias("_s"), F.col("key").alias("_k"), "seed_seq", "seeds")
    same = F.col("user_id").eqNullSafe(F.col("_u")) & (F.col("session_start") == F.col("_s")) & (F.col("key") == F.col("_k"))
    return s.join(firsts, same).select(
        *session, "session_end", "key", "seed_seq", "entry_seq", "name", "distance", "seeds", *ORDER
    )


def latest_time(messages: DataFrame) -> DataFrame:
    """One row: the latest broker timestamp of any message (the state's clock)."""
    return messages.agg(F.max("timestamp").alias("_now"))


def live_feeds(
    entries: DataFrame, now, ttl_seconds: int = FEED_TTL_SECONDS, lookback_seconds: int = 3600
) -> DataFrame:
    """Entries of each live listener's last session, as of ``now`` (a timestamp).

    A listener is live when its last entry is at most ``ttl_seconds`` before
    ``now``. Only the last ``lookback_seconds`` (at least ``ttl_seconds``) are read at first. A session that
    starts within ``ttl_seconds`` of that window's start may reach further back,
    so its listener is looked up again in a window four times as long. The
    filter on time reaches the scan, so older messages aren't even decoded.
    """
    workspace.shared_root(entries.sparkSession)
    ttl = F.expr(f"INTERVAL {int(ttl_seconds)} SECONDS")
    settled, pending, span = [], None, int(max(lookback_seconds, ttl_seconds))
    while True:
        since = F.lit(now) - F.expr(f"INTERVAL {span} SECONDS")
        recent = entries.where(F.col("timestamp") >= since)
        if pending is not None:
            recent = recent.join(pending, recent["user_id"].eqNullSafe(pending["_u"]), "left_semi")
        recent = sessionize(recent, "user_id", "timestamp", ttl_seconds)
        recent = recent.where(F.col("session_end") >= F.lit(now) - ttl).checkpoint()
        cut = F.col("session_start") < since + ttl
        pending = recent.where(cut).select(F.col("user_id").alias("_u")).distinct()
        if pending.isEmpty() or entries.where(F.col("timestamp") < since).isEmpty():
            settled.append(recent)
            return numbered_entries(reduce(DataFrame.unionByName, settled))
        settled.append(recent.where(~cut))
        span *= 4


def profile_messages(messages: DataFrame, fields=FEATURES) -> DataFrame:
    """The JSON objects of the profile topic, with their listener and numeric fields."""
    spec = dict(numbers=list(fields), integers=["user_id"])
    d = decoded(messages, J.field_schema(**spec)).where(F.col("_obj"))
    return J.evaluate_once(d.select(*ORDER, "_p", "_v"), J.typed_fields(F.col("_p"), F.col("_v"), **spec)).drop("_p", "_v")


def profile_updates(messages: DataFrame, fields=FEATURES) -> DataFrame:
    """(user_id, field, value, timestamp, partition, offset) per counting message and numeric field,
    plus one row per counting message with field null (for the listener's last-seen time)."""
    pairs = F.array(
        F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("double").alias("value")),
        *[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields],
    )
    ex = profile_messages(messages, fields).select("user_id", *ORDER, F.inline(pairs))
    return ex.where(F.col("field").isNull() | F.col("value").isNotNull())


def latest_profiles(messages: DataFrame, fields=FEATURES) -> DataFrame:
    """One row per listener: the latest number sent for each field, and ``last_seen``.

    One aggregate, combined before the shuffle.
    """
    d = profile_messages(messages, fields)
    order = F.struct(*ORDER)
    latest = [F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields]
    return d.groupBy("user_id").agg(*latest, F.max("timestamp").alias("last_seen"))


def collect_feed(sessions: DataFrame) -> DataFrame:
    """One row per listener, session and seed title: its entries as an array in arrival order, repeats kept.

    A group is one title's entries within one session, so each array stays small.
    """
    entry = F.struct("entry_seq", "name", "distance")
    return sessions.groupBy("user_id", "session_start", "key", "seed_seq").agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: F.struct(e["name"].alias("name"),
                                                                          e["distance"].alias("distance")))
        .alias("entries")
    )
