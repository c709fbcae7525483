"""Gap-based sessions and numbering within groups, where one group may hold most rows.

Events of one group that fall into a slot of time no longer than the gap always
belong to one session. So sessions follow from the first and last time of each
slot: a small aggregate, combined before the shuffle. No task ever gets all
events of a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slot(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000))


def _join_slots(rows: DataFrame, slots: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add what ``slots`` holds for each row's group and ``_slot``; null groups match."""
    slots = slots.withColumnsRenamed({c: f"_g_{c}" for c in [*by, "_slot"]})
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in [*by, "_slot"]])
    return rows.join(slots, same).drop("_slot", *[f"_g_{c}" for c in [*by, "_slot"]])


def sessionize(events: DataFrame, by: str, ts: str, gap_seconds: int) -> DataFrame:
    """Add ``session_start`` and ``session_end``, the times of the session's first and last events.

    A session ends when the next event of its group comes more than the gap after the previous one.
    """
    events = events.withColumn("_slot", _slot(ts, gap_seconds))
    slots = events.groupBy(by, "_slot").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    order = Window.partitionBy(by).orderBy("_slot")
    idle = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    opening = F.when(F.coalesce(idle > gap_seconds * 1_000_000, F.lit(True)), F.col("_first"))
    slots = slots.withColumn("_opening", opening)
    slots = slots.withColumn("session_start", F.last("_opening", ignorenulls=True).over(order))
    slots = slots.withColumn("session_end", F.max("_last").over(Window.partitionBy(by, "session_start")))
    return _join_slots(events, slots.drop("_first", "_last", "_opening"), [by])


def number_in_groups(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], name: str, total: str | None = None, slot_seconds: int = 10
) -> DataFrame:
    """Add ``name``, the row's number from 1 within its group, and ``total``, the group's size.

    The first column of ``order`` is a time. Rows are numbered within slots of
    time, and each slot goes on where the one before it ends.
    """
    rows = rows.withColumn("_slot", _slot(order[0], slot_seconds))
    sizes = rows.groupBy(*by, "_slot").agg(F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy(*by)
    before = F.sum("_size").over(group.orderBy("_slot")) - F.col("_size")
    sizes = sizes.select(*by, "_slot", before.alias("_before"), *([F.sum("_size").over(group).cast("int").alias(total)] if total else []))
    rows = rows.withColumn(name, F.row_number().over(Window.partitionBy(*by, "_slot").orderBy(*order)))
    return _join_slots(rows, sizes, by).withColumn(name, (F.col(name) + F.col("_before")).cast("int")).drop("_before")
