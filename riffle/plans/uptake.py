"""What became of each recommendation: was the title played afterwards, and was it known before?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.operators.feeds import feed_entries
from riffle.sources.tables import read_history, read_table

TITLE = ["user_id", "name"]
DAY = 86_400_000_000  # microseconds


def recommendation_uptake(spark: SparkSession, base: str) -> DataFrame:
    """Every recommendation to a known listener, with their first play of that title after it."""
    entries = feed_entries(read_table(spark, base, "rec_feed")).where("user_id IS NOT NULL")
    plays = read_history(spark, base).where("user_id IS NOT NULL AND track_name IS NOT NULL AND played_at IS NOT NULL")
    return follow_up(
        entries.withColumnRenamed("timestamp", "recommended_at").dropDuplicates(["partition", "offset"]),
        plays.select("user_id", F.col("track_name").alias("name"), "played_at").distinct(),
    )


def follow_up(entries: DataFrame, plays: DataFrame) -> DataFrame:
    """Adds to each entry whether its title was heard before and when it was first played later.

    Entries and plays of a title are never paired. They are sorted together by day,
    which finds later plays of the same day. Of the plays, only the first of each day
    goes on to give the rest, so a title that one listener has on repeat is split by days.
    """
    events = entries.withColumn("at", F.unix_micros("recommended_at")).unionByName(
        plays.withColumn("at", F.unix_micros("played_at")), allowMissingColumns=True
    )
    events = events.withColumn("day", F.floor(F.col("at") / DAY))
    day = Window.partitionBy(*TITLE, "day")
    later = day.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    events = events.withColumns({"_today": F.min("played_at").over(later), "_first": F.min("played_at").over(day)})
    events = events.where("offset IS NOT NULL OR played_at = _first")

    title = Window.partitionBy(*TITLE)
    next_days = title.orderBy(-F.col("day")).rangeBetween(Window.unboundedPreceding, -1)
    events = events.withColumns({"_next": F.min("_first").over(next_days), "_ever": F.min("_first").over(title)})
    return events.where("offset IS NOT NULL").select(
        "partition", "offset", "user_id", "recommended_at", "key", "name", "distance",
        F.coalesce(F.col("_ever") <= F.col("recommended_at"), F.lit(False)).alias("heard_before"),
        F.coalesce("_today", "_next").alias("first_played_at"),
    )
