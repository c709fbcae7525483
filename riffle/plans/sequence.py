"""What listeners play next, learned from the order of archived plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle.plans.repair import earliest_known
from riffle.sources.tables import read_history

PAUSE = 600  # seconds after which a play no longer follows the one before
SUGGESTIONS = 5
SECOND = 1_000_000
DAY = 86_400 * SECOND

NEXT_TRACK_SUGGESTIONS_SQL = f"""
WITH plays AS (
  SELECT play_id, {", ".join(
      f"min(CASE WHEN {c} IS NOT NULL THEN {{'at': timestamp, 'value': {c}}} END).value AS {c}" for c in ("user_id", "played_at", "track_id")
  )}
  FROM play_history WHERE play_id IS NOT NULL GROUP BY play_id
), steps AS (
  SELECT lag(track_id) OVER w AS track_id, track_id AS next_track_id, played_at - lag(played_at) OVER w AS pause
  FROM plays WHERE user_id IS NOT NULL AND played_at IS NOT NULL AND track_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_at, play_id)
), counts AS (
  SELECT track_id, next_track_id, count(*) AS times
  FROM steps WHERE pause <= INTERVAL {PAUSE} SECOND AND track_id <> next_track_id GROUP BY ALL
)
SELECT track_id, CAST(row_number() OVER (PARTITION BY track_id ORDER BY times DESC, next_track_id) AS INTEGER) AS rank, next_track_id, times
FROM counts QUALIFY rank <= {SUGGESTIONS}
"""


def steps(plays: DataFrame) -> DataFrame:
    """Each play's ``next_track_id`` with the ``track_id`` played right before it, at most ``PAUSE`` seconds earlier.

    Plays are ordered per listener and day, so a listener with a very long history
    is split. The last plays of a day also stand before those of the next one.
    """
    at = F.unix_micros("played_at")
    days = F.array_distinct(F.array(F.floor(at / DAY), F.floor((at + PAUSE * SECOND) / DAY)))
    placed = plays.select("user_id", "play_id", "track_id", at.alias("at"), F.posexplode(days).alias("repeat", "day"))
    order = Window.partitionBy("user_id", "day").orderBy("at", "play_id")
    before = placed.select(
        "repeat", F.col("track_id").alias("next_track_id"), F.lag("track_id").over(order).alias("track_id"),
        (F.col("at") - F.lag("at").over(order)).alias("pause"),
    )
    return before.where((F.col("repeat") == 0) & (F.col("pause") <= PAUSE * SECOND)).select("track_id", "next_track_id")


def next_track_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """For every track, the five other tracks that listeners most often played right after it."""
    plays = read_history(spark, base).where("play_id IS NOT NULL").groupBy("play_id")
    plays = plays.agg(*earliest_known(["user_id", "played_at", "track_id"], ["timestamp"])).dropna()
    times = steps(plays).where("track_id != next_track_id").groupBy("track_id", "next_track_id").agg(F.count("*").alias("times"))
    best = Window.partitionBy("track_id").orderBy(F.desc("times"), "next_track_id")
    ranked = times.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SUGGESTIONS)
    return ranked.select("track_id", "rank", "next_track_id", "times")
