"""The dashboard page of every listener, ready to serve as one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.feeds import feed_entries
from riffle.plans.feeds import serve_radar_profile, serve_recommendation_feed
from riffle.plans.history import recent_tracks_report
from riffle.schema import RADAR_FIELDS
from riffle.sources.tables import read_table


def _in_order(rank: str, *fields: str) -> Column:
    """The group's ``fields`` as a list of structs, ordered by ``rank``."""
    ranked = F.array_sort(F.collect_list(F.struct(rank, *fields)))
    return F.transform(ranked, lambda row: F.struct(*[row[f].alias(f) for f in fields]))


def serve_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Each listener's latest tracks, recommendation feed by seed title, and radar profile.

    The lists are short by nature: one response, five titles with five entries, six axes.
    """
    tracks = recent_tracks_report(spark, base).groupBy("user_id").agg(
        _in_order("position", "track_name", "artist_line", "duration_text").alias("tracks")
    )
    titles = serve_recommendation_feed(spark, base).groupBy("user_id", "seed_rank", "key").agg(
        _in_order("entry_rank", "name", "distance").alias("entries")
    )
    feed = titles.groupBy("user_id").agg(_in_order("seed_rank", "key", "entries").alias("feed"))
    axes = serve_radar_profile(spark, base).groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("axis", "value"))), lambda a: a["value"]).alias("radar")
    )

    seen = [read_table(spark, base, "listen_responses"), feed_entries(read_table(spark, base, "rec_feed")), axes]
    listeners = seen[0].select("user_id")
    for rows in seen[1:]:
        listeners = listeners.union(rows.select("user_id"))
    page = listeners.where("user_id IS NOT NULL").distinct()
    for part in (tracks, feed, axes):
        page = page.join(part, "user_id", "left")
    return page.select(
        "user_id",
        F.coalesce("tracks", F.array().cast(tracks.schema["tracks"].dataType)).alias("tracks"),
        F.coalesce("feed", F.array().cast(feed.schema["feed"].dataType)).alias("feed"),
        F.coalesce("radar", F.array(*[F.lit(0.0)] * len(RADAR_FIELDS))).alias("radar"),
    )
