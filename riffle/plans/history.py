"""Jobs over the play archive and the listeners' recently-played responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.functions.json import to_json_message
from riffle.functions.text import artist_line, artist_names, duration_text, primary_artist, primary_image, two_decimals
from riffle.operators.catalog import latest_per_key
from riffle.operators.ordering import number_rows
from riffle.operators.profile import feature_mean, taste_profile, utc_day
from riffle.operators.sinks import TopicSink, materialize, publish
from riffle.schema import FEATURES, RADAR_FIELDS
from riffle.sources.tables import read_history, read_table, read_timings

_MEANS_SQL = ", ".join(f"avg(CASE WHEN isnan({f}) THEN NULL ELSE {f} END) AS {f}" for f in FEATURES)

HISTORY_COLUMNS = [
    "track_id", "track_name", "artist_name", "album_image", "mode", *FEATURES,
    "timestamp", "user_id", "play_id", "played_at",
]


def ordered_play_history(spark: SparkSession, base: str) -> DataFrame:
    """The whole archive in ingest order, oldest first, numbered 1..n."""
    numbered = number_rows(read_history(spark, base), ["timestamp"])
    return numbered.select("seq", *HISTORY_COLUMNS)


def history_taste_profile(spark: SparkSession, base: str) -> DataFrame:
    """Mean of each raw feature over the whole archive; always one row."""
    prof = taste_profile(read_history(spark, base))
    return prof.select("rows", F.lit(0.0).alias("index"), *FEATURES)


HISTORY_TASTE_PROFILE_SQL = f"""
SELECT count(*) AS rows, 0.0::DOUBLE AS index, {_MEANS_SQL} FROM play_history
"""


def listener_taste_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each listener's mean raw features over all their archived plays."""
    plays = read_history(spark, base).where(F.col("user_id").isNotNull())
    return taste_profile(plays, by=["user_id"]).select("user_id", "rows", *FEATURES)


LISTENER_TASTE_PROFILE_SQL = f"""
SELECT user_id, count(*) AS rows, {_MEANS_SQL} FROM play_history
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def listener_taste_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Feature means per listener and UTC day of play."""
    plays = read_history(spark, base).where(F.col("user_id").isNotNull() & F.col("played_at").isNotNull())
    plays = plays.withColumn("day", utc_day(F.col("played_at")))
    return taste_profile(plays, by=["user_id", "day"]).select("user_id", "day", "rows", *FEATURES)


LISTENER_TASTE_BY_DAY_SQL = f"""
SELECT user_id, CAST(timezone('UTC', played_at) AS DATE) AS day, count(*) AS rows, {_MEANS_SQL}
FROM play_history WHERE user_id IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
"""


def formatted_taste_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each listener's six radar features as two-decimal display text."""
    plays = read_history(spark, base).where(F.col("user_id").isNotNull())
    means = plays.groupBy("user_id").agg(*[feature_mean(f) for f in RADAR_FIELDS])
    long = means.unpivot("user_id", RADAR_FIELDS, "field", "value")
    return long.select("user_id", "field", two_decimals(F.col("value")).alias("value_text"))


def latency_report(spark: SparkSession, base: str, csv_path: str | None = None) -> DataFrame:
    """Cold, warm and overall batch latency per search strategy.

    The summary is also written as a headed CSV (to ``csv_path``, or a fresh
    folder of the workspace).
    """
    from riffle import workspace

    t = read_timings(spark, base)
    warm = F.col("index") >= 1
    summary = t.groupBy("strategy").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("batches"),
        F.avg("time").alias("mean_time"),
        F.avg(F.when(F.col("index") == 0, F.col("time"))).alias("cold_mean"),
        F.avg(F.when(warm, F.col("time"))).alias("warm_mean"),
        F.stddev_samp(F.when(warm, F.col("time"))).alias("warm_stddev"),
    )
    summary = summary.withColumn("warm_rate", F.lit(1.0) / F.col("warm_mean"))
    summary = materialize(summary, "latency_report")
    summary.coalesce(1).write.mode("errorifexists").csv(
        csv_path or workspace.fresh(spark, "reports", "latency_report"), header=True
    )
    return summary


LATENCY_REPORT_SQL = """
SELECT strategy, count(DISTINCT run_id) AS runs, count(*) AS batches, avg(time) AS mean_time,
       avg(CASE WHEN index = 0 THEN time END) AS cold_mean,
       avg(CASE WHEN index >= 1 THEN time END) AS warm_mean,
       stddev_samp(CASE WHEN index >= 1 THEN time END) AS warm_stddev,
       1.0 / avg(CASE WHEN index >= 1 THEN time END) AS warm_rate
FROM latency_log GROUP BY strategy
"""


def recent_tracks_report(spark: SparkSession, base: str) -> DataFrame:
    """Each listener's latest recently-played response: title, artists and duration per item."""
    resp = read_table(spark, base, "listen_responses").select("user_id", "response_id", "fetched_at", "items")
    latest = resp.groupBy("user_id").agg(
        F.max_by(F.col("items"), F.struct("fetched_at", "response_id")).alias("items")
    )
    items = latest.select("user_id", F.posexplode("items").alias("position", "item"))
    track = F.col("item.track")
    return items.select(
        "user_id",
        F.col("position").cast("int").alias("position"),
        track["name"].alias("track_name"),
        artist_line(artist_names(track["artists"])).alias("artist_line"),
        duration_text(track["duration_ms"]).alias("duration_text"),
    )


RECENT_TRACKS_REPORT_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM listen_responses) WHERE rn = 1
), items AS (
  SELECT user_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item FROM latest
)
SELECT user_id, position, item.track.name AS track_name,
       coalesce(array_to_string(list_filter(list_transform(item.track.artists, lambda a: a.name), lambda n: n IS NOT NULL), chr(10)), '') AS artist_line,
       CASE WHEN item.track.duration_ms IS NULL THEN NULL ELSE
         printf('%02d:%02d', CAST(floor(item.track.duration_ms / 60000) AS BIGINT),
                CAST(floor((item.track.duration_ms % 60000) / 1000) AS BIGINT)) END AS duration_text
FROM items
"""

LISTEN_EVENT_COLUMNS = [
    "user_id", "played_at", "track_id", "track_name", "artist", "album_image", "mode", *FEATURES,
]


def publish_listen_events(spark: SparkSession, base: str, sink: TopicSink | None = None) -> DataFrame:
    """Flatten recently-played responses into play events with their latest features and publish them.

    The feature lookup is an equi-join on track id; adaptive execution splits
    the partition of a hot track on the play side.
    """
    resp = read_table(spark, base, "listen_responses").select("response_id", "user_id", "items")
    items = resp.select("response_id", "user_id", F.posexplode("items").alias("position", "item"))
    track = F.col("item.track")
    plays = items.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "user_id",
        F.col("item.played_at").alias("played_at"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        primary_artist(track["artists"]).alias("artist"),
        primary_image(track["album"]).alias("album_image"),
    )
    feats = latest_per_key(
        read_table(spark, base, "track_features").select("id", "fetched_at", "mode", *FEATURES),
        "id",
        "fetched_at",
    ).drop("fetched_at")
    events = plays.join(feats, plays["track_id"] == feats["id"], "left").drop("id")
    events = events.select(
        "response_id", "position", *LISTEN_EVENT_COLUMNS,
    ).withColumn("value", to_json_message(*LISTEN_EVENT_COLUMNS))
    events = materialize(events, "listen_events")
    publish(events, F.col("value"), sink or TopicSink.in_workspace(spark, "latest_tracks"))
    return events


PUBLISH_LISTEN_EVENTS_SQL = f"""
WITH items AS (
  SELECT response_id, user_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item
  FROM listen_responses
), feats AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM track_features) WHERE rn = 1
)
SELECT response_id, position, user_id, item.played_at AS played_at, item.track.id AS track_id,
       item.track.name AS track_name, item.track.artists[1].name AS artist,
       item.track.album.images[1].url AS album_image, f.mode, {", ".join("f." + x for x in FEATURES)}
FROM items LEFT JOIN feats f ON f.id = item.track.id
"""
