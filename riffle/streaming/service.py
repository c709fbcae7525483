"""The live listening service: taste profiles and recommendations from one stream of plays.

The play topic is read and decoded once. One streaming aggregation keeps the
feature means and the seed play of every 10-second window, and each micro-batch
feeds two topics from it: the profiles of the windows that changed, and five
titles for every window that has a seed for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle import workspace
from riffle.functions.json import to_json_message
from riffle.functions.vector import all_finite
from riffle.operators.cells import cell_boxes
from riffle.operators.model import TrackModel
from riffle.operators.profile import feature_mean
from riffle.operators.scaling import VEC, scaled_columns
from riffle.operators.search import nearest_titles, seed_token
from riffle.operators.sinks import TopicSink, materialize
from riffle.plans.recommend import RECOMMENDATION_TOPIC, load_model
from riffle.schema import FEATURES
from riffle.streaming.io import (
    TopicSource,
    latest_batch_rows,
    publish_batch,
    read_batches,
    read_stream,
    replay,
    run_to_end,
    write_batch,
)
from riffle.streaming.plays import play_fields
from riffle.streaming.profiles import PROFILE_TOPIC

WINDOW = "10 seconds"
LIVE = {"processingTime": "10 seconds"}

DOUBLE, STRING = T.DoubleType(), T.StringType()


def struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


SEED = struct(track_id=STRING, key=STRING, **dict.fromkeys(VEC, DOUBLE))
WINDOWS = struct(window_start=T.TimestampType(), plays=T.LongType(), **dict.fromkeys(FEATURES, DOUBLE), seed=SEED)
TITLES = T.ArrayType(struct(name=STRING, distance=T.LongType()))
PICKS = struct(window_start=T.TimestampType(), seed_track_id=STRING, key=STRING, cluster=T.IntegerType(), recommendations=TITLES)


def window_summaries(messages: DataFrame, scales, late_limit: str | None = None) -> DataFrame:
    """Plays, feature means and the current seed of every window.

    The seed is the play with the smallest hash token among those with nine
    finite features; it is null in windows without one. ``late_limit`` sets a
    watermark that bounds the state. Without one, late plays always count.
    """
    if late_limit:
        messages = messages.withWatermark("timestamp", late_limit)
    plays = play_fields(messages).where("_valid").select("*", *scaled_columns(scales))
    order = F.struct(seed_token([F.col("partition"), F.col("offset")]), "partition", "offset")
    seed = F.min_by(F.struct("track_id", F.col("track_name").alias("key"), *VEC), F.when(all_finite([F.col(f) for f in FEATURES]), order))
    summaries = plays.groupBy(F.window("timestamp", WINDOW).alias("w")).agg(
        F.count("*").alias("plays"), *[feature_mean(f) for f in FEATURES], seed.alias("seed")
    )
    return summaries.select(F.col("w.start").alias("window_start"), "plays", *FEATURES, "seed")


def start_listening_service(
    spark: SparkSession,
    source: TopicSource,
    model: TrackModel,
    index: DataFrame,
    results: str,
    profile_topic: TopicSink,
    recommendation_topic: TopicSink,
    checkpoint: str,
    trigger: dict | None = None,
    late_limit: str | None = None,
):
    """Start the service, by default with a new batch every ten seconds.

    A window's profile message carries its ``window_start``, and a late play
    publishes it again, so a consumer can replace the earlier one. A window keeps
    the seed it was first published with, so its recommendations are sent once.

    After a failure the unfinished batch runs again from the checkpoint. Its
    files replace those of the first attempt. A Kafka topic may get the messages
    of that batch twice.
    """
    idx = index.select("track_id", "name", *VEC, "cell", F.col("prediction").alias("cluster"))
    boxes = materialize(cell_boxes(idx, True), "cell-boxes")

    def serve(df: DataFrame, batch_id: int) -> None:
        # Written first, so that both outputs read small rows and the plays are decoded once.
        write_batch(df, f"{results}/windows", batch_id)
        changed = spark.read.schema(WINDOWS).parquet(f"{results}/windows/batch={batch_id}")
        first = changed.agg(F.min("window_start")).first()[0]
        if first is None:
            return
        profile = to_json_message("window_start", F.lit(0.0).alias("index"), *FEATURES)
        publish_batch(changed.select(profile.alias("value")), profile_topic, batch_id)

        done = read_batches(spark, f"{results}/picks", PICKS)
        done = done.where((F.col("batch") < batch_id) & (F.col("window_start") >= F.lit(first))).select("window_start")
        seeds = changed.where("seed is not null").join(done, "window_start", "left_anti")
        seeds = seeds.select("window_start", F.col("seed.track_id").alias("seed_track_id"), "seed.key", *[f"seed.{c}" for c in VEC])
        seeds = model.assign(seeds, label="cluster", centroid=None)
        found = nearest_titles(seeds, idx, within_cluster=True, boxes=boxes, seeds_fixed=True)
        ranked = F.array_sort(F.collect_list(F.struct("rank", "name", "distance")))
        titles = found.groupBy("window_start").agg(F.transform(ranked, lambda r: F.struct(r["name"].alias("name"), r["distance"].alias("distance"))).alias("recommendations"))
        picks = seeds.join(titles, "window_start", "left").withColumn("recommendations", F.coalesce("recommendations", F.array()))
        write_batch(picks.select(*PICKS.names), f"{results}/picks", batch_id)
        written = spark.read.schema(PICKS).parquet(f"{results}/picks/batch={batch_id}")
        messages = written.select("key", F.inline("recommendations")).select(to_json_message("name", "distance", "key").alias("value"))
        publish_batch(messages, recommendation_topic, batch_id)

    return (
        window_summaries(read_stream(spark, source), model.scales, late_limit)
        .writeStream.outputMode("update").foreachBatch(serve)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or LIVE))
        .start()
    )


def read_service(spark: SparkSession, results: str) -> DataFrame:
    """What the service last published for every window. Those without a seed have no recommendations."""
    windows = latest_batch_rows(read_batches(spark, f"{results}/windows", WINDOWS), ["window_start"]).drop("batch", "seed")
    served = windows.join(read_batches(spark, f"{results}/picks", PICKS).drop("batch"), "window_start", "left")
    return served.withColumn("recommendations", F.coalesce("recommendations", F.array()))


def run_listening_service(spark: SparkSession, base: str, releases: str | None = None) -> DataFrame:
    """Replays the play topic through the service: each window's profile, seed and five recommendations."""
    run = workspace.fresh(spark, "streams", "listening-service")
    topics = [TopicSink(topic=t, path=f"{run}/{t}") for t in (PROFILE_TOPIC, RECOMMENDATION_TOPIC)]
    run_to_end(start_listening_service(
        spark, replay(spark, base, "play_feed"), *load_model(spark, base, releases), f"{run}/results", *topics, f"{run}/checkpoint",
        trigger={"availableNow": True},
    ))
    return read_service(spark, f"{run}/results")
