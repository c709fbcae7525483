"""Streaming recommender: per 10-second window of the play topic, seeds and their nearest titles.

The model and index are loaded once, before the query starts.  The seed of
each window (or window and listener) is kept as streaming state (the play
with the smallest hash token so far).  Every micro-batch searches for the
windows that have no recommendations yet, as one distributed search over all of
them, and publishes those once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle import workspace
from riffle.functions.json import to_json_message
from riffle.operators.model import TrackModel
from riffle.operators.cells import cell_boxes
from riffle.operators.scaling import VEC, scaled_columns
from riffle.operators.search import nearest_titles, seed_token
from riffle.operators.sinks import TopicSink, materialize
from riffle.streaming.io import (
    TopicSource,
    publish_batch,
    replay,
    read_batches,
    read_stream,
    run_to_end,
    timed,
    write_batch,
)
from riffle.streaming.plays import play_fields, scorable

WINDOW = "10 seconds"
TIMINGS = T.StructType(
    [
        T.StructField("strategy", T.StringType()),
        T.StructField("index", T.DoubleType()),
        T.StructField("time", T.DoubleType()),
        T.StructField("seeds", T.LongType()),
    ]
)


def window_seeds(messages: DataFrame, scales, by_listener: bool, late_limit: str | None = None) -> DataFrame:
    """The current seed of every window (and listener): the play with the smallest hash token.

    ``late_limit`` sets a watermark that bounds the state, as for the window profiles.
    """
    if late_limit:
        messages = messages.withWatermark("timestamp", late_limit)
    plays = scorable(play_fields(messages))
    keys = [F.window("timestamp", WINDOW).alias("w")]
    if by_listener:
        plays = plays.where(F.col("user_id").isNotNull())
        keys.append(F.col("user_id"))
    plays = plays.select("*", *scaled_columns(scales))
    token = seed_token([F.col("partition"), F.col("offset")])
    chosen = F.min_by(F.struct("track_id", "track_name", *VEC), F.struct(token, "partition", "offset"))
    return plays.groupBy(*keys).agg(chosen.alias("seed"))


def start_recommender(
    spark: SparkSession,
    source: TopicSource,
    model: TrackModel,
    index: DataFrame,
    results: str,
    topic: TopicSink,
    timings: str,
    checkpoint: str,
    clustered: bool = True,
    by_listener: bool = False,
    trigger=None,
    late_limit: str | None = None,
):
    """Start the recommender.  ``index``: the clustered index (track_id, name, s0..s8, cell, prediction)."""
    listener = ["user_id"] if by_listener else []
    # The stored index already lies in cells, so no batch deals it anew; their boxes are computed once.
    idx = index.select("track_id", "name", *VEC, "cell", F.col("prediction").alias("cluster"))
    boxes = materialize(cell_boxes(idx, clustered), "cell-boxes")
    strategy = "cluster" if clustered else "exhaustive"

    def recommend(df: DataFrame, batch_id: int) -> int:
        # Filters inferred from the search's joins would repeat the seeds'
        # parse-and-scale expressions many times over, so planning and code
        # generation cost far more than the search itself.  Inference never
        # changes a result; it is turned off on the stream's own session
        # (a clone made for this query), never on the caller's.
        df.sparkSession.conf.set("spark.sql.constraintPropagation.enabled", "false")
        df.persist()
        try:
            return recommend_batch(df, batch_id)
        finally:
            df.unpersist()

    def recommend_batch(df: DataFrame, batch_id: int) -> int:
        seeds = df.select(
            F.col("w.start").alias("window_start"), *listener,
            F.col("seed.track_id").alias("seed_track_id"), F.col("seed.track_name").alias("key"),
            *[F.col("seed." + c).alias(c) for c in VEC],
        )
        first = seeds.agg(F.min("window_start")).first()[0]
        if first is None:
            return 0
        # A window keeps the seed it was first published with, so late plays publish nothing twice.
        done = read_batches(spark, results, result_schema(by_listener))
        done = done.where((F.col("batch") < batch_id) & (F.col("window_start") >= F.lit(first)))
        seeds = seeds.join(done.select("window_start", *listener).distinct(), ["window_start", *listener], "left_anti")
        if clustered:
            seeds = model.assign(seeds, label="cluster", centroid=None)
            recs = nearest_titles(seeds, idx, within_cluster=True, boxes=boxes, seeds_fixed=True)
        else:
            recs = nearest_titles(seeds, idx, within_cluster=False, boxes=boxes, seeds_fixed=True)
            recs = recs.withColumn("cluster", F.lit(None).cast("int"))
        out = recs.select("window_start", *listener, "seed_track_id", "key", "cluster", "rank", "name", "distance")
        write_batch(out, results, batch_id)
        written = spark.read.parquet(f"{results}/batch={batch_id}")
        publish_batch(written.select(to_json_message("name", "distance", "key", *listener).alias("value")), topic, batch_id)
        return 1

    def record(batch_id: int, seconds: float) -> None:
        row = [(strategy, float(batch_id), float(seconds), None)]
        write_batch(spark.createDataFrame(row, TIMINGS), timings, batch_id)

    agg = window_seeds(read_stream(spark, source), model.scales, by_listener, late_limit)
    return (
        agg.writeStream.outputMode("update").foreachBatch(timed(recommend, record))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def result_schema(by_listener: bool) -> T.StructType:
    return T.StructType(
        [T.StructField("window_start", T.TimestampType())]
        + ([T.StructField("user_id", T.LongType())] if by_listener else [])
        + [
            T.StructField("seed_track_id", T.StringType()), T.StructField("key", T.StringType()),
            T.StructField("cluster", T.IntegerType()), T.StructField("rank", T.IntegerType()),
            T.StructField("name", T.StringType()), T.StructField("distance", T.LongType()),
        ]
    )


def read_recommendations(spark: SparkSession, results: str, by_listener: bool) -> DataFrame:
    """The recommendations of every window."""
    return read_batches(spark, results, result_schema(by_listener)).drop("batch")


def run_recommender(spark: SparkSession, base: str, name: str, clustered: bool, by_listener: bool, releases: str | None = None):
    from riffle.plans.recommend import RECOMMENDATION_TOPIC, load_model

    model, index = load_model(spark, base, releases)
    run = workspace.fresh(spark, "streams", name)
    topic = TopicSink(topic=RECOMMENDATION_TOPIC, path=f"{run}/topic")
    run_to_end(
        start_recommender(
            spark, replay(spark, base, "play_feed"), model, index, f"{run}/results", topic,
            f"{run}/timings", f"{run}/checkpoint", clustered=clustered, by_listener=by_listener,
        )
    )
    return run


def stream_recommendations_clustered(spark: SparkSession, base: str, releases: str | None = None) -> DataFrame:
    """Per window: one seed play and the five nearest titles of its cluster."""
    run = run_recommender(spark, base, "stream_recommendations_clustered", True, False, releases)
    return read_recommendations(spark, f"{run}/results", False)


def stream_recommendations_exhaustive(spark: SparkSession, base: str, releases: str | None = None) -> DataFrame:
    """Per window: one seed play and the five nearest titles of the whole catalog."""
    run = run_recommender(spark, base, "stream_recommendations_exhaustive", False, False, releases)
    return read_recommendations(spark, f"{run}/results", False).drop("cluster")


def stream_recommendations_per_listener(spark: SparkSession, base: str, releases: str | None = None) -> DataFrame:
    """Per window and listener: one seed play and the five nearest titles of its cluster."""
    run = run_recommender(spark, base, "stream_recommendations_per_listener", True, True, releases)
    return read_recommendations(spark, f"{run}/results", True)


def stream_batch_timings(spark: SparkSession, base: str) -> DataFrame:
    """Sequence number and wall time of every non-empty batch of the clustered recommender."""
    run = run_recommender(spark, base, "stream_batch_timings", True, False)
    return read_batches(spark, f"{run}/timings", TIMINGS).select("strategy", "index", "time").orderBy("index")
