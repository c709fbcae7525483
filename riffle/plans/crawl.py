"""Crawled tracks: the search-hit feed and the catalog ingest it feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle import workspace
from riffle.functions.json import to_json_message
from riffle.operators.ingest import CATALOG_COLUMNS, absent, first_per_id, search_hits, store_documents, track_messages, with_features
from riffle.operators.sinks import TopicSink, materialize, publish
from riffle.schema import TRACK_MESSAGE
from riffle.sources.tables import read_table
from riffle.streaming.io import TopicSource, replay, read_batches, read_stream, run_to_end, write_batch


def search_hit_feed(spark: SparkSession, base: str, sink: TopicSink | None = None) -> DataFrame:
    """The first 1,000 hits per search term with their latest features, published as track messages.

    Hits of all terms go to one topic, repeats included.
    """
    hits = search_hits(read_table(spark, base, "search_pages"))
    enriched = with_features(hits, read_table(spark, base, "track_features"))
    cols = [f.name for f in TRACK_MESSAGE.fields if f.name != "type"]
    out = enriched.select("term", "rank", *cols).withColumn(
        "value", to_json_message(*[c for c in cols if c != "audio_features"], F.lit("track").alias("type"), "audio_features")
    )
    out = materialize(out, "search_hit_feed")
    publish(out, F.col("value"), sink or TopicSink.in_workspace(spark, "tracks"))
    return out


def catalog_schema() -> T.StructType:
    return T.StructType(
        [T.StructField("doc_id", T.StringType())]
        + [f for f in TRACK_MESSAGE.fields if f.name in CATALOG_COLUMNS]
        + [T.StructField("stored_at", T.TimestampType())]
    )


def start_catalog_ingest(spark: SparkSession, source: TopicSource, store: str, checkpoint: str, trigger=None):
    """Continuously insert tracks that are not stored yet; a stored document is never replaced.

    Each micro-batch keeps its earliest message per id, drops ids already in
    the store (written by earlier batches), and appends the rest.
    """
    messages = read_stream(spark, source)

    def ingest(df: DataFrame, batch_id: int) -> None:
        incoming = first_per_id(track_messages(df)).persist()
        try:
            if incoming.isEmpty():
                return
            stored = read_batches(spark, store, catalog_schema()).where(F.col("batch") < batch_id).select("id")
            new = absent(incoming, stored)
            write_batch(store_documents(new), store, batch_id)
        finally:
            incoming.unpersist()

    return (
        messages.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_catalog_store(spark: SparkSession, store: str) -> DataFrame:
    return read_batches(spark, store, catalog_schema()).drop("batch")


def ingest_track_feed(spark: SparkSession, base: str) -> DataFrame:
    """Replay the tracks topic into a fresh catalog store; returns the stored documents."""
    run = workspace.fresh(spark, "streams", "ingest_track_feed")
    run_to_end(start_catalog_ingest(spark, replay(spark, base, "track_feed"), f"{run}/store", f"{run}/checkpoint"))
    return read_catalog_store(spark, f"{run}/store")
