"""Crawled tracks: search hits, feature enrichment and insert-if-absent catalog ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.functions import json as J
from riffle.operators.catalog import latest_per_key
from riffle.operators.messages import decoded
from riffle.schema import AUDIO_FEATURES, TRACK, TRACK_MESSAGE

CATALOG_COLUMNS = [f.name for f in TRACK.fields] + ["audio_features"]


def search_hits(pages: DataFrame, per_term: int = 1000) -> DataFrame:
    """The first ``per_term`` hits of each search term, in (offset, position) order.

    A re-crawled page (same term and offset) counts once, in its latest
    fetch.  The per-term cap is a top-k per group, which Spark applies
    map-side before the shuffle, so a dominant term costs no hot task.
    """
    latest = pages.groupBy("term", "offset").agg(
        F.max_by(F.col("tracks.items"), F.col("fetched_at")).alias("items")
    )
    hits = latest.select("term", "offset", F.posexplode("items").alias("position", "track"))
    w = Window.partitionBy("term").orderBy("offset", "position")
    return (
        hits.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= per_term)
        .select("term", "rank", "track.*")
    )


def with_features(tracks: DataFrame, lookups: DataFrame) -> DataFrame:
    """Nest each track's latest feature lookup under ``audio_features`` (null when there is none)."""
    latest = latest_per_key(lookups, "id", "fetched_at")
    nested = latest.select(
        F.col("id").alias("_fid"),
        F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIO_FEATURES.fields]).alias(
            "audio_features"
        ),
    )
    return tracks.join(nested, tracks["id"] == nested["_fid"], "left").drop("_fid")


def track_messages(messages: DataFrame) -> DataFrame:
    """Valid crawled-track messages (a JSON object with a non-empty string id), decoded."""
    d = decoded(messages, TRACK_MESSAGE).where(F.col("_obj"))
    ok = (J.field_kind(F.col("_v"), "id") == J.KIND_STRING) & (F.length(F.col("_p.id")) > 0)
    return d.where(ok).select("topic", "partition", "offset", "timestamp", F.col("_p").alias("doc")).select(
        "topic", "partition", "offset", "timestamp", *[F.col("doc." + c).alias(c) for c in CATALOG_COLUMNS]
    )


def first_per_id(tracks: DataFrame) -> DataFrame:
    """The earliest message per track id, by (timestamp, partition, offset)."""
    return (
        tracks.groupBy("id")
        .agg(F.min_by(F.struct(*[c for c in tracks.columns if c != "id"]),
                      F.struct("timestamp", "partition", "offset")).alias("_m"))
        .select("id", "_m.*")
    )


def store_documents(first: DataFrame) -> DataFrame:
    """Catalog documents: a 24-hex store key from the message position, and the store time."""
    key = F.substring(F.md5(F.concat_ws(":", "topic", "partition", "offset")), 1, 24)
    return first.select(key.alias("doc_id"), *CATALOG_COLUMNS, F.current_timestamp().alias("stored_at"))


def absent(incoming: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Incoming tracks whose id is not stored yet.

    The store is only scanned (column ``id``) and semi-joined against the
    incoming ids; the matches, at most one per incoming id, are then removed from
    the incoming side.  Adaptive execution broadcasts the ids when they are few.
    """
    known = stored_ids.join(incoming.select("id"), "id", "left_semi").select("id").distinct()
    return incoming.join(known, "id", "left_anti")


def first_hits(pages: DataFrame) -> DataFrame:
    """Each track's first search hit: earliest fetch, then term, offset and position."""
    hits = pages.select("fetched_at", "term", "offset", F.posexplode("tracks.items").alias("position", "track"))
    order = F.struct("fetched_at", "term", "offset", "position")
    first = hits.where(F.col("track.id").isNotNull()).groupBy(F.col("track.id").alias("_id"))
    first = first.agg(F.min_by("track", order).alias("track"), F.min("fetched_at").alias("stored_at"))
    return first.select("track.*", "stored_at")


def grow_catalog(catalog: DataFrame, pages: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every stored document as it is, and one for each crawled track that the catalog lacks.

    ``is_new`` tells them apart. A new document's key and time come from its
    track and first hit, so a repeated run gives the same catalog.
    """
    new = with_features(absent(first_hits(pages), catalog.select("id")), lookups)
    new = new.withColumn("doc_id", F.substring(F.md5("id"), 1, 24)).select(*catalog.columns)
    return catalog.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """All hits of several crawls in one feed, duplicates kept (a union by column name)."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
