"""The stored track catalog: first document per track, feature table, display fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.text import (
    artist_line,
    artist_names,
    duration_text,
    primary_artist,
    primary_image,
)
from riffle.functions.vector import all_finite
from riffle.schema import FEATURES

FIRST_ORDER = ("stored_at", "doc_id")


def first_documents(
    catalog: DataFrame,
    columns: Sequence[str],
    id_col: str = "id",
    order: Sequence[str] = FIRST_ORDER,
) -> DataFrame:
    """The first stored document per id: the one an insert-if-absent store keeps.

    ``min_by`` is a declarative aggregate, so each map task keeps one document
    per id before the shuffle and a heavily repeated id costs no skew.
    """
    return (
        catalog.groupBy(id_col)
        .agg(F.min_by(F.struct(*columns), F.struct(*order)).alias("_doc"))
        .select(id_col, "_doc.*")
    )


def usable_features(af) -> F.Column:
    return af.isNotNull() & all_finite([af[f] for f in FEATURES])


def feature_table(catalog: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The index: one row per distinct track with title, artist names and raw features.

    Tracks whose first document lacks audio features, or has a null, NaN or
    infinite feature, are left out.
    """
    docs = first_documents(catalog, ["name", "artists", "audio_features"])
    af = F.col("audio_features")
    return docs.where(usable_features(af)).select(
        F.col("id").alias("track_id"),
        "name",
        artist_names(F.col("artists")).alias("artists"),
        *[af[f].alias(f) for f in features],
    )


def feature_quality(catalog: DataFrame) -> DataFrame:
    """Counts of duplicate documents and of tracks without usable features.

    One grouping by id (documents per id and the first document's features),
    then one global aggregate over the ids.
    """
    af = F.col("_doc.audio_features")
    per_id = catalog.groupBy("id").agg(
        F.count(F.lit(1)).alias("docs"),
        F.min_by(F.struct("audio_features"), F.struct(*FIRST_ORDER)).alias("_doc"),
    )
    totals = per_id.agg(
        F.sum("docs").cast("bigint").alias("documents"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(af.isNull(), 1)).alias("missing_features"),
        F.count(F.when(af.isNotNull() & ~usable_features(af), 1)).alias("invalid_features"),
    )
    return totals.select(
        F.coalesce("documents", F.lit(0).cast("bigint")).alias("documents"),
        "distinct_ids",
        (F.coalesce("documents", F.lit(0)) - F.col("distinct_ids")).cast("bigint").alias("duplicate_documents"),
        "missing_features",
        "invalid_features",
        (F.col("distinct_ids") - F.col("missing_features") - F.col("invalid_features")).alias("indexed"),
    )


def display_fields(catalog: DataFrame) -> DataFrame:
    """Artist names and credit line, primary artist and image, and mm:ss duration per track."""
    docs = first_documents(catalog, ["artists", "album", "duration_ms"])
    names = artist_names(F.col("artists"))
    return docs.select(
        "id",
        names.alias("artist_names"),
        artist_line(names).alias("artist_line"),
        primary_artist(F.col("artists")).alias("primary_artist"),
        primary_image(F.col("album")).alias("primary_image"),
        duration_text(F.col("duration_ms")).alias("duration_text"),
    )


def latest_per_key(df: DataFrame, key: str, order: str | Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per ``key``, all columns kept."""
    order = [order] if isinstance(order, str) else list(order)
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
        .select(key, "_row.*")
    )
