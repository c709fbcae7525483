"""Prepares the table ``documents`` for training: filtered, deduplicated, mixed and encoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riffle.llm import bpe, exact, mixing, quality, simhash
from riffle.operators.sinks import materialize
from riffle.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality.drop_poor(docs, read_table(spark, base, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one of the documents whose texts are equal but for white space."""
    return exact.drop_copies(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeats or samples documents so that each source has its share of words."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_distinct),
    ("near-duplicates", keep_dissimilar),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages in order; each one reads what the one before has written."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
