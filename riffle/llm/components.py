"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.operators.sinks import materialize


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) can reach, as ``node`` and ``root``.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. The edges
    end as stars around the roots, after a number of rounds that grows with the
    logarithm of the longest chain. Only minima are gathered per node, never lists,
    and they are written before they are joined, so that Spark can split a join
    where one node has many neighbours.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = materialize(least.select(F.col("a").alias("_a"), F.least("a", "least").alias("least")), "least-neighbours")
        larger = both.join(least, F.col("a") == F.col("_a")).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()

        larger = materialize(larger, "links")
        least = materialize(larger.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("least")), "least-neighbours")
        smaller = larger.join(least, F.col("a") == F.col("_a"))
        smaller = smaller.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
