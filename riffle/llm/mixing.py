"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words. Where it exceeds the source's size, every
document is taken whole once or more. The rest is a sample without replacement:
each document draws a random number, and documents are ranked by the odds of that
number over the odds of inclusion. These differ by source only, so within a source
the order is plainly random and every document is as likely as any other. The lowest
ranks are taken until the source's words are reached, so sample sizes are fixed, not
random. A source that whole copies fill to its target is not ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.operators.sinks import materialize

WEIGHTS = (3, 1, 2)  # by source in code point order, repeating
SHARE = 1.5  # words of the mix over words of all sources
MOST_COPIES = 2
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words between white space; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def odds(share: Column) -> Column:
    safe = F.greatest(F.least(share, F.lit(1 - 1e-12)), F.lit(1e-12))
    return safe / (1 - safe)


def share_out(sources: DataFrame) -> DataFrame:
    """Adds each source's ``target``: words by weight, at most ``MOST_COPIES`` times its size, the excess shared anew.

    Works on one small row per source. With sources in order of size over weight,
    the level that the uncapped ones share is the highest of the levels reached by
    capping the first k.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    weighed = sources.select(
        "*", F.get(weights, (number % len(WEIGHTS)).cast("int")).alias("weight"), (F.col("source_size") * float(MOST_COPIES)).alias("most")
    )
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    wanted = SHARE * F.sum("source_size").over(everything)
    capped = F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1))
    level = (wanted - F.coalesce(capped, F.lit(0.0))) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    target = F.least("most", F.col("weight") * F.greatest(F.max("level").over(everything), F.lit(0.0)))
    return levels.select("source", "source_size", target.alias("target"))


def rank(odds_ratio: Column) -> Column:
    """Maps odds ratios from 0 up into 0 to 1, in order."""
    return odds_ratio / (1 + odds_ratio)


def plan_mix(sizes: DataFrame) -> DataFrame:
    """What to take of each source: whole ``copies`` of every document, and one more of those ranked up to ``cut``.

    ``sizes`` has a ``source``, ``size`` and random ``draw`` per document. Sizes are
    summed in buckets first, so no source has to pass through one task.
    """
    sources = materialize(share_out(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-targets")
    copies = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long")
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    sources = sources.withColumn("copies", copies).withColumn("rest", rest)
    sources = sources.withColumn("inclusion_odds", odds(F.col("rest") / F.greatest("source_size", F.lit(1))))

    # Less than half a word has no room for one more document.
    ranked = with_source(sizes, sources.where("rest >= 0.5")).withColumn("rank", rank(odds(F.col("draw")) / F.col("inclusion_odds")))
    # Draws have the same order as ranks within a source, and fill all buckets evenly.
    ranked = ranked.withColumn("bucket", F.floor(F.col("draw") * BUCKETS)).select("source", "bucket", "rank", "size", "rest")
    buckets = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    buckets = buckets.select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), before.alias("before"))
    ranked = ranked.join(buckets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    within = F.sum("size").over(Window.partitionBy("source", "bucket").orderBy("rank"))  # equal ranks go together
    # The document at the edge is taken if that brings the sum nearer to the target.
    taken = ranked.withColumn("upto", F.col("before") + within).where(F.col("upto") - F.col("size") / 2 <= F.col("rest"))
    cuts = taken.groupBy("source").agg(F.max("rank").alias("cut"))
    cuts = cuts.select(F.col("source").alias("_source"), "cut")
    plan = sources.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "rest")
    return materialize(plan.withColumn("cut", F.coalesce("cut", F.lit(-1.0))), "mix-plan")


def with_source(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds a source's columns to its documents. The table of sources is small on disk, so Spark broadcasts it where it may."""
    named = plan.withColumnRenamed("source", "_source")
    return docs.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def draw(id: str, text: str, seed: int) -> Column:
    """A number between 0 and 1 that depends on nothing but the document and ``seed``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id), F.col(text)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def take(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds ``taken_copies``, how often the mix repeats each document."""
    placed = with_source(docs, plan)
    extra = rank(odds(F.col("draw")) / F.col("inclusion_odds")) <= F.col("cut")
    return placed.withColumn("taken_copies", F.col("copies") + extra.cast("long"))


def mix_sizes(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 42) -> DataFrame:
    """How many words of each document the mix takes, next to its source's size and target.

    A null source is a source of its own and comes last. Null and empty texts have
    size 0. Rows that are equal in id and text are taken or left together. The
    result depends only on the rows and the seed.
    """
    sizes = docs.select(
        F.col(id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), draw(id, text, seed).alias("draw")
    )
    sizes = materialize(sizes, "mix-sizes")
    taken = take(sizes, plan_mix(sizes))
    return taken.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("taken_copies")).alias("taken"),
        "source", F.col("taken_copies").alias("copies"),
    )


def mix_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 42) -> DataFrame:
    """The mix itself: the rows and columns of ``docs``, each row as often as it is taken."""
    sizes = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), draw(id, text, seed).alias("draw"))
    plan = plan_mix(materialize(sizes, "mix-sizes"))
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), draw(id, text, seed).alias("draw"))
    repeated = take(rows, plan).where("taken_copies > 0")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("taken_copies")))).select("row.*")
