"""Exact nearest-title search, distributed.

A seed is a query vector with a title (its key); candidates are index tracks,
optionally restricted to the seed's cluster.  A title's distance is its least
distance over the tracks sharing it; the k nearest distinct titles are kept.

A search never meets the whole index.  The tracks lie in cells (see
``riffle.operators.cells``), and each search

1. reads the nearest cell that has more than k titles, whose k-th best title
   bounds the distance of every answer;
2. reads the cells whose boxes lie within that bound, and ranks their titles.

Both steps are equi-joins on the cell.  Listeners seeded by the same track
share one search.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle import workspace
from riffle.functions.vector import quantized_distance
from riffle.operators.cells import box_distance, cell_boxes, with_cells
from riffle.operators.scaling import VEC

SEARCH = ["_sid", "_sid2"]


def seed_token(identity: Sequence[Column], salt: str = "seed") -> Column:
    """A 60-bit random-looking rank: the first 15 hex digits of md5(salt:identity...)."""
    text = F.concat_ws(":", F.lit(salt), *[F.coalesce(c.cast("string"), F.lit("")) for c in identity])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def pick_one(
    df: DataFrame,
    by: Sequence[str],
    identity: Sequence[Column],
    salt: str = "seed",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group, chosen uniformly at random yet reproducibly.

    Each row gets a hash token of the salt and its identity; the row with the
    smallest token wins, so a track played more often is likelier to win.
    The smallest token per group is a fixed-width hash aggregate (partial,
    map-side: a listener with a huge history is no hot spot); the winners
    are then found by a join on (group, token), which adaptive execution
    broadcasts when the groups are few.  Rows sharing a token are copies of
    one play, so keeping any one of them is exact.
    """
    columns = list(columns or [c for c in df.columns if c not in by])
    ranked = df.select(*by, *columns, seed_token(identity, salt).alias("_tok"))
    best = ranked.groupBy(*by).agg(F.min("_tok").alias("_best"))
    best = best.select(*[F.col(c).alias("_g_" + c) for c in by], "_best")
    cond = F.col("_tok") == F.col("_best")
    for c in by:
        cond = cond & F.col(c).eqNullSafe(F.col("_g_" + c))
    winners = ranked.join(best, cond, "left_semi")
    one = winners.groupBy(*by, "_tok").agg(F.min_by(F.struct(*columns), F.struct(*columns)).alias("_p"))
    return one.select(*by, "_p.*")


def _hex_long(hex_text: Column, start: int) -> Column:
    """15 hex digits (60 bits) of a digest as a bigint."""
    return F.conv(F.substring(hex_text, start, 15), 16, 10).cast("bigint")


def candidates(visits: DataFrame, index: DataFrame, part: Sequence[str], exclude_key: bool) -> DataFrame:
    """Names and distances of the tracks in the cells that each search visits."""
    tracks = index.select("cell", *part, "name", *[F.col(c).alias("_t" + c) for c in VEC])
    pairs = visits.join(tracks, ["cell", *part])
    if exclude_key:
        pairs = pairs.where(F.coalesce(F.col("name") != F.col("key"), F.lit(True)))
    distance = quantized_distance([F.col("_t" + c) for c in VEC], [F.col(c) for c in VEC])
    return pairs.select(*SEARCH, "bound", "name", distance.alias("distance"))


def visited_cells(
    searches: DataFrame, index: DataFrame, boxes: DataFrame, k: int, part: Sequence[str], exclude_key: bool
) -> DataFrame:
    """The cells that can hold one of the k nearest titles of each search, with ``bound`` and ``tracks``."""
    table = boxes.agg(F.collect_list(F.struct(*boxes.columns))).scalar()

    def with_boxes(rows: DataFrame) -> DataFrame:
        """Each search with each box of its cluster, as rows: these are compared in compiled code, array elements are not."""
        met = rows.withColumn("_boxes", table).select(*rows.columns, F.explode("_boxes").alias("_box"))
        return met.where(F.col("_box.cluster") == F.col("cluster")) if part else met

    # One title may be the excluded key, so a home needs one more than k.
    homes = with_boxes(searches).where(F.col("_box.titles") > k)
    homes = homes.select(*SEARCH, F.col("_box.cell").alias("cell"), box_distance(F.col("_box")).alias("_far"))
    homes = homes.groupBy(*SEARCH).agg(F.min_by("cell", "_far").alias("cell"))
    at_home = searches.join(homes, SEARCH).withColumn("bound", F.lit(None).cast("bigint"))
    # Least distances of different hash buckets belong to different titles, so
    # the k-th of them is no less than the distance of the k-th title.
    found = candidates(at_home, index, part, exclude_key).groupBy(*SEARCH, F.pmod(F.xxhash64("name"), F.lit(64)))
    found = found.agg(F.min("distance").alias("distance")).groupBy(*SEARCH)
    bounds = found.agg(F.get(F.array_sort(F.collect_list("distance")), F.lit(k - 1)).alias("bound"))

    near = with_boxes(searches.join(bounds, SEARCH, "left"))
    near = near.where(F.col("bound").isNull() | (box_distance(F.col("_box")) <= F.col("bound")))
    return near.select("*", "_box.cell", "_box.tracks").drop("_box")


def nearest_titles(
    seeds: DataFrame,
    index: DataFrame,
    k: int = 5,
    within_cluster: bool = True,
    exclude_key: bool = True,
    boxes: DataFrame | None = None,
    seeds_fixed: bool = False,
) -> DataFrame:
    """Top-k distinct titles per seed row.

    seeds: any columns plus ``key`` (the seed title), s0..s8 and, when
    ``within_cluster``, ``cluster``.  index: ``track_id``, ``name``, s0..s8,
    ``cluster`` and, if it was stored with them, its cells.  Returns the seed
    columns plus ``rank``, ``name``, ``distance``.  A caller that searches the
    same index many times passes its ``cell_boxes``.  ``seeds_fixed`` says the
    seeds are already materialized and deterministic (a persisted micro-batch),
    so they are not checkpointed again.
    """
    workspace.shared_root(seeds.sparkSession)
    part = ["cluster"] if within_cluster else []
    ident = ["key", *part, *VEC]
    # A search is identified by 120 bits of the sha-256 of its key, cluster and vector.
    sig = F.sha2(F.to_json(F.struct(*ident)), 256)
    seeds = seeds.withColumn("_sid", _hex_long(sig, 1)).withColumn("_sid2", _hex_long(sig, 16))
    if not seeds_fixed:
        seeds = seeds.checkpoint()
    searches = seeds.select(*SEARCH, *ident).dropDuplicates(SEARCH)
    if "cell" not in index.columns:
        index = with_cells(index.select("track_id", "name", *part, *VEC).checkpoint())
    if boxes is None:
        boxes = cell_boxes(index, within_cluster)

    visits = visited_cells(searches, index, boxes, k, part, exclude_key)
    pairs = candidates(visits, index, part, exclude_key)
    pairs = pairs.where(F.col("bound").isNull() | (F.col("distance") <= F.col("bound")))
    titles = pairs.groupBy(*SEARCH, "name").agg(F.min("distance").alias("distance"))
    order = Window.partitionBy(*SEARCH).orderBy(F.col("distance").asc(), F.col("name").asc_nulls_last())
    top = titles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return seeds.join(top.select(*SEARCH, "rank", "name", "distance"), SEARCH).drop(*SEARCH)


def nearest_to_one(seed: DataFrame, index: DataFrame, k: int = 5, exclude_key: bool = True) -> DataFrame:
    """Top-k distinct titles for a single seed: what ``nearest_titles`` returns, by one pass over the index.

    ``seed`` has at most one row. Its values enter the plan as constants, so with a
    ``cluster`` only that partition of a stored index is read. Distances per title
    are combined before the shuffle.
    """
    one = seed.head()
    if one is None:
        one = dict.fromkeys(seed.columns)
        index = index.limit(0)
    if "cluster" in seed.columns:
        index = index.where(F.col("cluster") == F.lit(one["cluster"]))
    if exclude_key:
        index = index.where(F.coalesce(F.col("name") != F.lit(one["key"]), F.lit(True)))
    distance = quantized_distance([F.col(c) for c in VEC], [F.lit(one[c]).cast("double") for c in VEC])
    titles = index.groupBy("name").agg(F.min(distance).alias("distance"))
    best = titles.orderBy(F.col("distance").asc(), F.col("name").asc_nulls_last()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("distance").asc(), F.col("name").asc_nulls_last())))
    known = [F.lit(one[c]).cast(seed.schema[c].dataType).alias(c) for c in seed.columns if c not in VEC]
    return ranked.select(*known, "rank", "name", "distance")
