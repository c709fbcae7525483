"""Cells of nearby tracks, so that a search reads only the tracks that can answer it.

A k-d tree with about as many leaves as the root of the number of tracks is
fitted to a bounded sample.  Every track falls into one leaf, its cell.  A
cell's bounding box covers all of its tracks, so the distance from a seed to the
box is never more than that to a track inside.  How well the sample fits the
catalog changes how much is read, never a result.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.functions.vector import DISTANCE_SCALE
from riffle.operators.scaling import VEC, as_array

SAMPLE = 1 << 14  # tracks that the tree is fitted to, at most
DEEPEST = 12  # levels of the tree: at most 4,096 cells, whose boxes take about 1 MB


def split_points(points: np.ndarray, depth: int) -> tuple[list[int], list[float]]:
    """Dimension and cut of every inner node, level by level: the widest dimension at its median."""
    dims, cuts, nodes = [], [], [points]
    for _ in range(depth):
        below = []
        for node in nodes:
            dim = int(np.argmax(np.ptp(node, axis=0))) if len(node) else 0
            cut = float(np.median(node[:, dim])) if len(node) else 0.0
            dims.append(dim)
            cuts.append(cut)
            low = node[:, dim] <= cut
            below += [node[low], node[~low]]
        nodes = below
    return dims, cuts


def with_cells(index: DataFrame) -> DataFrame:
    """Adds ``cell``, the leaf that each row's vector s0..s8 falls into."""
    depth = min(DEEPEST, max(1, round(math.log2(max(1, index.count())) / 2)))
    sample = index.orderBy(F.xxhash64("track_id")).limit(SAMPLE).select(*VEC).collect()
    dims, cuts = split_points(np.array(sample, float).reshape(-1, len(VEC)), depth)
    dim = F.split(F.lit(",".join(map(str, dims))), ",").cast("array<int>")
    cut = F.split(F.lit(",".join(map(repr, cuts))), ",").cast("array<double>")

    def child(node: Column, _: Column) -> Column:
        return node * 2 + 1 + (F.get(F.col("_vec"), F.get(dim, node)) > F.get(cut, node)).cast("int")

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.lit(0), child)
    return index.withColumn("_vec", as_array()).withColumn("cell", leaf).drop("_vec")


def cell_boxes(index: DataFrame, within_cluster: bool) -> DataFrame:
    """One row per cell (and cluster): its box, its number of tracks, and a lower bound on its titles."""
    part = ["cluster"] if within_cluster else []
    # Titles are hashed to the 64 bits of a number, so equal ones never count twice.
    bit = F.expr("shiftleft(1L, cast(pmod(xxhash64(name), 64) AS int))")
    return index.groupBy("cell", *part).agg(
        F.count(F.lit(1)).alias("tracks"),
        F.bit_count(F.bit_or(bit)).alias("titles"),
        *[F.min(c).alias("lo_" + c) for c in VEC],
        *[F.max(c).alias("hi_" + c) for c in VEC],
    )


def box_distance(box: Column) -> Column:
    """The least distance that a track in ``box`` can have from the vector in the columns s0..s8.

    Quantized as the distances between tracks are, and summed in the same order,
    so rounding never lifts it above one of them.
    """
    total = None
    for c in VEC:
        gap = F.greatest(box["lo_" + c] - F.col(c), F.col(c) - box["hi_" + c], F.lit(0.0))
        total = gap * gap if total is None else total + gap * gap
    return F.floor(F.lit(float(DISTANCE_SCALE)) * F.sqrt(total)).cast("bigint")
