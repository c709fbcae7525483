"""Labelling by nearest centre, inertia and silhouette for given centres."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.vector import centre_array, nearest_of, squared_distance
from riffle.operators.scaling import VEC


def label_by_centres(
    df: DataFrame,
    centres: Sequence[Sequence[float]],
    vec: Sequence[str] = VEC,
    label: str = "prediction",
    dist: str = "distance_sq",
    centroid: str | None = None,
) -> DataFrame:
    """Add the nearest centre's number (ties to the lower) and the squared distance to it."""
    # Distances first, as their own columns, so each is computed once per row.
    names = [f"_d{i}" for i in range(len(centres))]
    xs = [F.col(c) for c in vec]
    out = df.select("*", *[squared_distance(xs, c).alias(n) for n, c in zip(names, centres)])
    lab, d = nearest_of([F.col(n) for n in names])
    out = out.withColumn(label, lab).withColumn(dist, d).drop(*names)
    if centroid:
        out = out.withColumn(centroid, centre_array(centres, F.col(label)))
    return out


def first_tracks_as_centres(scaled: DataFrame, n: int = 5, vec: Sequence[str] = VEC) -> list[list[float]]:
    """Stand-in centres: the vectors of the n tracks with the smallest track_id.

    A top-n (TakeOrderedAndProject), not a full sort; n vectors reach the driver.
    """
    rows = scaled.orderBy("track_id").select(*vec).limit(n).collect()
    return [[float(r[c]) for c in vec] for r in rows]


def inertia(labelled: DataFrame, dist: str = "distance_sq") -> DataFrame:
    return labelled.agg(
        F.count(F.lit(1)).alias("tracks"),
        F.sum(dist).alias("inertia"),
    )


def silhouette(labelled: DataFrame, label: str = "prediction", vec: Sequence[str] = VEC) -> DataFrame:
    """Mean silhouette under squared Euclidean distance, in closed form.

    For a point x and cluster C, the mean squared distance to C's members is
    |x|^2 + mean|y|^2 - 2 x.mean(y); for x's own cluster the sum is scaled by
    1/(n-1) since x's distance to itself is 0.  Per-cluster sums are one small
    aggregate (one row per label); no pairs are formed.
    """
    norm = None
    for c in vec:
        t = F.col(c) * F.col(c)
        norm = t if norm is None else norm + t
    pts = labelled.select(F.col(label).alias("_l"), *vec).withColumn("_nn", norm)
    stats = (
        pts.groupBy("_l")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("_nn").alias("nn"), *[F.sum(c).alias(c) for c in vec])
        .collect()
    )
    stats = sorted(stats, key=lambda r: r["_l"])
    clusters = len(stats)
    per = []
    for r in stats:
        n = r["n"]
        dot = None
        for c in vec:
            t = F.col(c) * F.lit(float(r[c]))
            dot = t if dot is None else dot + t
        # sum over members y of |x - y|^2
        total = F.lit(float(n)) * F.col("_nn") + F.lit(float(r["nn"])) - F.lit(2.0) * dot
        per.append((r["_l"], n, total))
    own_n = None
    a = None
    for lab, n, total in per:
        cond = F.col("_l") == F.lit(lab)
        mean_own = (total / F.lit(float(n - 1))) if n > 1 else F.lit(None).cast("double")
        a = F.when(cond, mean_own) if a is None else a.when(cond, mean_own)
        own_n = F.when(cond, F.lit(n)) if own_n is None else own_n.when(cond, F.lit(n))
    b = None
    for lab, n, total in per:
        other = F.when(F.col("_l") != F.lit(lab), total / F.lit(float(n)))
        b = other if b is None else F.least(b, other)
    s = (
        F.when(own_n <= 1, F.lit(0.0))
        .when(b.isNull(), F.lit(0.0))
        .when((a == 0) & (b == 0), F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return pts.select(s.alias("_s")).agg(
        F.count(F.lit(1)).alias("tracks"),
        F.lit(clusters).cast("int").alias("clusters"),
        F.avg("_s").alias("silhouette"),
    )
