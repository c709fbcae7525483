"""Distance and nearest-centre expressions over unrolled feature columns.

Vectors are kept as one column per dimension inside hot paths, so every
distance is a plain arithmetic expression that whole-stage codegen compiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DISTANCE_SCALE = 100000


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def squared_distance(xs: Sequence[Column], ys: Sequence) -> Column:
    """Sum of squared differences, added left to right in feature order."""
    total = None
    for x, y in zip(xs, ys):
        d = x - _col(y)
        term = d * d
        total = term if total is None else total + term
    return total


def quantized_distance(xs: Sequence[Column], ys: Sequence, scale: int = DISTANCE_SCALE) -> Column:
    """floor(scale * Euclidean distance) as bigint; truncation, not rounding."""
    return F.floor(F.lit(float(scale)) * F.sqrt(squared_distance(xs, ys))).cast("bigint")


def nearest_centre(xs: Sequence[Column], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index of the nearest centre, squared distance to it); ties go to the lower index."""
    return nearest_of([squared_distance(xs, c) for c in centres])


def nearest_of(dists: Sequence[Column]) -> tuple[Column, Column]:
    """(index of the least of ``dists``, that least); ties go to the lower index.

    The label is never null, so no null check on it is inferred and pushed
    below the projection that computes it.
    """
    best = dists[0] if len(dists) == 1 else F.least(*dists)
    label = None
    for i, d in enumerate(dists[:-1]):
        label = F.when(d == best, F.lit(i)) if label is None else label.when(d == best, F.lit(i))
    last = F.lit(len(dists) - 1)
    label = last if label is None else label.otherwise(last)
    return label.cast("int"), best


def centre_array(centres: Sequence[Sequence[float]], label: Column) -> Column:
    """The centre with the given label, as array<double>."""
    table = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    return F.element_at(table, label + 1)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def all_finite(cols: Sequence[Column]) -> Column:
    cond = None
    for c in cols:
        cond = is_finite(c) if cond is None else cond & is_finite(c)
    return cond
