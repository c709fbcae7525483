"""Unit-variance scaling without centering (sample standard deviation)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.schema import FEATURES

VEC = [f"s{i}" for i in range(len(FEATURES))]


def fit_scales(df: DataFrame, features: Sequence[str] = FEATURES) -> list[float]:
    """Sample standard deviation per feature; 0.0 where it is zero or undefined.

    One distributed aggregate; only the nine numbers reach the driver.
    """
    row = df.agg(*[F.stddev_samp(f).alias(f) for f in features]).first()
    out = []
    for f in features:
        v = row[f]
        out.append(float(v) if v is not None and math.isfinite(v) else 0.0)
    return out


def scaled_columns(
    scales: Sequence[float], features: Sequence[str] = FEATURES, names: Sequence[str] = VEC
) -> list[Column]:
    """value / scale per feature, 0.0 where the scale is 0."""
    return [
        (F.col(f) / F.lit(s) if s != 0.0 else F.lit(0.0)).alias(n)
        for f, s, n in zip(features, scales, names)
    ]


def as_array(names: Sequence[str] = VEC) -> Column:
    return F.array(*[F.col(n) for n in names])
