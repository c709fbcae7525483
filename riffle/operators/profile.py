"""Taste profiles: means of the raw audio features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.schema import FEATURES


def feature_mean(c: str) -> Column:
    """Mean skipping null and NaN values; null when none remain."""
    col = F.col(c)
    return F.avg(F.when(~F.isnan(col), col)).alias(c)


def taste_profile(
    df: DataFrame, by: Sequence[Column | str] = (), features: Sequence[str] = FEATURES, rows: bool = True
) -> DataFrame:
    """Per group (or over everything when ``by`` is empty): row count and feature means.

    Every row counts, repeats included; partial aggregation runs map-side, so
    a listener with a huge history is no hot spot.
    """
    aggs = ([F.count(F.lit(1)).alias("rows")] if rows else []) + [feature_mean(f) for f in features]
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(*aggs)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
