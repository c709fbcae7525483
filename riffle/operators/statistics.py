"""Feature statistics that can be merged, so new tracks update them without the old ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.schema import FEATURES


def feature_moments(index: DataFrame) -> DataFrame:
    """Per feature: number of tracks, mean, and sum of squared deviations from it. Always nine rows."""
    per = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}_mean").alias("mean"), F.col(f"{f}_squares").alias("squares")) for f in FEATURES]
    sums = [s for f in FEATURES for s in (F.avg(f).alias(f"{f}_mean"), (F.var_pop(f) * F.count(f)).alias(f"{f}_squares"))]
    return index.agg(F.count(F.lit(1)).alias("tracks"), *sums).select("tracks", F.inline(F.array(*per)))


def merged_moments(parts: DataFrame) -> DataFrame:
    """The moments of all tracks together, from those of separate parts."""
    tracks = F.sum("tracks")
    mean = F.try_divide(F.sum(F.col("tracks") * F.col("mean")), tracks)
    means = parts.groupBy("feature").agg(tracks.alias("_tracks"), mean.alias("_mean"))
    apart = F.col("mean") - F.col("_mean")
    squares = F.sum(F.col("squares") + F.col("tracks") * apart * apart)
    merged = parts.join(means, "feature").groupBy("feature", "_tracks", "_mean").agg(squares.alias("squares"))
    return merged.withColumnsRenamed({"_tracks": "tracks", "_mean": "mean"})


def scale_of(tracks: Column, squares: Column) -> Column:
    """Sample standard deviation; null for fewer than two tracks."""
    return F.when(tracks > 1, F.sqrt(squares / (tracks - 1)))
