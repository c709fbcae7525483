"""A small weighted summary of the scaled index, for trying out cluster counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.vector import squared_distance
from riffle.operators.scaling import VEC


def summarize(scaled: DataFrame, size: int = 5000, salt: int = 42) -> DataFrame:
    """At most ``size`` rows of ``scaled`` (``track_id``, s0..s8) with a ``weight`` each.

    An index of up to ``size`` tracks is returned whole. Of a larger one, a track is
    taken with a chance that grows with its squared distance from the mean, so that
    outliers, which weigh most in the inertia, are well covered. Its weight is the
    inverse of that chance, scaled so that all weights add up to the number of tracks.
    The draw is a hash of the id: a repeated run takes the same tracks. Costs two
    aggregates and one filter, whatever the size of the index.
    """
    stats = scaled.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in VEC]).first()
    if stats["n"] <= size:
        return scaled.withColumn("weight", F.lit(1.0))
    away = squared_distance([F.col(c) for c in VEC], [stats[c] for c in VEC])
    spread = scaled.agg(F.sum(away)).first()[0]
    # The number taken varies by its square root at most, so this aims seven deviations below the limit.
    aim = size - 7 * size**0.5
    share = F.lit(0.5 / stats["n"]) + (0.5 * away / spread if spread > 0 else F.lit(0.5 / stats["n"]))
    chance = F.least(F.lit(1.0), F.lit(aim) * share)
    draw = F.pmod(F.xxhash64("track_id", F.lit(salt)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    taken = scaled.withColumn("_chance", chance).where(draw < F.col("_chance")).withColumn("weight", 1 / F.col("_chance"))
    total = taken.agg(F.sum("weight")).first()[0]
    return taken.withColumn("weight", F.col("weight") * F.lit(stats["n"] / total)).drop("_chance")
