"""Dense 1-based row numbers in a global order, without a single-task window.

A global ``row_number()`` with no partition runs in one task.  Instead the
rows are range-partitioned on the order (plus a hash tie-breaker, so one huge
group of equal keys still spreads), sorted within partitions and
checkpointed; per-partition counts give each partition its offset, and the
number of a row is that offset plus its position in the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle import workspace


def number_rows(df: DataFrame, order: Sequence[str], seq: str = "seq", partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    workspace.shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    fixed = (
        df.withColumn("_tie", tie)
        .repartitionByRange(n, *order, "_tie")
        .sortWithinPartitions(*order, "_tie")
        .checkpoint()
    )
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    placed = fixed.select("*", pid.alias("_part"), position.alias("_position"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    # One row per partition, so it can always be broadcast.
    numbered = placed.join(F.broadcast(starts), "_part")
    return numbered.withColumn(seq, F.col("_start") + F.col("_position") + 1).drop("_part", "_position", "_start", "_tie")
