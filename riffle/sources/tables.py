"""Stored tables: each table is one Parquet dataset named ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riffle.schema import TIMING


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base, name))


def read_catalog(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "track_catalog")


def read_history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "play_history")


def read_timings(spark: SparkSession, base: str) -> DataFrame:
    """Batch latency logs, read with their declared schema."""
    return spark.read.schema(TIMING).parquet(table_path(base, "latency_log"))
