"""Writing results: materialized tables and published topic messages."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle import workspace


@dataclass
class TopicSink:
    """Where messages of one topic go.

    ``format="kafka"`` publishes through Spark's Kafka sink (``options`` carry
    ``kafka.bootstrap.servers``); any file format appends Kafka-shaped
    ``key``/``value``/``topic`` rows under ``path`` instead.
    """

    topic: str
    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)

    @classmethod
    def in_workspace(cls, spark: SparkSession, topic: str) -> "TopicSink":
        return cls(topic=topic, path=workspace.fresh(spark, "topics", topic))


def envelope(value: Column, topic: str) -> list[Column]:
    return [
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    ]


def publish(df: DataFrame, value: Column, sink: TopicSink) -> None:
    """Send one message per row whose payload is ``value``."""
    out = df.select(*envelope(value, sink.topic))
    if sink.format == "kafka":
        out.write.format("kafka").option("topic", sink.topic).options(**sink.options).save()
    else:
        out.write.mode("append").format(sink.format).options(**sink.options).save(sink.path)


def read_published(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Messages written by ``publish`` to a file sink, payload as text."""
    return spark.read.format(sink.format).load(sink.path).select(
        "topic", F.col("value").cast("string").alias("value")
    )


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared workspace and read it back.

    Cuts lineage, so later steps (publishing, returning the result) read one
    fixed copy instead of recomputing the plan.
    """
    spark = df.sparkSession
    path = workspace.fresh(spark, "tables", name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
