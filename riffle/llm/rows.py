"""Keys for rows whose ids may repeat or be null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.operators.sinks import materialize


def number_rows(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Every row of ``docs`` as a ``document``, with a unique ``row`` key, its ``doc_id`` and its ``text``.

    The keys are written with the rows, so every later read finds the same ones.
    """
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-rows")
    return rows.select("row", "document", F.col("document").getField(id).alias("doc_id"), F.col("document").getField(text).alias("text"))
