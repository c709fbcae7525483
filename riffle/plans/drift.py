"""How far newly crawled tracks move the feature statistics that the model was trained on."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle import workspace
from riffle.operators.catalog import feature_table
from riffle.operators.ingest import absent, first_hits, with_features
from riffle.operators.model import file_digest, fingerprint
from riffle.operators.sinks import materialize
from riffle.operators.statistics import feature_moments, merged_moments, scale_of
from riffle.sources.tables import read_catalog, read_table, table_path


def catalog_moments(spark: SparkSession, base: str) -> DataFrame:
    """The catalog's feature moments: read if this state of the catalog has stored ones, else computed and stored."""
    path = table_path(base, "track_catalog")
    stored = workspace.path(spark, "moments", fingerprint(source=path, content=file_digest(spark, path)))
    try:
        return spark.read.parquet(stored)
    except AnalysisException:
        feature_moments(feature_table(read_catalog(spark, base))).coalesce(1).write.mode("ignore").parquet(stored)
        return spark.read.parquet(stored)


def feature_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Per feature: statistics of the stored and of newly crawled tracks, the grown scale, and the shift in old scales.

    After the first run on a catalog, only its ids are read, to tell new tracks; the
    rest comes from stored moments. The moments of old and new tracks together are
    stored as well, for whoever trains next.
    """
    new = absent(first_hits(read_table(spark, base, "search_pages")), read_catalog(spark, base).select("id"))
    new = with_features(new, read_table(spark, base, "track_features")).withColumn("doc_id", F.lit(""))
    parts = catalog_moments(spark, base).withColumn("new", F.lit(False))
    parts = materialize(parts.unionByName(feature_moments(feature_table(new)).withColumn("new", F.lit(True))), "feature-moments")
    grown = materialize(merged_moments(parts), "grown-moments")

    def side(new: bool, prefix: str) -> DataFrame:
        names = {"tracks": f"{prefix}_tracks", "mean": f"{prefix}_mean", "squares": f"{prefix}_squares"}
        return parts.where(F.col("new") == new).drop("new").withColumnsRenamed(names)

    rows = side(False, "old").join(side(True, "new"), "feature").join(grown, "feature")
    rows = rows.withColumn("old_scale", scale_of(F.col("old_tracks"), F.col("old_squares")))
    return rows.select(
        "feature", "old_tracks", "new_tracks", "old_mean", "new_mean", "old_scale",
        scale_of(F.col("tracks"), F.col("squares")).alias("grown_scale"),
        F.try_divide(F.col("new_mean") - F.col("old_mean"), F.col("old_scale")).alias("shift"),
    )
