"""Taking crawled tracks into the catalog, refitting the recommender on it, and putting it into service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle import workspace
from riffle.operators.ingest import grow_catalog
from riffle.operators.model import TrackModel, ensure_track_model
from riffle.operators.releases import latest_release, model_in_service, put_in_service
from riffle.operators.sinks import materialize
from riffle.plans.recommend import load_model
from riffle.sources.tables import read_catalog, read_table, table_path


def refit(spark: SparkSession, base: str) -> tuple[DataFrame, TrackModel, DataFrame]:
    """The catalog grown by all tracks that the crawler found, and the model and index fitted on it."""
    grown = grow_catalog(
        read_catalog(spark, base), read_table(spark, base, "search_pages"), read_table(spark, base, "track_features")
    )
    grown = materialize(grown, "grown-catalog")
    return grown, *ensure_track_model(spark, grown.drop("is_new"), source=table_path(base, "track_catalog"))


def refresh_recommender(spark: SparkSession, base: str) -> DataFrame:
    """The clustered index of the catalog grown by all tracks that the crawler found.

    Writes the grown catalog, then stores the model refitted on it and its index
    under a version of their own. ``is_new`` marks tracks that the catalog lacked.
    """
    grown, _, index = refit(spark, base)
    added = grown.groupBy("id").agg({"is_new": "min"}).toDF("track_id", "is_new")
    return index.join(added, "track_id").select("track_id", "is_new", "name", "standardized", "prediction", "centroid")


def model_report(model: TrackModel, index: DataFrame) -> DataFrame:
    """One row: the model's version, scales and centres, and its inertia over its own index."""
    away = F.zip_with("standardized", "centroid", lambda x, c: (x - c) * (x - c))
    inertia = F.sum(F.aggregate(away, F.lit(0.0), lambda total, square: total + square))
    numbers = "array<double>"
    return index.agg(
        F.lit(model.version).alias("version"), F.count(F.lit(1)).alias("tracks"),
        F.lit(model.scales).cast(numbers).alias("scales"),
        F.array(*[F.lit(c) for c in model.centres]).cast(f"array<{numbers}>").alias("centres"),
        F.coalesce(inertia, F.lit(0.0)).alias("inertia"),
    )


def roll_out_model(spark: SparkSession, base: str, releases: str | None = None) -> DataFrame:
    """Refits the model on the grown catalog, puts it into service, and reports it beside the one it replaces.

    ``releases`` is the release log that the recommenders are given. They answer
    from the new model as soon as it is released. Without a log, a new one is begun
    with the catalog's own model.
    """
    releases = releases or workspace.fresh(spark, "releases", "recommender")
    if latest_release(spark, releases) is None:
        put_in_service(spark, releases, load_model(spark, base)[0])
    replaced = model_report(*model_in_service(spark, releases))
    _, model, index = refit(spark, base)
    put_in_service(spark, releases, model)
    columns = ["current", "version", "tracks", "scales", "centres", "inertia"]
    both = model_report(model, index).withColumn("current", F.lit(True)).unionByName(replaced.withColumn("current", F.lit(False)))
    return both.select(columns)
