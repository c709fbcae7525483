"""The recommender's model: nine scales plus k-means centres, stored with its index.

The model and the clustered index are written under one version folder whose
name is a fingerprint of the training input and parameters.  A version is
never replaced: a second training of the same input loads the stored one.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle import workspace
from riffle.functions.vector import all_finite, nearest_centre
from riffle.operators.cells import with_cells
from riffle.operators.scaling import VEC, as_array, fit_scales, scaled_columns
from riffle.schema import FEATURES

MODEL_FORMAT = 2


@dataclass
class TrackModel:
    scales: list[float]
    centres: list[list[float]]
    features: list[str] = field(default_factory=lambda: list(FEATURES))

    def standardize(self, df: DataFrame) -> DataFrame:
        """Add the scaled features as columns s0..s8 (training-time scales)."""
        return df.select("*", *scaled_columns(self.scales, self.features))

    def assign(self, df: DataFrame, label: str = "prediction", centroid: str | None = "centroid") -> DataFrame:
        """Add the nearest centre's number (ties to the lower) and, optionally, the centre."""
        from riffle.operators.centres import label_by_centres

        return label_by_centres(df, self.centres, label=label, dist="_dist", centroid=centroid).drop("_dist")

    def to_json(self) -> str:
        return json.dumps(
            {"format": MODEL_FORMAT, "features": self.features, "scales": self.scales, "centres": self.centres}
        )

    @classmethod
    def from_json(cls, text: str) -> "TrackModel":
        d = json.loads(text)
        return cls(scales=d["scales"], centres=d["centres"], features=d["features"])


def valid_rows(df: DataFrame, features: Sequence[str] = FEATURES, id_col: str = "track_id") -> DataFrame:
    """Rows with an id and nine non-null, finite features."""
    return df.where(F.col(id_col).isNotNull() & all_finite([F.col(f) for f in features]))


def fit_centres(
    scaled: DataFrame,
    k: int,
    seed: int = 1,
    weight: str | None = None,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> tuple[list[list[float]], float]:
    """Distributed Euclidean k-means (k-means|| start) on the s0..s8 columns."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    cols = [array_to_vector(as_array()).alias("features")]
    if weight:
        cols.append(F.col(weight).cast("double").alias(weight))
    km = KMeans(k=k, seed=seed, featuresCol="features", maxIter=max_iter, tol=tol)
    if weight:
        km.setWeightCol(weight)
    fitted = km.fit(scaled.select(*cols))
    centres = [[float(x) for x in c] for c in fitted.clusterCenters()]
    return centres, float(fitted.summary.trainingCost)


def drop_empty_centres(scaled: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Keep only centres that are nearest to at least one row, in their order."""
    lab, _ = nearest_centre([F.col(c) for c in VEC], centres)
    used = {r[0] for r in scaled.select(lab.alias("l")).distinct().collect()}
    return [c for i, c in enumerate(centres) if i in used]


def train(
    df: DataFrame,
    k: int = 5,
    seed: int = 1,
    weight: str | None = None,
    scales: list[float] | None = None,
) -> TrackModel:
    """Fit scales and k-means on ``df`` (raw feature columns, valid rows only).

    With ``weight``, each row stands for that many identical rows; pass the
    ``scales`` of the unweighted rows then.
    """
    scales = scales if scales is not None else fit_scales(df)
    model = TrackModel(scales=scales, centres=[])
    scaled = model.standardize(df)
    spark = df.sparkSession
    workspace.shared_root(spark)
    # Reused by every k-means iteration; a reliable checkpoint survives executor loss.
    scaled = scaled.select(*VEC, *([weight] if weight else [])).checkpoint()
    centres, _ = fit_centres(scaled, k=k, seed=seed, weight=weight)
    model.centres = drop_empty_centres(scaled, centres)
    return model


def fingerprint(**params) -> str:
    return hashlib.sha1(json.dumps(params, sort_keys=True).encode()).hexdigest()[:16]


INDEX_COLUMNS = ["track_id", "name", "artists", *FEATURES, "standardized", "prediction", "centroid"]
SEARCH_COLUMNS = [*VEC, "cell"]  # what the nearest-title search reads besides


def clustered_index(model: TrackModel, index: DataFrame) -> DataFrame:
    """The index with its scaled vector, cell, cluster and centre."""
    return model.assign(with_cells(model.standardize(index))).withColumn("standardized", as_array())


def content_digest(catalog: DataFrame) -> list[str]:
    """Row count and an order-independent checksum of what training reads of the catalog."""
    read = F.xxhash64("id", "stored_at", "doc_id", "name", "artists", "audio_features")
    count, total = catalog.agg(F.count(F.lit(1)), F.sum(read.cast("decimal(38,0)"))).first()
    return [str(count), str(total)]


def file_digest(spark: SparkSession, path: str) -> list[str]:
    """Number of files below ``path`` and a checksum of their names, sizes and times; reads none of them."""
    files = spark.read.format("binaryFile").load(path)
    count, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return [str(count), str(total)]


def ensure_track_model(
    spark: SparkSession, catalog: DataFrame, source: str, k: int = 5, seed: int = 1, content: list[str] | None = None
) -> tuple[TrackModel, DataFrame]:
    """Load the model and index trained on the catalog as it is now, training them if absent.

    A changed catalog has another version, so new tracks are never left out. ``content``
    tells versions of the catalog apart, by default a checksum of all its rows.

    Returns the model and the stored index (``INDEX_COLUMNS`` and ``SEARCH_COLUMNS``).
    """
    from riffle.operators.catalog import feature_table

    version = fingerprint(source=source, content=content or content_digest(catalog), k=k, seed=seed, features=FEATURES, format=MODEL_FORMAT)
    folder = workspace.path(spark, "models", version)
    loaded = load_model(spark, folder)
    if loaded is not None:
        return loaded
    workspace.shared_root(spark)
    index = feature_table(catalog).checkpoint()
    model = train(index, k=k, seed=seed)
    index_path = f"{folder}/index-{uuid.uuid4().hex[:8]}"
    (
        clustered_index(model, index)
        .select(*INDEX_COLUMNS, *SEARCH_COLUMNS)
        .write.mode("errorifexists")
        .partitionBy("prediction")
        .parquet(index_path)
    )
    meta = json.loads(model.to_json())
    meta["index"] = index_path.rsplit("/", 1)[1]
    try:
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{folder}/model")
    except AnalysisException:
        pass  # another run stored this version first; use theirs
    loaded = load_model(spark, folder)
    if loaded is None:
        raise RuntimeError(f"model version {folder} could not be stored")
    return loaded


def load_model(spark: SparkSession, folder: str) -> tuple[TrackModel, DataFrame] | None:
    """The model and index stored in ``folder``, or None when it holds no model yet."""
    try:
        rows = spark.read.text(f"{folder}/model").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    meta = json.loads(rows[0][0])
    model = TrackModel.from_json(rows[0][0])
    model.version = folder.rstrip("/").rsplit("/", 1)[1]
    index = spark.read.parquet(f"{folder}/{meta['index']}")
    return model, index.withColumn("prediction", F.col("prediction").cast("int"))
