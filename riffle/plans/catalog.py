"""Catalog jobs: feature lookups, catalog validation, the feature table and its scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import catalog as cat
from riffle.operators.centres import first_tracks_as_centres, inertia, label_by_centres, silhouette
from riffle.operators.scaling import as_array, fit_scales, scaled_columns
from riffle.operators.summary import summarize
from riffle.plans.sqlparts import INDEX_CTE, LABELLED_CTE, SCALED_CTE, sqdist
from riffle.schema import FEATURES
from riffle.sources.tables import read_catalog, read_table

FEATURE_COLUMNS = ", ".join(FEATURES)


def latest_track_features(spark: SparkSession, base: str) -> DataFrame:
    """The most recent feature lookup per track id, all columns as fetched."""
    feats = read_table(spark, base, "track_features")
    latest = cat.latest_per_key(feats, "id", "fetched_at")
    return latest.select(
        "id", *FEATURES, "mode", "key", "duration_ms", "time_signature", "fetched_at"
    )


LATEST_TRACK_FEATURES_SQL = f"""
SELECT id, {FEATURE_COLUMNS}, mode, key, duration_ms, time_signature, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM track_features)
WHERE rn = 1
"""


def catalog_feature_quality(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate documents and tracks lacking usable features, before training."""
    return cat.feature_quality(read_catalog(spark, base))


CATALOG_FEATURE_QUALITY_SQL = f"""
WITH {INDEX_CTE.strip()}
SELECT (SELECT count(*) FROM track_catalog) AS documents,
       (SELECT count(DISTINCT id) FROM track_catalog) AS distinct_ids,
       (SELECT count(*) - count(DISTINCT id) FROM track_catalog) AS duplicate_documents,
       (SELECT count(*) FROM first_doc WHERE audio_features IS NULL) AS missing_features,
       (SELECT count(*) FROM first_doc WHERE audio_features IS NOT NULL) - (SELECT count(*) FROM idx) AS invalid_features,
       (SELECT count(*) FROM idx) AS indexed
"""


def catalog_feature_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per indexable track: title, artist names and the nine raw features."""
    return cat.feature_table(read_catalog(spark, base))


CATALOG_FEATURE_TABLE_SQL = f"""
WITH {INDEX_CTE.strip()}
SELECT track_id, name, artists, {FEATURE_COLUMNS} FROM idx
"""


def fixed_index(spark: SparkSession, base: str) -> DataFrame:
    """The index, computed once and checkpointed: later steps read it instead of
    regrouping the whole catalog again."""
    from riffle import workspace

    workspace.shared_root(spark)
    return cat.feature_table(read_catalog(spark, base)).checkpoint()


def scaled_index(spark: SparkSession, base: str, with_scales: bool = False):
    """The index with its features scaled to unit sample deviation, as s0..s8."""
    index = fixed_index(spark, base)
    scales = fit_scales(index)
    scaled = index.select("*", *scaled_columns(scales))
    return (scaled, scales) if with_scales else scaled


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Every index track's nine features divided by their sample standard deviations."""
    return scaled_index(spark, base).select("track_id", as_array().alias("standardized"))


STANDARDIZE_FEATURES_SQL = f"""
WITH {SCALED_CTE.strip()}
SELECT track_id, [s1, s2, s3, s4, s5, s6, s7, s8, s9] AS standardized FROM scaled
"""


def catalog_display_fields(spark: SparkSession, base: str) -> DataFrame:
    """Artist names and credits, primary artist and image, and mm:ss duration per track."""
    return cat.display_fields(read_catalog(spark, base))


CATALOG_DISPLAY_FIELDS_SQL = """
WITH first_doc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY stored_at, doc_id) AS rn
                 FROM track_catalog) WHERE rn = 1
)
SELECT id,
       list_transform(artists, lambda a: a.name) AS artist_names,
       coalesce(array_to_string(list_filter(list_transform(artists, lambda a: a.name), lambda n: n IS NOT NULL), chr(10)), '') AS artist_line,
       artists[1].name AS primary_artist,
       album.images[1].url AS primary_image,
       CASE WHEN duration_ms IS NULL THEN NULL ELSE
         printf('%02d:%02d', CAST(floor(duration_ms / 60000) AS BIGINT),
                CAST(floor((duration_ms % 60000) / 1000) AS BIGINT)) END AS duration_text
FROM first_doc
"""


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    scaled = scaled_index(spark, base)
    centres = first_tracks_as_centres(scaled)
    return label_by_centres(scaled, centres)


def assign_nearest_centroid(spark: SparkSession, base: str) -> DataFrame:
    """Every index track labelled by the nearest of five stand-in centres.

    The centres are the scaled vectors of the five tracks with the smallest
    ids, so labels are reproducible without training.
    """
    return _labelled(spark, base).select("track_id", "prediction", "distance_sq")


ASSIGN_NEAREST_CENTROID_SQL = f"""
WITH {LABELLED_CTE.strip()}
SELECT track_id, CAST(label AS INTEGER) AS prediction, dsq AS distance_sq FROM labelled
"""


def inertia_for_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Sum of squared distances from each scaled track to its nearest stand-in centre."""
    return inertia(_labelled(spark, base))


INERTIA_FOR_CENTROIDS_SQL = f"""
WITH {LABELLED_CTE.strip()}
SELECT count(*) AS tracks, sum(dsq) AS inertia FROM labelled
"""


def silhouette_for_labels(spark: SparkSession, base: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the stand-in labelling."""
    return silhouette(_labelled(spark, base))


SILHOUETTE_FOR_LABELS_SQL = f"""
WITH {LABELLED_CTE.strip()},
lab AS (SELECT l.label, x.* FROM scaled x JOIN labelled l USING (track_id)),
per_label AS (
  SELECT a.track_id, a.label AS la, b.label AS lb, sum({sqdist("a", "b")}) AS s, count(*) AS n
  FROM lab a JOIN lab b ON a.track_id <> b.track_id GROUP BY ALL
),
ab AS (
  SELECT x.track_id,
         max(CASE WHEN p.la = p.lb THEN p.s / p.n END) AS a,
         min(CASE WHEN p.la <> p.lb THEN p.s / p.n END) AS b
  FROM lab x LEFT JOIN per_label p USING (track_id) GROUP BY x.track_id
)
SELECT count(*) AS tracks, CAST((SELECT count(DISTINCT label) FROM lab) AS INTEGER) AS clusters,
       avg(CASE WHEN a IS NULL OR b IS NULL THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM ab
"""


def cluster_preview(spark: SparkSession, base: str) -> DataFrame:
    """Five tracks per stand-in cluster: the smallest track ids, ranked 1-5."""
    from pyspark.sql import Window

    labelled = _labelled(spark, base)
    w = Window.partitionBy("prediction").orderBy("track_id")
    return (
        labelled.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 5)
        .select(F.col("prediction").alias("cluster"), "rank", "track_id", "name")
    )


CLUSTER_PREVIEW_SQL = f"""
WITH {LABELLED_CTE.strip()}
SELECT CAST(label AS INTEGER) AS cluster, CAST(rank AS INTEGER) AS rank, track_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY track_id) AS rank FROM labelled)
WHERE rank <= 5
"""


def summarize_catalog(spark: SparkSession, base: str) -> DataFrame:
    """At most 5,000 weighted tracks whose inertia for any centres is close to that of the whole index."""
    return summarize(scaled_index(spark, base)).select("track_id", as_array().alias("standardized"), "weight")
