"""Recommendation jobs: the nearest distinct titles to a seed play.

Clustered variants search the seed's cluster only; exhaustive variants the
whole index.  Both use the same exact, distributed search
(``riffle.operators.search.nearest_titles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.functions.json import to_json_message
from riffle.operators.centres import first_tracks_as_centres, label_by_centres
from riffle.operators.model import TrackModel, ensure_track_model, file_digest
from riffle.operators.releases import model_in_service
from riffle.operators.scaling import VEC
from riffle.operators.search import nearest_titles, nearest_to_one
from riffle.operators.seeds import choose_seeds, seed_token_sql
from riffle.operators.sinks import TopicSink, materialize, publish
from riffle.plans.catalog import scaled_index
from riffle.plans.sqlparts import LABELLED_CTE, SCALED_CTE, VALID_PLAYS_WHERE, sqdist
from riffle.schema import FEATURES
from riffle.sources.tables import read_catalog, read_history, table_path

RECOMMENDATION_TOPIC = "recommendations"


def load_model(spark: SparkSession, base: str, releases: str | None = None) -> tuple[TrackModel, DataFrame]:
    """The model in service by the log ``releases``; without one, the catalog's own, trained once per catalog."""
    if releases:
        return model_in_service(spark, releases)
    path = table_path(base, "track_catalog")
    return ensure_track_model(spark, read_catalog(spark, base), source=path, content=file_digest(spark, path))


def publish_recommendations(recs: DataFrame, spark: SparkSession, sink: TopicSink | None, extra=()) -> None:
    value = to_json_message("name", "distance", "key", *extra)
    publish(recs, value, sink or TopicSink.in_workspace(spark, RECOMMENDATION_TOPIC))


def listener_seeds(spark: SparkSession, base: str, scales) -> DataFrame:
    return choose_seeds(read_history(spark, base).where(F.col("user_id").isNotNull()), ["user_id"], scales)


def recommend_per_listener(
    spark: SparkSession, base: str, sink: TopicSink | None = None, releases: str | None = None
) -> DataFrame:
    """Per listener: a seed play, and the five nearest distinct titles of its cluster."""
    model, index = load_model(spark, base, releases)
    seeds = model.assign(listener_seeds(spark, base, model.scales), label="cluster", centroid=None)
    recs = nearest_titles(seeds, index.withColumnRenamed("prediction", "cluster"), within_cluster=True)
    recs = materialize(
        recs.select("user_id", "seed_track_id", "key", "rank", "name", "distance", "cluster"),
        "recommend_per_listener",
    )
    publish_recommendations(recs, spark, sink)
    return recs


def recommend_exhaustive_per_listener(
    spark: SparkSession, base: str, sink: TopicSink | None = None, releases: str | None = None
) -> DataFrame:
    """Per listener: a seed play, and the five nearest distinct titles of the whole catalog."""
    if releases:
        model, index = load_model(spark, base, releases)
        scales = model.scales
    else:
        index, scales = scaled_index(spark, base, with_scales=True)
    seeds = listener_seeds(spark, base, scales)
    recs = nearest_titles(seeds, index, within_cluster=False)
    recs = materialize(
        recs.select("user_id", "seed_track_id", "key", "rank", "name", "distance"),
        "recommend_exhaustive_per_listener",
    )
    publish_recommendations(recs, spark, sink)
    return recs


def recommend_in_fixed_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clustered per-listener recommendation with stand-in centres, so results are exact."""
    index, scales = scaled_index(spark, base, with_scales=True)
    centres = first_tracks_as_centres(index)
    index = label_by_centres(index, centres, label="cluster")
    seeds = label_by_centres(listener_seeds(spark, base, scales), centres, label="cluster")
    recs = nearest_titles(seeds, index, within_cluster=True)
    return recs.select("user_id", "seed_track_id", "key", "rank", "name", "distance", "cluster")


_PLAY_SCALED = ", ".join(
    f"CASE WHEN sd_{f} = 0 OR isnan(sd_{f}) THEN 0.0 ELSE {f} / sd_{f} END AS s{i + 1}" for i, f in enumerate(FEATURES)
)

_SEEDS_CTE = f""",
plays AS (
  SELECT p.*, {_PLAY_SCALED} FROM play_history p, scales
  WHERE user_id IS NOT NULL AND {VALID_PLAYS_WHERE}
),
seeds AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {seed_token_sql()}, track_id) AS rn
                 FROM plays) WHERE rn = 1
)"""

_RANK_TAIL = """
best AS (
  SELECT user_id, seed_track_id, key, cluster, name, min(distance) AS distance FROM cand GROUP BY ALL
)
SELECT user_id, seed_track_id, key, CAST(rank AS INTEGER) AS rank, name, distance{cluster} FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance, name NULLS LAST) AS rank FROM best)
WHERE rank <= 5
"""

RECOMMEND_EXHAUSTIVE_PER_LISTENER_SQL = f"""
WITH {SCALED_CTE.strip()}{_SEEDS_CTE},
cand AS (
  SELECT s.user_id, s.track_id AS seed_track_id, s.track_name AS key, 0 AS cluster, x.name,
         CAST(floor(100000.0 * sqrt({sqdist("x", "s")})) AS BIGINT) AS distance
  FROM seeds s, scaled x
  WHERE x.name IS NULL OR s.track_name IS NULL OR x.name <> s.track_name
),
{_RANK_TAIL.strip().format(cluster="")}
"""

RECOMMEND_IN_FIXED_CLUSTERS_SQL = f"""
WITH {LABELLED_CTE.strip()}{_SEEDS_CTE},
seed_dists AS (
  SELECT s.*, c.c, {sqdist("s", "c")} AS dsq FROM seeds s, centres c
),
seed_lab AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY dsq, c) AS r FROM seed_dists) WHERE r = 1
),
lab_idx AS (
  SELECT x.*, l.label FROM scaled x JOIN labelled l USING (track_id)
),
cand AS (
  SELECT s.user_id, s.track_id AS seed_track_id, s.track_name AS key, CAST(s.c AS INTEGER) AS cluster, x.name,
         CAST(floor(100000.0 * sqrt({sqdist("x", "s")})) AS BIGINT) AS distance
  FROM seed_lab s JOIN lab_idx x ON x.label = s.c
  WHERE x.name IS NULL OR s.track_name IS NULL OR x.name <> s.track_name
),
{_RANK_TAIL.strip().format(cluster=", cluster")}
"""


def nearest_to_top_track(spark: SparkSession, base: str) -> DataFrame:
    """The five titles nearest to the archive's most-played track, over the whole catalog."""
    plays = read_history(spark, base).where(F.col("track_id").isNotNull())
    # Map-side partial counts: the hot track costs one row per task before the shuffle.
    counts = plays.groupBy("track_id").agg(F.count(F.lit(1)).alias("plays"))
    track, times = counts.orderBy(F.col("plays").desc(), F.col("track_id").asc()).head() or (None, None)
    index = scaled_index(spark, base)
    seed = index.where(F.col("track_id") == F.lit(track)).select(
        F.col("track_id").alias("seed_track_id"), F.lit(times).cast("bigint").alias("plays"), F.col("name").alias("key"), *VEC
    )
    # An untitled seed is not excluded by its title, so its own row goes first.
    others = index.where(F.col("track_id") != F.lit(track))
    recs = nearest_to_one(seed, others)
    return recs.select("seed_track_id", "plays", "key", "rank", "name", "distance")


NEAREST_TO_TOP_TRACK_SQL = f"""
WITH {SCALED_CTE.strip()},
top AS (
  SELECT track_id, count(*) AS plays FROM play_history WHERE track_id IS NOT NULL
  GROUP BY track_id ORDER BY plays DESC, track_id LIMIT 1
),
seed AS (SELECT t.plays, x.* FROM top t JOIN scaled x USING (track_id)),
cand AS (
  SELECT s.track_id AS seed_track_id, s.plays, s.name AS key, x.name,
         CAST(floor(100000.0 * sqrt({sqdist("x", "s")})) AS BIGINT) AS distance
  FROM seed s, scaled x
  WHERE x.track_id <> s.track_id AND (x.name IS NULL OR s.name IS NULL OR x.name <> s.name)
),
best AS (SELECT seed_track_id, plays, key, name, min(distance) AS distance FROM cand GROUP BY ALL)
SELECT seed_track_id, plays, key, CAST(rank AS INTEGER) AS rank, name, distance FROM (
  SELECT *, row_number() OVER (ORDER BY distance, name NULLS LAST) AS rank FROM best) WHERE rank <= 5
"""


def similar_tracks_from_history(spark: SparkSession, base: str, releases: str | None = None) -> DataFrame:
    """One seed play of the whole archive, and the five nearest titles of its cluster, its own title included."""
    model, index = load_model(spark, base, releases)
    seed = choose_seeds(read_history(spark, base), [], model.scales)
    seed = model.assign(seed, label="cluster", centroid=None)
    recs = nearest_to_one(seed, index.withColumnRenamed("prediction", "cluster"), exclude_key=False)
    return recs.select("seed_track_id", "key", "cluster", "rank", "name", "distance")


def recommendation_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How closely the cluster-filtered search approximates the exhaustive one, per listener."""
    model, index = load_model(spark, base)
    seeds = model.assign(listener_seeds(spark, base, model.scales), label="cluster", centroid=None)
    seeds = materialize(seeds, "agreement_seeds")
    idx = index.withColumnRenamed("prediction", "cluster")
    clustered = nearest_titles(seeds, idx, within_cluster=True).select(
        "user_id", "seed_track_id", "rank", "name", F.col("distance").alias("c_distance")
    )
    exhaustive = nearest_titles(seeds.drop("cluster"), idx.drop("cluster"), within_cluster=False).select(
        "user_id", "rank", "name", F.col("distance").alias("e_distance")
    )
    c_stats = clustered.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("clustered_count"),
        F.collect_list(F.struct("rank", "name", "c_distance")).alias("c"),
    )
    e_stats = exhaustive.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("exhaustive_count"),
        F.collect_list(F.struct("rank", "name", "e_distance")).alias("e"),
    )
    both = seeds.select("user_id", "seed_track_id").join(c_stats, "user_id", "left").join(e_stats, "user_id", "left")
    c = F.coalesce(F.col("c"), F.array().cast("array<struct<rank:int,name:string,c_distance:bigint>>"))
    e = F.coalesce(F.col("e"), F.array().cast("array<struct<rank:int,name:string,e_distance:bigint>>"))
    c_names = F.transform(c, lambda x: x["name"])
    e_names = F.transform(e, lambda x: x["name"])
    overlap = F.size(F.filter(c_names, lambda n: F.array_contains(e_names, n) | (n.isNull() & F.exists(e_names, lambda m: m.isNull()))))
    gap = F.aggregate(
        c,
        F.lit(0).cast("bigint"),
        lambda acc, x: acc
        + F.coalesce(
            F.get(F.filter(e, lambda y: y["rank"] == x["rank"]), 0)["e_distance"].cast("bigint") * F.lit(-1)
            + x["c_distance"],
            F.lit(0).cast("bigint"),
        ),
    )
    ccount = F.coalesce("clustered_count", F.lit(0))
    ecount = F.coalesce("exhaustive_count", F.lit(0))
    return both.select(
        "user_id",
        "seed_track_id",
        ccount.alias("clustered_count"),
        ecount.alias("exhaustive_count"),
        overlap.cast("int").alias("overlap"),
        F.when(ecount > 0, overlap / ecount).alias("recall"),
        gap.alias("gap"),
    )
