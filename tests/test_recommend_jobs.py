import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riffle.operators.cells import cell_boxes, with_cells
from riffle.operators.scaling import VEC
from riffle.operators.search import nearest_titles, nearest_to_one, visited_cells
from riffle.plans import recommend
from tests.compare import check
from tests.conftest import data_dir

EXACT = [
    ("recommend_exhaustive_per_listener", recommend.RECOMMEND_EXHAUSTIVE_PER_LISTENER_SQL),
    ("recommend_in_fixed_clusters", recommend.RECOMMEND_IN_FIXED_CLUSTERS_SQL),
    ("nearest_to_top_track", recommend.NEAREST_TO_TOP_TRACK_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", EXACT, ids=[e[0] for e in EXACT])
def test_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    check(getattr(recommend, name)(spark, base), base, sql)


def _hand_index(spark):
    # Scaled two-dimensional vectors padded with zeros; t7 sits in another cluster.
    rows = [
        ("t1", "A", 0.0, 0.0, 0), ("t2", "A", 0.5, 0.0, 0), ("t3", "B", 3.0, 4.0, 0),
        ("t4", "B", 1.0, 0.0, 0), ("t5", "C", 0.0, 1.0, 0), ("t6", "D", 1.0, 2.0, 0),
        ("t7", "E", 0.25, 0.0, 1),
    ]
    df = spark.createDataFrame(rows, "track_id string, name string, x double, y double, cluster int")
    return df.select("track_id", "name", F.col("x").alias("s0"), F.col("y").alias("s1"),
                     *[F.lit(0.0).alias(f"s{i}") for i in range(2, 9)], "cluster")


def _seed(index, track):
    return index.where(F.col("track_id") == track).select(
        F.lit(1).alias("g"), F.col("name").alias("key"), *VEC, "cluster")


@pytest.mark.parametrize("stored", [True, False])
def test_hand_sized_neighbour_search(spark, stored):
    index = _hand_index(spark)
    if stored:
        index = with_cells(index)

    def run(seed, **kw):
        out = nearest_titles(_seed(index, seed), index, **kw)
        return [(r["name"], r["distance"]) for r in out.orderBy("rank").collect()]

    assert run("t1") == [("B", 100000), ("C", 100000), ("D", 223606)]
    assert run("t1", within_cluster=False) == [("E", 25000), ("B", 100000), ("C", 100000), ("D", 223606)]
    assert run("t1", exclude_key=False) == [("A", 0), ("B", 100000), ("C", 100000), ("D", 223606)]
    assert run("t7") == []

    def once(seed, **kw):
        return [(r["name"], r["distance"]) for r in nearest_to_one(seed, index, **kw).orderBy("rank").collect()]

    for track in ("t1", "t7"):
        assert once(_seed(index, track)) == run(track)
        assert once(_seed(index, track).drop("cluster")) == run(track, within_cluster=False)
        assert once(_seed(index, track), exclude_key=False) == run(track, exclude_key=False)
    assert once(_seed(index, "none")) == []


def test_null_titles_form_one_group_never_the_key(spark):
    rows = [("a", None, 1.0), ("b", None, 2.0), ("c", "X", 3.0), ("d", "K", 0.5)]
    index = spark.createDataFrame(rows, "track_id string, name string, x double").select(
        "track_id", "name", F.col("x").alias("s0"), *[F.lit(0.0).alias(f"s{i}") for i in range(1, 9)],
        F.lit(0).alias("cluster"))
    seeds = spark.createDataFrame([(1, "K")], "g int, key string").select(
        "g", "key", *[F.lit(0.0).alias(c) for c in VEC], F.lit(0).alias("cluster"))
    out = [(r["name"], r["distance"]) for r in nearest_titles(seeds, index).orderBy("rank").collect()]
    assert out == [(None, 100000), ("X", 300000)]


def test_per_listener_laws(spark):
    base = data_dir("sf0.01")
    recs = recommend.recommend_per_listener(spark, base).collect()
    _, index = recommend.load_model(spark, base)
    vectors = {r["track_id"]: (r["name"], r["prediction"], r["standardized"]) for r in index.collect()}
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    assert by_user
    for user, rows in by_user.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        names = [r["name"] for r in rows]
        assert len(set(names)) == len(names)
        assert all(n is None or n != rows[0]["key"] for n in names)
        assert all(a["distance"] <= b["distance"] for a, b in zip(rows, rows[1:]))
    # Distances are exact for the seed: recompute one listener by brute force.
    user, rows = next(iter(by_user.items()))
    plays = spark.read.parquet(f"{base}/play_history.parquet").where(
        (F.col("user_id") == user) & (F.col("track_id") == rows[0]["seed_track_id"])).first()
    model, _ = recommend.load_model(spark, base)
    seed = [plays[f] / s if s else 0.0 for f, s in zip(model.features, model.scales)]
    best = {}
    for name, pred, vec in vectors.values():
        if pred != rows[0]["cluster"] or name == rows[0]["key"]:
            continue
        d = math.floor(100000 * math.sqrt(sum((a - b) * (a - b) for a, b in zip(vec, seed))))
        best[name] = min(best.get(name, d), d)
    want = sorted(best.items(), key=lambda kv: (kv[1], kv[0] is None, kv[0] or ""))[:5]
    assert [(r["name"], r["distance"]) for r in rows] == want


def test_agreement_laws(spark):
    base = data_dir("sf0.01")
    rows = recommend.recommendation_agreement(spark, base).collect()
    assert rows
    for r in rows:
        assert r["overlap"] <= min(r["clustered_count"], r["exhaustive_count"])
        assert r["gap"] >= 0
        if r["exhaustive_count"]:
            assert r["recall"] == pytest.approx(r["overlap"] / r["exhaustive_count"])


def test_similar_tracks_keep_the_seed_title_in_its_cluster(spark):
    base = data_dir("sf0.01")
    rows = sorted(recommend.similar_tracks_from_history(spark, base).collect(), key=lambda r: r["rank"])
    assert 1 <= len(rows) <= 5
    assert len({r["seed_track_id"] for r in rows}) == 1
    assert all(a["distance"] <= b["distance"] for a, b in zip(rows, rows[1:]))
    assert rows[0]["name"] == rows[0]["key"] and rows[0]["distance"] == 0


def _random_index(spark, n):
    """Random vectors on few axes, with shared and missing titles and repeated points."""
    random = np.random.default_rng(n)
    points = np.round(random.normal(size=(n, len(VEC))) * [3, 2, 1, 0, 0, 0, 0, 0, 0], 3)
    points[: n // 10] = points[0]
    rows = [
        (f"t{i}", None if i % 17 == 0 else f"title {i % (n // 2)}", int(i % 3), *map(float, p)) for i, p in enumerate(points)
    ]
    return spark.createDataFrame(rows, "track_id string, name string, cluster int, " + ", ".join(f"{c} double" for c in VEC))


@pytest.mark.parametrize("clustered", [True, False])
@pytest.mark.parametrize("k", [5, 70])
def test_search_equals_brute_force(spark, clustered, k):
    index = _random_index(spark, 600).checkpoint()
    seeds = index.where("track_id LIKE '%7'").withColumnsRenamed({"name": "key", "track_id": "seed"})
    tracks, found = index.collect(), {}
    for r in nearest_titles(seeds, index, k=k, within_cluster=clustered).orderBy("rank").collect():
        found.setdefault(r["seed"], []).append((r["name"], r["distance"]))
    for seed in seeds.collect():
        best = {}
        for t in tracks:
            if (clustered and t["cluster"] != seed["cluster"]) or (t["name"] is not None and t["name"] == seed["key"]):
                continue
            total = 0.0
            for c in VEC:
                total += (t[c] - seed[c]) * (t[c] - seed[c])
            d = math.floor(100000 * math.sqrt(total))
            best[t["name"]] = min(best.get(t["name"], d), d)
        want = sorted(best.items(), key=lambda b: (b[1], b[0] is None, b[0] or ""))[:k]
        assert found[seed["seed"]] == want


def test_a_larger_catalog_is_read_in_smaller_parts(spark):
    shares = []
    for n in (1_000, 16_000):
        index = with_cells(_random_index(spark, n).checkpoint())
        # The first tenth of the tracks lies at one point, which no cell can split.
        others = index.where(F.substring("track_id", 2, 9).cast("int") >= n // 10).orderBy(F.xxhash64("track_id")).limit(50)
        searches = others.select(F.col("name").alias("key"), *VEC, F.xxhash64("track_id").alias("_sid"), F.lit(0).alias("_sid2"))
        searches = searches.checkpoint()
        visits = visited_cells(searches, index, cell_boxes(index, False), 5, [], True)
        shares.append(visits.agg(F.sum("tracks")).first()[0] / (50 * n))
    assert shares[1] < shares[0] / 2 and shares[1] < 0.1


def test_only_chosen_plays_are_scaled(spark):
    plan = recommend.listener_seeds(spark, data_dir("sf0.01"), [2.0] * 9)._jdf.queryExecution().optimizedPlan().toString()
    assert "/ 2.0" in plan[: plan.index("Join")] and "/ 2.0" not in plan[plan.index("Join") :]


def test_boxes_are_compared_in_compiled_code(spark):
    index = with_cells(_random_index(spark, 600)).checkpoint()
    searches = index.select(F.col("name").alias("key"), "cluster", *VEC, F.xxhash64("track_id").alias("_sid"), F.lit(0).alias("_sid2"))
    visits = visited_cells(searches.checkpoint(), index, cell_boxes(index, True), 5, ["cluster"], True)
    plan = visits._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "lo_s0" in line and "lambda" in line]


def test_a_seed_without_cluster_or_an_empty_index_finds_nothing(spark):
    index = _random_index(spark, 600).checkpoint()
    seeds = index.limit(3).withColumnsRenamed({"name": "key", "track_id": "seed"})
    assert nearest_titles(seeds.withColumn("cluster", F.lit(None).cast("int")), index).isEmpty()
    assert nearest_titles(seeds, index.where("false")).isEmpty()


def test_search_plan_has_only_equi_joins(spark):
    base = data_dir("sf0.01")
    index, scales = recommend.scaled_index(spark, base, with_scales=True)
    found = nearest_titles(recommend.listener_seeds(spark, base, scales), index, within_cluster=False)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan and "Python" not in plan
