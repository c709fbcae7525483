import datetime as dt

from pyspark.sql import functions as F

from riffle.functions.text import duration_text
from riffle.operators.feeds import collect_feed
from riffle.operators.ingest import merge_feeds
from riffle.operators.ordering import number_rows
from riffle.operators.search import pick_one
from riffle.operators.seeds import conform_plays, drop_metadata


def test_duration_text(spark):
    df = spark.createDataFrame([(5999,), (215000,), (7385000,), (None,)], "ms long")
    assert [r[0] for r in df.select(duration_text(F.col("ms"))).collect()] == ["00:05", "03:35", "123:05", None]


def test_conform_and_drop(spark):
    df = spark.createDataFrame([("t1", "A", None, "img", 1.0, 0.5)],
                               "track_id string, track_name string, artist_name string, album_image string, mode double, energy double")
    out = drop_metadata(conform_plays(df))
    assert out.columns == ["name", "energy", "artists"]
    assert out.first()["artists"] == []


def test_collect_feed_keeps_arrival_order_and_repeats(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, t, "a", 1, 2, "y", 20), (1, t, "a", 1, 1, "x", 10), (1, t, "a", 1, 3, "x", 10)]
    df = spark.createDataFrame(rows, "user_id long, session_start timestamp, key string, seed_seq int, entry_seq int, name string, distance long")
    got = collect_feed(df).first()["entries"]
    assert [(e["name"], e["distance"]) for e in got] == [("x", 10), ("y", 20), ("x", 10)]


def test_merge_feeds_keeps_duplicates(spark):
    a = spark.createDataFrame([("t1", 1)], "id string, popularity int")
    b = spark.createDataFrame([("t1",)], "id string")
    assert merge_feeds(a, b, a).count() == 3


def test_number_rows_is_dense_with_a_huge_tie(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(t, i) for i in range(300)] + [(t + dt.timedelta(seconds=1), 1000 + i) for i in range(7)]
    df = spark.createDataFrame(rows, "timestamp timestamp, v int")
    out = number_rows(df, ["timestamp"], partitions=4).collect()
    assert sorted(r["seq"] for r in out) == list(range(1, 308))
    assert all(r["seq"] > 300 for r in out if r["v"] >= 1000)


def test_pick_one_is_reproducible_and_per_group(spark):
    df = spark.createDataFrame([(g, i) for g in range(3) for i in range(50)] + [(None, 7)], "g int, i int")
    a = {r["g"]: r["i"] for r in pick_one(df, ["g"], [F.col("i")]).collect()}
    b = {r["g"]: r["i"] for r in pick_one(df.repartition(5), ["g"], [F.col("i")]).collect()}
    assert a == b and set(a) == {0, 1, 2, None}


def test_catalog_from_json(spark, tmp_path):
    from riffle.operators.catalog import feature_table
    from tests.conftest import data_dir

    src = spark.read.parquet(f"{data_dir('sf0.001')}/track_catalog.parquet")
    path = str(tmp_path / "catalog_json")
    src.write.json(path)
    back = spark.read.schema(src.schema).json(path)
    assert feature_table(back).count() == feature_table(src).count()
