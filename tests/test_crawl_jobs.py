import tempfile

from pyspark.sql import functions as F

from riffle.operators.ingest import first_per_id, track_messages
from riffle.plans import crawl
from tests.conftest import data_dir


def test_search_hits_cap_and_order(spark):
    base = data_dir("sf0.01")
    hits = crawl.search_hit_feed(spark, base)
    per_term = hits.groupBy("term").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m")).collect()
    assert all(r["n"] == r["m"] and r["n"] <= 1000 for r in per_term)
    pages = spark.read.parquet(f"{base}/search_pages.parquet")
    total = pages.groupBy("term", "offset").agg(F.max_by(F.size("tracks.items"), "fetched_at").alias("k"))
    want = {r["term"]: min(1000, r["s"]) for r in total.groupBy("term").agg(F.sum("k").alias("s")).collect()}
    assert {r["term"]: r["n"] for r in per_term} == {t: n for t, n in want.items() if n}


def test_single_batch_ingest_equals_first_message_per_id(spark):
    base = data_dir("sf0.01")
    stored = crawl.ingest_track_feed(spark, base).select("id", "name", "popularity")
    msgs = track_messages(spark.read.parquet(f"{base}/track_feed.parquet"))
    want = first_per_id(msgs).select("id", "name", "popularity")
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
