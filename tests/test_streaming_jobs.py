import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riffle.operators.profile import feature_mean
from riffle.schema import FEATURES
from riffle.streaming import archive, profiles, recommendations, state
from riffle.streaming.plays import play_fields
from tests.compare import assert_same, rows_of
from tests.conftest import data_dir


def split_topic(spark, base, table, parts=3):
    """Copy a topic into several files of one folder, one per slice of offsets."""
    folder = tempfile.mkdtemp(prefix="riffle-topic-")
    df = spark.read.parquet(f"{base}/{table}.parquet")
    for i in range(parts):
        df.where(F.pmod(F.col("offset"), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")
    files = []
    for i in range(parts):
        sub = f"{folder}/part{i}"
        files += [os.path.join(sub, f) for f in os.listdir(sub) if f.endswith(".parquet")]
    flat = f"{folder}/flat"
    os.makedirs(flat)
    for i, f in enumerate(sorted(files)):
        os.link(f, f"{flat}/{i:03d}.parquet")
    return flat


def test_archive_reconciles_artist_fields(spark):
    rows = archive.archive_play_stream(spark, data_dir("sf0.01")).select("artist_name").collect()
    assert sum(r[0] is not None for r in rows) > 0.9 * len(rows)


@pytest.mark.parametrize("by_listener", [False, True])
def test_window_profiles_equal_batch_means(spark, by_listener):
    base = data_dir("sf0.01")
    got = (profiles.stream_taste_profile_by_listener if by_listener else profiles.stream_taste_profile)(spark, base)
    plays = play_fields(spark.read.parquet(f"{base}/play_feed.parquet")).where("_valid")
    keys = [F.window("timestamp", "10 seconds").start.alias("window_start")]
    if by_listener:
        plays = plays.where(F.col("user_id").isNotNull())
        keys.append(F.col("user_id"))
    want = plays.groupBy(*keys).agg(F.lit(0.0).alias("index"), *[feature_mean(f) for f in FEATURES])
    cols = got.columns
    assert_same(rows_of(got), rows_of(want.select(*cols)), cols)


def test_streaming_recommendations_per_window(spark):
    base = data_dir("sf0.01")
    out = recommendations.stream_recommendations_clustered(spark, base).collect()
    by_window = {}
    for r in out:
        by_window.setdefault(r["window_start"], []).append(r)
    assert by_window
    for rows in by_window.values():
        rows.sort(key=lambda r: r["rank"])
        assert len({r["seed_track_id"] for r in rows}) == 1
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert all(r["name"] != r["key"] for r in rows if r["name"] is not None)
        assert all(a["distance"] <= b["distance"] for a, b in zip(rows, rows[1:]))


def test_feed_state_equals_batch_view(spark):
    from riffle.plans.feeds import live_recommendation_feed

    base = data_dir("sf0.01")
    got = state.recommendation_feed_state(spark, base)
    want = live_recommendation_feed(spark.read.parquet(f"{base}/rec_feed.parquet")).select(*got.columns)
    assert_same(rows_of(got), rows_of(want), got.columns)
