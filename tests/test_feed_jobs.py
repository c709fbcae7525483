import datetime as dt

import pytest

from riffle.operators.sessions import sessionize
from riffle.plans import feeds
from riffle.schema import RADAR_FIELDS
from tests import brute
from tests.conftest import data_dir
from tests.topics import topic_rows

SESSION_COLS = ["user_id", "session_start", "session_end", "key", "seed_seq", "entry_seq", "name", "distance"]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sessions_match_brute_force(spark, sf):
    base = data_dir(sf)
    rows = [r[:4] for r in topic_rows(base, "rec_feed")]
    want = sorted((tuple(r[c] for c in SESSION_COLS) for r in brute.feed_sessions(brute.feed_entries(rows))), key=repr)
    got = sorted((tuple(r[c] for c in SESSION_COLS) for r in feeds.recommendation_feed_sessions(spark, base).collect()),
                 key=repr)
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_served_feed_matches_brute_force(spark, sf):
    base = data_dir(sf)
    rows = [r[:4] for r in topic_rows(base, "rec_feed")]
    live = brute.live_feed(rows)
    want = sorted(((r["user_id"], r["seeds"] - r["seed_seq"] + 1, r["key"], r["entry_seq"], r["name"], r["distance"])
                   for r in live if r["seeds"] - r["seed_seq"] + 1 <= 5 and r["entry_seq"] <= 5), key=repr)
    got = sorted((tuple(r) for r in feeds.serve_recommendation_feed(spark, base).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_radar_matches_brute_force(spark, sf):
    base = data_dir(sf)
    rows = [r[:4] for r in topic_rows(base, "profile_feed")]
    got = {(r["user_id"], r["axis"]): (r["field"], r["value"]) for r in feeds.serve_radar_profile(spark, base).collect()}
    assert got == brute.radar(rows, RADAR_FIELDS)


def test_sessions_span_buckets_and_split_on_gaps_over_the_limit(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 55)
    secs = [0, 600, 1200, 1801, 2400, 9000, 9000 + 600, 9000 + 1201]
    rows = [(1, t0 + dt.timedelta(seconds=s), 0, i) for i, s in enumerate(secs)]
    rows += [(None, t0, 0, 100), (None, t0 + dt.timedelta(seconds=601), 0, 101)]
    df = spark.createDataFrame(rows, "user_id long, timestamp timestamp, partition int, offset long")
    out = sessionize(df, "user_id", "timestamp", 600)
    got = {r["offset"]: r["session_start"] for r in out.collect()}

    def us(s):
        return t0 + dt.timedelta(seconds=s)

    assert [got[i] for i in range(8)] == [us(0)] * 3 + [us(1801)] * 2 + [us(9000)] * 2 + [us(10201)]
    assert got[100] == us(0) and got[101] == us(601)


def test_live_feed_lookback_rounds_agree(spark):
    from riffle.operators.feeds import feed_entries, latest_time, live_feeds

    base = data_dir("odd")
    messages = spark.read.parquet(f"{base}/rec_feed.parquet")
    now = latest_time(messages).first()["_now"]
    entries = feed_entries(messages).checkpoint()
    cols = ["user_id", "key", "seed_seq", "entry_seq", "name", "distance"]
    wide = sorted(map(tuple, live_feeds(entries, now, lookback_seconds=10**9).select(*cols).collect()), key=repr)
    narrow = sorted(map(tuple, live_feeds(entries, now, lookback_seconds=1).select(*cols).collect()), key=repr)
    assert wide == narrow and wide


def test_one_busy_listener_spreads_over_tasks(spark):
    from riffle.operators.feeds import feed_sessions

    # Most entries lack a listener and form one unbroken session, with one title far ahead of the others.
    t0 = dt.datetime(2026, 1, 1)
    rows = [(None if i % 10 else 7, t0 + dt.timedelta(seconds=i // 4), i % 3, i, "top" if i % 3 else f"k{i % 50}", f"n{i}", i)
            for i in range(20_000)]
    df = spark.createDataFrame(rows, "user_id long, timestamp timestamp, partition int, offset long, key string, name string, distance long")
    got = feed_sessions(df)
    want = brute.feed_sessions([dict(zip(["user_id", "ts", "partition", "offset", "key", "name", "distance"], r))
                                for r in sorted(rows, key=lambda r: r[1:4])])
    assert sorted((tuple(r[c] for c in SESSION_COLS) for r in got.collect()), key=repr) == sorted(
        (tuple(r[c] for c in SESSION_COLS) for r in want), key=repr)
