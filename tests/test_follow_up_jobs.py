"""Jobs that combine several tables: archive repair, recommendation uptake and the dashboard."""

import pytest

from riffle.plans import dashboard, feeds, history, repair, uptake
from tests import brute
from tests.compare import check, duck, norm
from tests.conftest import data_dir
from tests.topics import topic_rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_repaired_archive_matches_reference_sql(spark, sf):
    base = data_dir(sf)
    check(repair.repair_play_archive(spark, base), base, repair.REPAIR_PLAY_ARCHIVE_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_uptake_matches_brute_force(spark, sf):
    base = data_dir(sf)
    plays = {}
    sql = "SELECT DISTINCT user_id, track_name, played_at FROM play_history WHERE user_id IS NOT NULL AND played_at IS NOT NULL"
    for r in duck(base, sql)[1]:
        plays.setdefault((r["user_id"], r["track_name"]), []).append(norm(r["played_at"]))
    got = uptake.recommendation_uptake(spark, base).collect()
    listed = brute.feed_entries([r[:4] for r in topic_rows(base, "rec_feed")])
    assert len(got) == len({r["order"][1:] for r in listed if r["user_id"] is not None}) > 0
    for r in got:
        at, heard = norm(r["recommended_at"]), plays.get((r["user_id"], r["name"]), [])
        assert r["heard_before"] == any(p <= at for p in heard)
        assert norm(r["first_played_at"]) == min((p for p in heard if p > at), default=None)


def test_uptake_finds_plays_on_the_same_and_on_later_days(spark):
    plays = spark.sql("""SELECT 1L AS user_id, 'a' AS name, explode(array(
        timestamp'2026-01-01 10:00:00', timestamp'2026-01-01 12:00:00', timestamp'2026-01-05 01:00:00')) AS played_at""")
    entries = spark.sql("""SELECT 0 AS partition, offset, 1L AS user_id, at AS recommended_at, 'k' AS key, name, 5L AS distance
        FROM VALUES (0L, timestamp'2026-01-01 09:00:00', 'a'), (1L, timestamp'2026-01-01 10:00:00', 'a'),
        (2L, timestamp'2026-01-03 00:00:00', 'a'), (3L, timestamp'2026-01-06 00:00:00', 'a'),
        (4L, timestamp'2026-01-01 09:00:00', 'A') AS t(offset, at, name)""")
    got = {r["offset"]: (r["heard_before"], r["first_played_at"] and r["first_played_at"].strftime("%d %H"))
           for r in uptake.follow_up(entries, plays).collect()}
    assert got == {0: (False, "01 10"), 1: (True, "01 12"), 2: (True, "05 01"), 3: (True, None), 4: (False, None)}
    plan = uptake.follow_up(entries, plays)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dashboard_unfolds_to_the_served_rows(spark, sf):
    base = data_dir(sf)
    pages = {r["user_id"]: r for r in dashboard.serve_dashboard(spark, base).collect()}

    def rows(job, *columns):
        return sorted((tuple(r[c] for c in columns) for r in job(spark, base).collect() if r["user_id"] is not None), key=repr)

    tracks = [(u, i, *t) for u, p in pages.items() for i, t in enumerate(p["tracks"])]
    assert sorted(tracks, key=repr) == rows(
        history.recent_tracks_report, "user_id", "position", "track_name", "artist_line", "duration_text")
    feed = [(u, i, t["key"], j, *e) for u, p in pages.items() for i, t in enumerate(p["feed"], 1) for j, e in enumerate(t["entries"], 1)]
    assert sorted(feed, key=repr) == rows(
        feeds.serve_recommendation_feed, "user_id", "seed_rank", "key", "entry_rank", "name", "distance")
    radar = {(u, i, v) for u, p in pages.items() for i, v in enumerate(p["radar"], 1)}
    served = set(rows(feeds.serve_radar_profile, "user_id", "axis", "value"))
    assert served <= radar and all(v == 0 for _, _, v in radar - served)
    sessions = {r["user_id"] for r in feeds.recommendation_feed_sessions(spark, base).select("user_id").distinct().collect()}
    assert sessions - {None} <= set(pages) and None not in pages
