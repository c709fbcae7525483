import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from riffle.plans import history
from riffle.schema import RADAR_FIELDS
from tests.compare import check, duck, norm
from tests.conftest import data_dir

JOBS = [
    ("history_taste_profile", history.HISTORY_TASTE_PROFILE_SQL),
    ("listener_taste_profile", history.LISTENER_TASTE_PROFILE_SQL),
    ("listener_taste_by_day", history.LISTENER_TASTE_BY_DAY_SQL),
    ("recent_tracks_report", history.RECENT_TRACKS_REPORT_SQL),
    ("latency_report", history.LATENCY_REPORT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", JOBS, ids=[j[0] for j in JOBS])
def test_matches_reference_sql(spark, sf, name, sql):
    base = data_dir(sf)
    check(getattr(history, name)(spark, base), base, sql)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ordered_history_is_a_numbered_copy(spark, sf):
    base = data_dir(sf)
    rows = history.ordered_play_history(spark, base).collect()
    n = duck(base, "SELECT count(*) AS n FROM play_history")[1][0]["n"]
    assert sorted(r["seq"] for r in rows) == list(range(1, n + 1))
    by_seq = sorted(rows, key=lambda r: r["seq"])
    assert all(a["timestamp"] <= b["timestamp"] for a, b in zip(by_seq, by_seq[1:]))
    cols = history.HISTORY_COLUMNS
    got = sorted((tuple(norm(r[c]) for c in cols) for r in rows), key=repr)
    _, want = duck(base, "SELECT * FROM play_history")
    assert got == sorted((tuple(norm(r[c]) for c in cols) for r in want), key=repr)


def test_formatted_profile_rounds_the_stored_value(spark):
    base = data_dir("sf0.01")
    means = ", ".join(f"avg(CASE WHEN isnan({f}) THEN NULL ELSE {f} END) AS {f}" for f in RADAR_FIELDS)
    _, want_rows = duck(base, f"SELECT user_id, {means} FROM play_history WHERE user_id IS NOT NULL GROUP BY user_id")
    want = {}
    for r in want_rows:
        for f in RADAR_FIELDS:
            v = r[f]
            want[(r["user_id"], f)] = None if v is None else f"{Decimal(v).quantize(Decimal('0.01'), ROUND_HALF_UP):.2f}"
    got = {(r["user_id"], r["field"]): r["value_text"] for r in history.formatted_taste_profile(spark, base).collect()}
    assert got == want


def test_two_decimals_examples(spark):
    from pyspark.sql import functions as F

    from riffle.functions.text import two_decimals

    values = [0.125, 0.999, 1.005, -0.125, None, float("nan"), float("inf"), float("-inf"), 2.0**60]
    df = spark.createDataFrame([(v,) for v in values], "v double").coalesce(1)
    got = [r[0] for r in df.select(two_decimals(F.col("v"))).collect()]
    assert got == ["0.13", "1.00", "1.00", "-0.13", None, None, None, None, "1152921504606846976.00"]


def test_two_decimals_round_near_ties_like_exact_decimals(spark):
    import math
    import random

    from pyspark.sql import functions as F

    from riffle.functions.text import two_decimals

    rng = random.Random(5)
    ties = [(2 * rng.randrange(10**6) + 1) / 200 for _ in range(3000)]
    values = [v for t in ties for v in (t, -t, math.nextafter(t, 0), math.nextafter(t, math.inf))]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", two_decimals(F.col("v"))).collect()
    assert len(got) == len(values)
    assert all(text == str(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_UP)) for v, text in got)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_listen_events_match_reference_and_parse_back(spark, sf):
    base = data_dir(sf)
    events = history.publish_listen_events(spark, base)
    cols, want = duck(base, history.PUBLISH_LISTEN_EVENTS_SQL)
    from tests.compare import assert_same, rows_of

    got = rows_of(events)
    assert_same(got, want, cols)
    for r in got[:500]:
        body = json.loads(r["value"])
        assert set(body) == set(history.LISTEN_EVENT_COLUMNS)
        assert body["track_id"] == r["track_id"] and body["user_id"] == r["user_id"]
