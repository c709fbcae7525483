import random

import pytest

from riffle.operators.centres import inertia, label_by_centres
from riffle.operators.scaling import VEC
from riffle.operators.summary import summarize
from riffle.plans import catalog, drift, refresh
from riffle.schema import FEATURES
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_drift_equals_statistics_over_all_tracks(spark, sf):
    from statistics import fmean, stdev

    base = data_dir(sf)
    _, _, index = refresh.refit(spark, base)
    is_new = {r["track_id"]: r["is_new"] for r in refresh.refresh_recommender(spark, base).select("track_id", "is_new").collect()}
    tracks = index.select("track_id", *FEATURES).collect()
    for _ in range(2):  # the second run reads stored moments
        rows = {r["feature"]: r for r in drift.feature_drift_report(spark, base).collect()}
        assert sorted(rows) == sorted(FEATURES)
        for f in FEATURES:
            old, new = ([t[f] for t in tracks if is_new[t["track_id"]] == side] for side in (False, True))
            want = [fmean(old), fmean(new) if new else None, stdev(old), stdev(old + new)]
            want.append((want[1] - want[0]) / want[2] if new and want[2] else None)
            r = rows[f]
            assert (r["old_tracks"], r["new_tracks"]) == (len(old), len(new))
            assert [r[c] for c in ("old_mean", "new_mean", "old_scale", "grown_scale", "shift")] == pytest.approx(want, rel=1e-9)


def test_summary_keeps_inertia(spark):
    scaled = catalog.scaled_index(spark, data_dir("sf0.1")).select("track_id", *VEC).checkpoint()
    small = summarize(scaled).checkpoint()
    total = scaled.count()
    assert total > 5000 >= small.count() > 4000
    assert small.agg({"weight": "sum"}).first()[0] == pytest.approx(total)
    rows = scaled.select(*VEC).collect()
    for k in range(2, 10):
        centres = [list(r) for r in random.Random(k).sample(rows, k)]
        whole = inertia(label_by_centres(scaled, centres)).first()["inertia"]
        weighted = label_by_centres(small, centres).selectExpr("sum(weight * distance_sq)").first()[0]
        assert weighted == pytest.approx(whole, rel=0.1)


def test_small_index_is_its_own_summary(spark):
    scaled = catalog.scaled_index(spark, data_dir("odd")).select("track_id", *VEC)
    assert summarize(scaled).where("weight = 1").count() == scaled.count()
    assert summarize(scaled.limit(0)).isEmpty()
