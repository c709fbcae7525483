"""Links between fingerprints, on random numbers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riffle.llm import simhash
from riffle.llm.components import components


def table(spark, values):
    return spark.createDataFrame([(int(v),) for v in np.unique(values)], "fingerprint long").repartition(4)


def near_by(rng, values, bits):
    flips = [sum(1 << int(k) for k in rng.choice(64, bits, replace=False)) for _ in values]
    return values ^ np.array(flips, np.uint64).view(np.int64)


@pytest.mark.parametrize("agreed", [0, 1, 2, 3])
def test_no_link_is_lost(spark, monkeypatch, agreed):
    monkeypatch.setattr(simhash, "agreed_pieces", lambda *_: agreed)
    rng = np.random.default_rng(agreed)
    values = rng.integers(-(1 << 63), 1 << 63, 60)
    values = np.unique(np.concatenate([values, *[near_by(rng, values, bits) for bits in (1, 4, 4, 5)]]))
    root = np.arange(len(values))
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= 4
    for _ in range(10):
        root = np.array([root[n].min() for n in near])
    want = {int(v): int(values[r]) for v, r in zip(values, root) if near[:, r].sum() > 1}
    found = {r.node: r.root for r in components(simhash.link_near(table(spark, values), 4)).collect()}
    assert {v: found.get(v, v) for v in want} == want and set(found) <= set(want)


def test_comparisons_per_fingerprint_stay_level(spark):
    def comparisons(count):
        values = table(spark, np.random.default_rng(1).integers(-(1 << 63), 1 << 63, count))
        visits = simhash.visit_anchors(values, 4, simhash.agreed_pieces(count, 4, homes=2))
        cells = visits.groupBy("anchor").agg((F.count_if("home") * F.count("*")).alias("pairs"))
        return cells.agg(F.sum("pairs")).first()[0] / count

    small, large = comparisons(8_000), comparisons(64_000)
    assert large < 3 * small
    assert [simhash.agreed_pieces(1 << n, 4) for n in (10, 20, 21, 28, 30, 36)] == [0, 0, 1, 1, 2, 3]
