"""Removing copies among rows whose ids repeat or are null. All texts are made up for the tests."""

import pytest

from riffle.llm import exact, simhash


@pytest.mark.parametrize("drop", [exact.drop_copies, simhash.drop_near_copies])
def test_one_row_of_each_group_stays(spark, drop):
    first, second, third = (" ".join(f"{w}{i}" for i in range(40)) for w in ("alpha", "beta", "gamma"))
    rows = [(1, first, 1), (1, first, 1), (None, second, 2), (None, second, 2), (None, third, 3), (7, third, 4), (5, third, 5), (None, None, 6), (9, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = drop(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == [(1, first, 1), (None, second, 2), (5, third, 5), (9, "", 7)]
    assert drop(docs.limit(0)).count() == 0
