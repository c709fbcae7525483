"""Quality scores with little or no trusted text. All texts are made up for the tests."""

import random

import pytest

from riffle.llm import quality


@pytest.mark.parametrize("trusted", [[], [(0, 0), (1, None)], [(0, 1)], [(i, 1) for i in range(5)]])
def test_few_trusted_documents_do_not_reject_the_others(spark, trusted):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=200))) for i in range(80)], "doc_id long, text string")
    labels = spark.createDataFrame(trusted, "doc_id long, quality int")
    assert quality.drop_poor(docs, labels).count() == 80
