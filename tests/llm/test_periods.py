import hashlib
import random

import pytest
from pyspark.sql import functions as F

from riffle.llm import periods


def all_runs(words):
    """Every run, by trying all periods."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - i + q >= max(12, 2 * q):
                found.setdefault((i, end - i + q), q)
            i = end
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    """Random texts made for the test: few different words, and repeats planted in ordinary ones."""
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "a b " * 6, "x\ty " * 40 + "z"]
    for letters in (2, 3, 5, 40):
        for _ in range(25):
            texts.append(" ".join(f"w{rng.randrange(letters)}" for _ in range(rng.randrange(10, 200))))
    for _ in range(40):
        words = [f"v{rng.randrange(3000)}" for _ in range(rng.randrange(20, 300))]
        at, p = rng.randrange(len(words)), rng.randrange(1, 60)
        block = (words[at : at + p] or ["v"]) * rng.randrange(2, 9)
        texts.append(" ".join(words[:at] + block + words[at:]))
    texts.append(" ".join(["é", "É", "ß"] * 3000 + ["end"]))
    return texts


@pytest.fixture(scope="module")
def result(spark):
    rows = [(i % 50, t, "x") for i, t in enumerate(made_texts())]  # ids repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    return periods.collapse_runs(docs.select("*", F.lit(1).alias("collapsed"))).collect()


def test_runs_and_collapsed_texts_equal_brute_force(result):
    expected = []
    for i, text in enumerate(made_texts()):
        words = (text or "").split()
        runs = all_runs(words)
        expected.append((i % 50, runs, collapsed(words, runs)))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in result]
    assert sorted(got) == sorted(expected)


def test_digests(spark):
    docs = spark.createDataFrame([(1, "go " * 13), (2, None), (None, "a b c d e f " * 3)], "doc_id long, text string")
    one, none, last = sorted(periods.run_digests(docs).collect(), key=lambda r: -r.n_runs * 10 + (r.doc_id or 5))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(one) == (1, 1, 0, 13, 1, 13000, digest("0,13,1\n"), digest("go"))
    assert tuple(none)[0] is None and tuple(none)[1:6] == (1, 0, 18, 6, 3000)
    assert tuple(last) == (2, 0, None, None, None, None, digest(""), digest(""))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert periods.run_digests(empty).count() == 0
