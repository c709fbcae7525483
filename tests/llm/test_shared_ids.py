"""Repeated and null ids, on texts made up for the test."""

import random

from riffle.llm import repeats


def without_repeats(rows):
    """Kept words of each row, window by window. A null id is larger than any other."""
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    least = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for p in range(len(words) - 49):
            window = tuple(words[p : p + 50])
            least[window] = min(least.get(window, order(doc_id)), order(doc_id))
    for doc_id, text in rows:
        words = (text or "").split()
        keep = [True] * len(words)
        for p in range(len(words) - 49):
            if least[tuple(words[p : p + 50])] < order(doc_id):
                keep[p : p + 50] = [False] * 50
        yield doc_id, " ".join(w for w, k in zip(words, keep) if k)


def test_rows_that_share_an_id_lose_their_own_repeats_only(spark):
    rng = random.Random(1)
    words = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    shared, common = words(60), words(55)
    rows = [(1, f"{words(5)} {shared}"), (5, f"{shared} {words(9)}"), (5, words(80)), (5, f"{words(70)} {shared}")]
    rows += [(None, shared), (None, words(90)), (None, f"{words(3)} {common}"), (None, common), (None, None), (5, "")]
    rows += [(7, common + " " + common), (7, common)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = [(r.doc_id, r.kept) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=key) == sorted(without_repeats(rows), key=key)
