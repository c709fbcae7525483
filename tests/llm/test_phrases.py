import random
import re
from collections import Counter, defaultdict

import numpy as np

from riffle.llm import phrases


def best_phrases(rows, least=10, top=2000):
    """The same table by counting everything."""
    single, many = defaultdict(Counter), defaultdict(Counter)
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub(r"[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            single[lang].update(words)
            for k in (1, 2, 3):
                many[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in many.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        made = []
        for p, a in found.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and p in (q[:-1], q[1:]) for q, b in found.items()):
                continue
            s, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            made.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(single[lang].values())
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(made)[:top], 1)]
    return sorted(out)


def made_rows():
    """Random texts made for the test, with common phrases, odd white space and unusual letters."""
    rng = random.Random(3)
    words = ["New", "york", "city", "É", "é", "a-b", "the", "of", "x\x00y", "ﬁn", "straße"]
    rows = [(None, None), ("en", ""), ("en", " ,.\t\n"), (None, "the of the " * 30)]
    for _ in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\x0b"]) for _ in range(40))
        rows.append((rng.choice(["en", "de", None]), text))
    return rows * 2


def test_phrases_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PER_PARTITION", 5000)
    rows = made_rows()
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(rows)], "n long, lang string, text string")
    got = phrases.find_phrases(docs.repartition(5))
    assert sorted(map(tuple, got.collect())) == best_phrases(rows)
    got = phrases.find_phrases(docs.repartition(2), least=40, top=7)
    assert sorted(map(tuple, got.collect())) == best_phrases(rows, 40, 7)


def test_scores_beyond_64_bits(spark):
    made = spark.createDataFrame([(10**12, 10**12 + 1, 2 * 10**12)], "a long, l long, r long")
    a, l, r = 10**12, 10**12 + 1, 2 * 10**12
    assert made.selectExpr(phrases.score("a", "l", "r")).first()[0] == 10**6 * a * a // (l * r)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 10**6, 50_000), np.repeat(np.arange(40), 25)]).astype(np.uint64)
    rng.shuffle(keys)
    held = phrases.survivors(keys, np.ones(len(keys), np.int64), 20)
    assert set(range(40)) <= set(held.tolist()) and len(held) <= len(keys) // 20 + 1


def test_no_documents(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
