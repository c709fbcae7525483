import hashlib
import random
import re

from pyspark.sql import functions as F

from riffle.llm import privacy

# Plain forms of the patterns, tried from left to right.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def spans(text):
    found = []
    for i, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or "", re.A):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else None,
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                found.append((m.start(), i, kind, m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_texts():
    """Texts made for the test out of pieces of invented addresses and numbers."""
    rng = random.Random(2)
    pieces = [
        "a@b.co", "x_y", "é", "𝒳", " ", " ", "-", ".", "+", "@", "1.2.3.4", "256.1.1.1", "0010.2.3.004", "4111 1111 1111 1111",
        "5500-0000-0000-0004", "12", "7", "+1 (555) 010-9999", "+49.30.123456", "(", "ann.lee%z@mail-1.example.org", "\n", "word",
    ]
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "9" * 5000, "a." * 60_000, "4" + " 1" * 20_000, "a@b.c " * 1000]
    return texts + ["".join(rng.choices(pieces, k=rng.randrange(1, 40))) for _ in range(400)]


def test_values_equal_brute_force(spark):
    rows = [(i % 100 or None, t, "x") for i, t in enumerate(made_texts())]  # ids repeat or are missing
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").withColumn("row", F.lit(1)).repartition(3)
    got = [(r.doc_id, [tuple(s) for s in r.spans if s.kind != "term"]) for r in privacy.find_personal_data(docs).collect()]
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(got, key=key) == sorted(((i, spans(t)) for i, t, _ in rows), key=key)


def test_terms_that_reveal_a_value(spark):
    """Invented people: one name always comes with the same address, the rest are common words."""
    rng = random.Random(4)
    common = "we met at noon and talked about many things over good coffee".split()
    talk = lambda n: " ".join(rng.choices(common, k=n))
    texts = [f"{talk(9)} Zoltan {talk(4)} zb@example.org {talk(9)}. We met Zoltan" for _ in range(6)]
    texts += [f"copied text of Quentin q@example.org {talk(0)}here"] * 50  # one surrounding, however often
    texts += [talk(30) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = privacy.find_personal_data(docs)
    for row in found.collect():
        terms = [texts[row.doc_id][s.start : s.end] for s in row.spans if s.kind == "term"]
        assert terms == (["Zoltan", "Zoltan"] if row.doc_id < 6 else [])
    clean = docs.join(found, "doc_id").select("doc_id", privacy.redacted(F.col("text"), F.col("spans")).alias("text"))
    for row in clean.collect():
        assert row.text == re.sub(r"[a-z]+@example\.org", "[email]", texts[row.doc_id].replace("Zoltan", "[term]"))


def joined_rows(plan):
    """The most rows that any join of a plan has made."""
    made = [joined_rows(plan.children().apply(i)) for i in range(plan.children().size())]
    return max([plan.metrics().apply("numOutputRows").value() if "Join" in plan.nodeName() else 0, *made])


def test_common_terms_join_once(spark):
    """Invented people, each with an address that their own name and a word of every text stand near."""
    people = [(f"{name}@example.org", name) for name in ("ada", "bo", "cy")]
    found = [(i, [(address, f"{name} hello {'abcde'[i % 5]}")]) for i, (address, name) in enumerate(people * 5)]
    found = spark.createDataFrame(found, "row long, mentions array<struct<value:string,near:string>>")
    texts = [name for _, name in people * 5] + [""] * 485
    docs = spark.createDataFrame([(f"hello {t}",) for t in texts], "text string")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan holds its own counts
    try:
        terms = privacy.revealing_terms(found, docs)
        assert {r.value: r.terms for r in terms.collect()} == {address: [name] for address, name in people}
        assert joined_rows(terms._jdf.queryExecution().executedPlan()) <= 6  # pairs of an address and a term
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_digests(spark):
    text = "é a@b.co 1.2.3.4"
    row = privacy.span_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    written = "email:2:8,ip:9:16"
    assert tuple(row[0]) == (1, 1, 1, 0, 0, hashlib.sha256(written.encode()).hexdigest(), written)
    assert tuple(row[1]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_no_documents(spark):
    assert privacy.span_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
