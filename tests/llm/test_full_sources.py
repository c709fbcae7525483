"""Sources that the mix takes whole. All texts are made up for the tests."""

from riffle.llm import mixing


def test_sources_at_their_cap_are_not_ranked(spark, monkeypatch):
    ranked = []
    with_source = mixing.with_source
    monkeypatch.setattr(mixing, "with_source", lambda docs, plan: ranked.append(plan) or with_source(docs, plan))
    rows = [(i, "w " * 10, "abc"[i % 3]) for i in range(300)]  # weights 3, 1 and 2: the first source is taken twice
    sizes = mixing.mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["copies"] for r in sizes if r["source"] == "a"} == {2}
    assert {r["source"] for r in ranked[0].collect()} == {"b", "c"}
