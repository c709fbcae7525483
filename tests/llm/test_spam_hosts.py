"""Spam subjects in host names that no site rule settles. All hosts are made up for the tests."""

from riffle.llm.urls import judge_urls


def test_spam_subjects_are_blocked_by_their_words(spark):
    spam = ["cheap-pills.example.org", "free-bets.example.net", "online-pharmacy.org", "best.poker-4u.net", "viagra.example.org", "replica-bags.net", "payday-now.org"]
    fine = ["alphabets.example.org", "spills.example.net", "news.example.org"]
    pages = spark.createDataFrame([(i, f"https://{h}/x") for i, h in enumerate(spam + fine)], "page_id long, url string")
    got = {r["host"]: (r["rule"], r["verdict"]) for r in judge_urls(pages).collect()}
    assert got == {h: (None, "block") for h in spam} | {h: (None, "allow") for h in fine}
