"""Filtering URLs by pattern rules that are indexed by their rarest literal token.

A rule can only match a URL that has all of its literal tokens. So each rule is
filed under the token that the fewest URLs have, the tokens of a URL fetch the
rules to try, and regular expressions run on those pairs alone.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``pattern`` runs on the host and path together; every match must contain all ``tokens`` as whole tokens."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False  # site rules come before patterns, and the longest site rule wins

    @classmethod
    def for_site(cls, verdict: str, host: str, path: str) -> "Rule":
        """Fits a host and its subdomains where the path starts with ``path``."""
        # The last part of a path may go on in the URL, so only closed parts are whole tokens there.
        closed = path[: max(path.rfind("/"), 0)]
        pattern = rf"(?s)^([^/]*\.)?{re.escape(host)}(?=/|$){re.escape(path)}"
        return cls(host + path, verdict, pattern, tuple(t for t in re.split("[^a-z0-9]+", (host + closed).lower()) if t), True)

    @classmethod
    def for_word(cls, verdict: str, word: str) -> "Rule":
        """Fits hosts that have ``word`` as a token."""
        return cls(word, verdict, rf"(?s)^([^/]*[^a-z0-9/])?{re.escape(word)}([^a-z0-9]|$)", (word,))


SITES = [
    Rule.for_site("allow", "com", "/"),
    Rule.for_site("block", "example.com", "/en/"),
    Rule.for_site("allow", "www.example.com", "/en/"),
    Rule.for_site("block", "net", "/es/"),
    Rule.for_site("block", "net", "/fr/"),
]
# Words in host names that mark sites without prose worth training on.
SPAM_WORDS = {
    "advertising": "ads adserver adservice clickbait doorway linkfarm popunder spam",
    "adult": "adult camgirls camsex erotic erotica escort escorts hentai milf nude nudes porn porno pornos sex sexcam sexcams xxx",
    "betting": (
        "baccarat bet bets betting bingo blackjack bookie bookies bookmaker bookmakers casino casinos gamble gambling jackpot jackpots lotto"
        " poker roulette slot slots sportsbook sportsbooks wager wagers"
    ),
    "pharmacy": (
        "cialis drugstore kamagra levitra meds pharmacies pharmacy phentermine pill pills steroids tadalafil tramadol viagra xanax"
    ),
    "money": "cashadvance giveaway giveaways payday",
    "fakes": "counterfeit knockoff knockoffs replica replicas",
    "piracy": "keygen keygens nulled serialz torrent torrents warez",
    "fraud": "malware phishing scam scams",
}
WORDS = [Rule.for_word("block", word) for words in SPAM_WORDS.values() for word in words.split()]


def judge_urls(pages: DataFrame, rules: list[Rule] | None = None, id: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, deciding site ``rule`` and ``verdict`` of every page, and the word ``pattern`` that blocked it, if any.

    URLs that no rule fits are allowed. A null URL, or one without ``://``, has an
    empty host and path and is allowed. Repeated rows and null ids give a row each.
    """
    spark = pages.sparkSession
    rules = SITES + WORDS if rules is None else rules
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    link = F.coalesce(F.col(url), F.lit(""))
    judged = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).alias("page_id"),
        F.translate(F.regexp_extract(link, parts, 1), UPPER, LOWER).alias("host"), F.regexp_extract(link, parts, 2).alias("path"),
    )
    tokens = F.array_distinct(F.split(F.translate(F.concat("host", "path"), UPPER, LOWER), "[^a-z0-9]+"))
    listed = [(i, r.name, r.verdict, r.pattern, r.site, len(r.name), t) for i, r in enumerate(rules) for t in r.tokens]
    table = spark.createDataFrame(listed, "number int, name string, rule_verdict string, pattern string, site boolean, length int, token string")

    # How many URLs have each literal of a rule; the broadcast tables hold a row per rule and literal.
    found = judged.select(F.explode(tokens).alias("token")).join(F.broadcast(table.select("token").distinct()), "token")
    counts = found.groupBy("token").count()
    filed = table.join(counts, "token", "left").groupBy("number", "name", "rule_verdict", "pattern", "site", "length")
    index = filed.agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))

    candidates = judged.withColumn("token", F.explode(tokens)).join(F.broadcast(index), "token", "left")
    fits = F.regexp_like(F.concat("host", "path"), F.col("pattern"))
    choice = F.when(fits, F.struct("site", "length", "name", "rule_verdict"))
    best = candidates.groupBy("row", "page_id", "host", "path").agg(F.max(choice).alias("best"))
    return best.select(
        "page_id", "host", "path", F.when(F.col("best.site"), F.col("best.name")).alias("rule"),
        F.coalesce("best.rule_verdict", F.lit("allow")).alias("verdict"),
        F.when(~F.col("best.site"), F.col("best.name")).alias("pattern"),
    )
