"""Personal data: addresses and numbers found by their form, and terms that give their owners away.

Patterns find e-mail and IP addresses, card and phone numbers. Removing those
does not hide whom a text is about if other words in it point to the same
person. So the corpus tells how much a term reveals: the pointwise mutual
information of a value and a term that stands near it, against the information
content of the value itself. A term that reveals nearly all of it is treated
like the value wherever both occur in a text.

Everything is a DataFrame expression. A pattern's places come from the lengths
of its matches and of the text between them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.operators.sinks import materialize

# Looking behind keeps the search from starting again at every character of a long word.
# \G allows a start right after the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"\p{L}++"

NEAR = 80  # characters on each side of a value in which terms stand near it
SUPPORT = 3  # different surroundings that a value and a term must share
DISCLOSURE = 0.9  # share of a value's information from which on a term reveals it
BLOCK = 128

PLACES = "array<struct<start:int,end:int,value:string,near:string>>"


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    start = F.struct(F.lit(0).alias("total"), F.lit(1).alias("weight"))

    def add(sum: Column, digit: Column) -> Column:
        value = digit.cast("int") * sum["weight"]
        return F.struct((sum["total"] + value - F.when(value > 9, 9).otherwise(0)).alias("total"), (3 - sum["weight"]).alias("weight"))

    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda sum: sum["total"] % 10 == 0)


def holds(kind: str, place: Column) -> Column:
    """Whether a match of the kind's pattern is one."""
    value = place["value"]
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        digits = F.translate(value, " -", "")
        return F.when(F.length(digits).between(12, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(F.translate(value, "+ ().-", "")).between(9, 15)
    return F.lit(True)


def places(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its start, its end and the text near it."""
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("before"), F.slice(gaps, 2, 1 << 30).alias("after")
    )
    # Finished blocks are set aside, so that a text with many matches does not copy them all for each.
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{PLACES}>").alias("blocks"), F.array().cast(PLACES).alias("block"))

    def add(state: Column, part: Column) -> Column:
        before, after = part["before"], part["after"]
        begin = state["at"] + F.length(before)
        end = begin + F.coalesce(F.length(part["value"]), F.lit(0))
        # Words cut off by the limit do not count.
        left = F.when(F.length(before) > NEAR, F.regexp_replace(F.right(before, F.lit(NEAR)), r"^\p{L}+", "")).otherwise(before)
        right = F.when(F.length(after) > NEAR, F.regexp_replace(F.left(after, F.lit(NEAR)), r"\p{L}+$", "")).otherwise(after)
        place = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"), F.concat_ws(" ", left, right).alias("near"))
        full = F.size(state["block"]) == BLOCK
        return F.struct(
            end.alias("at"),
            F.when(full, F.concat(state["blocks"], F.array(state["block"]))).otherwise(state["blocks"]).alias("blocks"),
            F.when(full, F.array(place)).otherwise(F.concat(state["block"], F.array(place))).alias("block"),
        )

    found = F.aggregate(parts, start, add, lambda state: F.concat(F.flatten(state["blocks"]), state["block"]))
    return F.filter(found, lambda place: place["value"].isNotNull())  # the text after the last match has none


def span(kind: int, place: Column) -> Column:
    """A place without its text, in the order of start and kind."""
    return F.struct(place["start"].alias("start"), F.lit(kind).alias("kind"), place["end"].alias("end"))


def revealing_terms(found: DataFrame, docs: DataFrame) -> DataFrame:
    """For each ``value``, the ``terms`` near it that reveal it.

    Copies of a text share their surroundings, which count once.
    """
    mentions = found.select("row", F.explode("mentions").alias("mention")).select("row", "mention.value", "mention.near")
    near = mentions.select("value", "near").distinct()
    near = near.select("value", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("near"), F.lit(TERM), F.lit(0)))).alias("term"))
    pairs = near.groupBy("value", "term").agg(F.count("*").alias("together")).where(F.col("together") >= SUPPORT)
    pairs = materialize(pairs, "terms-near-values")

    # An outer explode: for a plain one, Spark would split each text twice, the first time to see if it has words.
    words = docs.select(F.explode_outer(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
    # Counted before any join: a common term then joins as one row, not once for every text that has it.
    terms = words.groupBy("term").agg(F.count("*").alias("term_docs"))
    values = mentions.groupBy("value").agg(F.count_distinct("row").alias("value_docs"))
    total = F.lit(float(found.count()))

    told = F.log2(F.col("together") * total / (F.col("value_docs") * F.col("term_docs").cast("double")))
    content = F.log2(total / F.col("value_docs"))
    judged = pairs.join(terms, "term").join(values, "value")
    return judged.where((content > 0) & (told >= DISCLOSURE * content)).groupBy("value").agg(F.collect_list("term").alias("terms"))


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``id`` and its ``spans``: kind, start and end in characters, by start and kind.

    Every row gives one row, whatever its id. A null or empty text has no spans
    (an empty list). Other columns are not read.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    kinds = [F.filter(places(F.col("text"), p), partial(holds, k)).alias(k) for k, p in PATTERNS.items()]
    spans = [F.transform(k, partial(span, i)) for i, k in enumerate(PATTERNS)]
    mentions = F.concat(*[F.transform(k, lambda x: F.struct(x["value"].alias("value"), x["near"].alias("near"))) for k in PATTERNS])
    found = docs.select("id", "text", *kinds).select("id", "text", F.concat(*spans).alias("spans"), mentions.alias("mentions"))
    # Later steps need only the texts with personal data, and read them from here.
    text_kept = F.when(F.size("mentions") > 0, F.col("text")).alias("text")
    found = materialize(found.select(F.monotonically_increasing_id().alias("row"), "id", text_kept, "spans", "mentions"), "personal-data")

    values = found.select("row", F.explode(F.array_distinct("mentions.value")).alias("value"))
    terms = values.join(revealing_terms(found, docs), "value").select("row", F.explode("terms").alias("term"))
    terms = terms.groupBy("row").agg(F.collect_set("term").alias("terms"))
    # Values are matched too, so that no part of one counts as a term.
    token = "|".join([*PATTERNS.values(), TERM])
    # Written first, so that only these texts are split into words, and not all before the join.
    named = materialize(found.select("row", "text").join(terms, "row"), "texts-with-revealing-terms")
    named = named.select("row", "terms", places(F.col("text"), token).alias("tokens"))
    named = named.select("row", F.explode_outer("tokens").alias("token"), "terms").where(F.array_contains("terms", F.lower("token.value")))
    added = named.groupBy("row").agg(F.collect_list(span(KINDS.index("term"), F.col("token"))).alias("added"))

    every = found.select("row", "id", "spans").join(added, "row", "left")
    every = every.select("id", F.sort_array(F.concat("spans", F.coalesce("added", F.array().cast(found.schema["spans"].dataType)))).alias("spans"))
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    named_spans = F.transform("spans", lambda s: F.struct(name(s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return every.select(F.col("id").alias(id), named_spans.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of its ``spans`` replaced by the kind in brackets; overlapping ones count as the first."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(between, F.concat(F.lit("["), span["kind"], F.lit("]"))))
        new = F.struct(span["end"].alias("at"), parts.alias("parts"))
        return F.when(span["start"] >= state["at"], new).otherwise(state)

    finish = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.aggregate(spans, start, add, finish)


def span_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of values by kind, a digest of their places, and all spans as text."""
    found = find_personal_data(docs)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_form = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *map(count, PATTERNS), F.sha2(written(by_form), 256).alias("base_sha256"), written(F.col("spans")).alias("spans")
    )
