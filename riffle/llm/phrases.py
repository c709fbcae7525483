"""Collocations: pairs and triples of words that stand together more often than their parts suggest.

Most sequences of words occur once or twice, so a table of all counts would be
far larger than what is wanted from it.

1. Tasks count the triples of a slice of text and deal them by a hash of their
   first two words. So a frequent phrase arrives once per slice, not once per
   occurrence, and a pair's count is the sum over its triples.
2. Each hash partition merges these counts in a Misra-Gries summary. Its
   capacity exceeds the partition's occurrences divided by the least count
   wanted, so every phrase that is frequent enough survives.
3. A second pass over the partition counts the survivors exactly.

The scores are computed with joins on the survivors. Words are told apart by
64-bit names, which hash the word and its language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.texts import Cache, as_bytes, mix, slices
from riffle.operators.sinks import materialize

LEAST_COUNT = 10
TOP = 2000
PARTS = 32
PER_PARTITION = 1 << 21  # words whose triples one hash partition gets
COUNTED_BYTES = 8 << 20

# What ends a piece of text becomes a line feed, and a tab becomes a space.
ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
END, EMPTY = 0, 1
SIGNS = {b"\n": END, b"": EMPTY}


def tokens(texts: list[bytes]) -> list[bytes]:
    """Lower-case words of all texts, a line feed between pieces, and some empty strings."""
    return b"\n".join(texts).lower().translate(ENDS).replace(b"\n", b" \n ").split(b" ")


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The texts of each slice of ``batch``, language by language."""
    for part in slices(batch, "text"):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(part.column("lang").to_pylist(), as_bytes(part.column("text"))):
            texts.setdefault(lang, []).append(text)
        yield from texts.items()


def word_name(token: bytes) -> int:
    return SIGNS[token] if token in SIGNS else xxhash.xxh64_intdigest(token)


def language_mask(lang: str) -> np.uint64:
    return np.uint64(xxhash.xxh64_intdigest(lang, seed=1))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word of each language occurs: ``lang``, ``word``, ``name`` and ``times``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, texts in by_language(batch):
                counts = Counter(tokens(texts))
                del counts[b""], counts[b"\n"]
                names = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts)) ^ language_mask(lang)
                words = pa.array(counts, pa.binary()).cast(pa.string())
                columns = [pa.array([lang] * len(counts), pa.string()), words, names.view(np.int64), pa.array(counts.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "word", "name", "times"])

    found = docs.mapInArrow(run, "lang string, word string, name bigint, times bigint")
    return found.groupBy("lang", "word", "name").agg(F.sum("times").alias("times"))


def count_triples(docs: DataFrame, partitions: int) -> DataFrame:
    """The distinct triples of each slice, packed: four arrays for each hash partition.

    A pair at the end of a piece counts as a triple with the third word ``END``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Cache(word_name, 1 << 17)
        for batch in batches:
            for lang, texts in by_language(batch):
                found = tokens(texts)
                names = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
                names = names[names != EMPTY]
                names = np.concatenate([np.where(names == END, np.uint64(END), names ^ language_mask(lang)), np.zeros(2, np.uint64)])
                first, second, third = names[:-2], names[1:-1], names[2:]
                start = np.flatnonzero((first != END) & (second != END))
                pair = mix(first[start], second[start])
                _, one, times = np.unique(mix(pair, third[start]), return_index=True, return_counts=True)
                home = pair[one] % np.uint64(partitions)
                order = np.argsort(home, kind="stable")
                start, times, home = start[one][order], times[order].astype(np.uint32), home[order]
                homes, cuts = np.unique(home, return_index=True)
                cuts = [*cuts.tolist(), len(home)]
                parts = [first[start], second[start], third[start], times]
                packed = [pa.array([p[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for p in parts]
                yield pa.RecordBatch.from_arrays([pa.array(homes.astype(np.int64)), *packed], names=["home", "first", "second", "third", "times"])

    return docs.mapInArrow(run, "home bigint, first binary, second binary, third binary, times binary")


def survivors(keys: np.ndarray, times: np.ndarray, least: int) -> np.ndarray:
    """Keys that may occur ``least`` times in all, sorted: a Misra-Gries summary, merged part by part."""
    room = int(times.sum()) // least + 1
    held, count = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for at in range(0, len(keys), room):
        held, same = np.unique(np.concatenate([held, keys[at : at + room]]), return_inverse=True)
        count = np.bincount(same, np.concatenate([count, times[at : at + room]]), len(held)).astype(np.int64)
        if len(held) > room:
            # Taking the next largest count from all removes it room + 1 times, so the error stays below ``least``.
            count -= np.partition(count, -room - 1)[-room - 1]
            held, count = held[count > 0], count[count > 0]
    return held


def exact_counts(keys: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of each key that occurs at least ``least`` times, and its count."""
    held = survivors(keys, times, least)
    if not len(held):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(held, keys), len(held) - 1)
    hit = np.flatnonzero(held[at] == keys)
    count = np.bincount(at[hit], times[hit], len(held)).astype(np.int64)
    place = np.zeros(len(held), np.int64)
    place[at[hit]] = hit
    return place[count >= least], count[count >= least]


def frequent_phrases(triples: DataFrame, least: int) -> DataFrame:
    """All pairs and triples of names that occur at least ``least`` times; a pair's ``third`` is null."""

    def run(part: pa.Table) -> pa.Table:
        read = lambda column, kind: np.concatenate([np.frombuffer(b, kind) for b in part.column(column).to_pylist()])
        first, second, third = (read(c, np.uint64) for c in ("first", "second", "third"))
        times, pair = read("times", np.uint32).astype(np.int64), mix(first, second)
        two, two_times = exact_counts(pair, times, least)
        full = np.flatnonzero(third != END)
        three, three_times = exact_counts(mix(pair[full], third[full]), times[full], least)
        place = np.concatenate([two, full[three]])
        names = [pa.array(c[place].view(np.int64)) for c in (first, second)]
        last = pa.array(third[place].view(np.int64), mask=np.arange(len(place)) < len(two))
        return pa.table([*names, last, pa.array(np.concatenate([two_times, three_times]))], names=["first", "second", "third", "times"])

    return triples.groupBy("home").applyInArrow(run, "first bigint, second bigint, third bigint, times bigint")


def score(both: str, left: str, right: str) -> str:
    """A phrase's count squared over the product of its parts' counts, in millionths, rounded down."""
    wide = lambda c: f"cast({c} AS decimal(19, 0))"
    return f"(1000000 * {wide(both)} * {wide(both)}) div ({wide(left)} * {wide(right)})"


def find_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two and three words of each language that hold together best.

    A phrase has a row with its ``lang``, ``rank``, its words, its count ``a``,
    the counts ``l`` and ``r`` of the two parts that explain it best, the number
    ``n`` of all words of the language and its ``score``. A pair is left out if at
    least half of its occurrences lie in one triple that is frequent itself.

    A null language is ``und``, a null or empty text has no words, and rows may
    repeat: each one counts. Other columns are not read. No text gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    words = materialize(count_words(docs), "word-counts")
    sizes = words.groupBy("lang").agg(F.sum("times").alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    found = materialize(frequent_phrases(count_triples(docs, total // PER_PARTITION + 1), least), "frequent-phrases")

    common = words.where(F.col("times") >= least)
    one = lambda side, count: common.select("lang", F.col("name").alias(side), F.col("word").alias(f"{side}_word"), F.col("times").alias(count))
    pairs = found.where("third IS NULL").drop("third")
    pairs = pairs.join(one("first", "l"), "first").join(one("second", "r").drop("lang"), "second")
    pairs = materialize(pairs.withColumn("score", F.expr(score("times", "l", "r"))), "word-pairs")

    triples = found.where("third IS NOT NULL")
    head = pairs.select("lang", "first", "second", F.col("first_word").alias("w1"), F.col("second_word").alias("w2"), F.col("l").alias("l1"), F.col("times").alias("l2"))
    tail = pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("second_word").alias("w3"), F.col("times").alias("r1"), F.col("r").alias("r2"))
    parts = triples.join(head, ["first", "second"]).join(tail, ["second", "third"])
    parts = parts.select("*", F.expr(score("times", "l1", "r1")).alias("s1"), F.expr(score("times", "l2", "r2")).alias("s2"))
    early = F.col("s1") <= F.col("s2")
    triple_rows = parts.select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("times").alias("a"),
        F.when(early, F.col("l1")).otherwise(F.col("l2")).alias("l"),
        F.when(early, F.col("r1")).otherwise(F.col("r2")).alias("r"), F.least("s1", "s2").alias("score"),
    )

    inside = triples.select("first", "second", "times").union(triples.select("second", "third", "times"))
    inside = inside.groupBy("first", "second").agg(F.max("times").alias("longer"))
    free = pairs.join(inside, ["first", "second"], "left").where("longer IS NULL OR 2 * longer < times")
    pair_rows = free.select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("times").alias("a"), "l", "r", "score")

    # Parts of a language are ranked first, so that its last task gets PARTS * top phrases at most.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    ranked = pair_rows.union(triple_rows).withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
