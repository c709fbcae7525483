"""Quality rules: counts over words and lines, and a likelihood ratio of hashed n-grams.

The ratio compares two multinomials over hashed byte n-grams. One is fitted to
trusted documents, the other to the whole corpus. A document's score is its mean
log ratio per n-gram, so its length does not matter, and documents below a fixed
threshold are rejected. The trusted counts are smoothed with the corpus's own
shares, so the less trusted text there is, the nearer all scores are to 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.texts import SPACES, WordHashes, as_bytes, map_texts, slices, windows

GRAM = 4  # bytes of an n-gram
BUCKETS = 1 << 16
TRUSTED_DOCUMENTS = 20_000  # the target multinomial is fitted to at most so many trusted documents
LEAST_SCORE = -0.6  # nats per n-gram; junk lies below -1, and clean texts of rare languages above -0.3
PRIOR = 10  # n-grams, spread like the corpus, that are added to the trusted ones for each bucket these have; fewer reject a language they lack
LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated three-word windows
PIECE = 1 << 20  # bytes of a text that are hashed at once

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that do not start a code point


def gram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The bucket of every n-gram of a text, in pieces."""
    for at in range(0, len(text) - GRAM + 1, PIECE):
        letters = np.frombuffer(text[at : at + PIECE + GRAM - 1], np.uint8).astype(np.uint32)
        n = len(letters) - GRAM + 1
        value = letters[:n].copy()
        for k in range(1, GRAM):
            value = value << np.uint32(8) | letters[k : k + n]
        yield (value * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64)


def count_grams(docs: DataFrame, trusted: DataFrame, id: str, text: str) -> DataFrame:
    """Counts of every n-gram bucket over all of ``docs`` and over its trusted documents."""
    known = F.broadcast(trusted.select(F.col(id).alias("_trusted")))
    rows = docs.select(F.col(id).alias("_id"), F.col(text).cast("string").alias("_text"))
    rows = rows.join(known, F.col("_id") == F.col("_trusted"), "left").select("_text", F.col("_trusted").isNotNull().alias("_good"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch, "_text"):
                for text, good in zip(as_bytes(part.column("_text")), part.column("_good").to_pylist()):
                    for buckets in gram_buckets(text):
                        found = np.bincount(buckets, minlength=BUCKETS)
                        counts[0] += found
                        if good:
                            counts[1] += found
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(counts[0][seen]), pa.array(counts[1][seen])], names=["bucket", "corpus", "target"]
        )

    parts = rows.mapInArrow(run, "bucket int, corpus long, target long")
    return parts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log of target over corpus probability per bucket; zero everywhere without trusted text."""
    target, corpus = np.zeros((2, BUCKETS))
    for row in counts.collect():  # at most BUCKETS rows
        target[row["bucket"]], corpus[row["bucket"]] = row["target"], row["corpus"]
    expected = (corpus + 1) / (corpus.sum() + BUCKETS)
    prior = PRIOR * max(1, np.count_nonzero(target))
    return np.log((target / expected + prior) / (target.sum() + prior))


def trusted_sample(labels: DataFrame, id: str = "doc_id", quality: str = "quality") -> DataFrame:
    """At most ``TRUSTED_DOCUMENTS`` ids that are labelled as good, the same ones on every run."""
    good = labels.where(F.col(quality) == 1).select(id).where(F.col(id).isNotNull()).distinct()
    return good.orderBy(F.xxhash64(id), id).limit(TRUSTED_DOCUMENTS)


def judge_quality(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The ``keep`` columns (by default the id), counts, ``score``, ``base_failed`` and ``kept`` of every document.

    Null and empty texts have no words and fail the length rule. Texts without an
    n-gram score 0. Without trusted labels every score is 0, and the counts alone
    decide. Repeated rows and null ids give a row each.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(count_grams(docs, trusted_sample(labels, id), id, text)))

    def start():
        hashes, ratio = WordHashes(), ratios.value

        def one(text: bytes) -> tuple:
            words = text.split()
            solid = text.translate(None, SPACES)
            lines = [x for x in text.split(b"\n") if x.strip()]
            triples = windows(hashes(words), 3)
            ordered = np.sort(triples)
            again = ordered[1:][ordered[1:] == ordered[:-1]]
            covered = np.zeros(len(words), bool)
            if len(again):
                starts = np.flatnonzero(np.isin(triples, again))
                for k in range(3):
                    covered[starts + k] = True
            repeated = int(covered.sum())
            total = sum(float(ratio[b].sum()) for b in gram_buckets(text))
            score = total / max(1, len(text) - GRAM + 1)
            failed = len(words) < LEAST_WORDS or repeated > MOST_REPEATED * len(words)
            return (
                len(words), len(solid.translate(None, _CONTINUATION)), len(text) - len(text.translate(None, _SYMBOLS)),
                len(lines) - len(set(lines)), repeated, failed, not failed and score >= LEAST_SCORE, score,
            )

        return lambda texts: [list(c) for c in zip(*map(one, texts))]

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean, score double"
    )
    return map_texts(docs, text, [id] if keep is None else keep, fields, start)


def drop_poor(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` that ``judge_quality`` keeps."""
    # Numbered names cannot clash with those of the judgement.
    number = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    plain, names = docs.toDF(*number.values()), labels.withColumnRenamed(id, number[id])
    judged = judge_quality(plain, names, number[id], number[text], list(number.values()))
    return judged.where("kept").select(*[F.col(n).alias(c) for c, n in number.items()])
