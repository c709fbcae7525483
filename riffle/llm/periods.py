"""Periodic runs: stretches of words that repeat themselves with a fixed period.

A run of period q is a stretch of words in which words q apart are identical,
with at least ``TIMES`` periods and ``LEAST_WORDS`` words, that can't be extended.

1. *Splitting.* Every word of a run occurs at least ``TIMES`` times in it. So a
   word that is rarer than that in its segment lies in no run and splits the
   segment. The parts are counted anew, until hardly anything goes. Ordinary
   text falls apart in a few rounds.
2. *Lag scan.* What is left is compared with itself. Short lags are tried one
   by one. For longer ones, a run must hold a block of known length at a known
   grid place, and the next places of equal blocks give the lags to try. That
   keeps the work near the number of words, whatever the length of a text.

All texts of a slice are worked on together. Words are compared exactly.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.texts import map_texts

LEAST_WORDS = 12
TIMES = 2
SETTLED = 0.01  # a round that removes less than this share is the last one

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]  # start, length, period


def segments(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that may lie in a run, and the number of the segment that each belongs to.

    ``owner`` numbers the texts that the words belong to. Splitting may stop
    early, since the lag scan is exact on all that remains.
    """
    place, segment = np.arange(len(words)), owner
    while len(place):
        _, same, times = np.unique(segment * (len(words) + 1) + words[place], return_inverse=True, return_counts=True)
        keep = (times[same] >= TIMES) & (np.bincount(segment)[segment] >= LEAST_WORDS)
        settled = keep.mean() > 1 - SETTLED
        place, segment = place[keep], segment[keep]
        split = (np.diff(place) > 1) | (np.diff(segment) > 0)
        segment = np.concatenate([np.zeros(min(1, len(place)), np.int64), np.cumsum(split)])
        if settled:
            break
    return place, segment


def block_names(line: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number for the block of that many words at every place.

    Equal blocks have equal numbers. The list ends with the longest blocks that
    occur twice. The last word of ``line`` must be unique.
    """
    names, size = [np.unique(line, return_inverse=True)[1].astype(np.int64)], 1
    while True:
        last = names[-1]
        _, joined = np.unique(last[:-size] * len(line) + last[size:], return_inverse=True)
        # Blocks that reach past the end hold the unique last word.
        joined = np.concatenate([joined, len(line) + np.arange(size)])
        if len(np.unique(joined)) == len(line):
            return names
        names.append(np.unique(joined, return_inverse=True)[1].astype(np.int64))
        size *= 2


def extend(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the equality of the blocks at ``left`` and ``right`` begins (on the left) and ends (on the right)."""
    a, b, c, d = left.copy(), right.copy(), left + size, right + size
    for level in reversed(range(len(names))):
        name, step = names[level], 1 << level
        before = (a >= step) & (name[np.maximum(a - step, 0)] == name[np.maximum(b - step, 0)])
        a, b = a - step * before, b - step * before
        after = name[c] == name[d]
        c, d = c + step * after, d + step * after
    return a, d


def scan_lags(line: np.ndarray) -> Runs:
    """All runs of ``line``, whose first and last words must be unique."""
    found = []
    short = LEAST_WORDS // TIMES
    for lag in range(1, min(short, len(line) - 1) + 1):
        same = np.concatenate([[False], line[:-lag] == line[lag:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        found.append((edges[::2], edges[1::2] - edges[::2] + lag, np.full(len(edges) // 2, lag)))

    names, low, places = block_names(line), short + 1, np.arange(len(line))
    for level, name in enumerate(names):
        # A run of lag q repeats at least q words, which hold a whole block on the grid if q >= 2 * size - 1.
        size = 1 << level
        high = 4 * size - 1
        if high <= low:
            continue
        grid = places[::size]
        order = np.sort(name * len(line) + places)
        first = np.searchsorted(order, name[grid] * len(line) + np.minimum(grid + low, len(line)))
        count = np.searchsorted(order, name[grid] * len(line) + np.minimum(grid + high, len(line))) - first
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        left, right = np.repeat(grid, count), order[np.repeat(first, count) + nth] % len(line)
        start, end = extend(names, left, right, size)
        found.append((start, end - start, right - left))
        low = high

    start, length, period = (np.concatenate(part) for part in zip(*found))
    long = length >= np.maximum(LEAST_WORDS, TIMES * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # The same stretch also has every multiple of its period; the smallest counts.
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) != 0) | (np.diff(length) != 0)
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def runs_of(words: np.ndarray, owner: np.ndarray) -> Runs:
    """All runs in the texts of a slice, by their place among the slice's words."""
    place, segment = segments(words, owner)
    if not len(place):
        return (np.zeros(0, np.int64),) * 3
    # Unique words between segments, and around all, keep runs apart.
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(segment)) + 1, [len(place)]])
    line = np.insert(words[place], cuts, len(words) + 1 + np.arange(len(cuts)))
    start, length, period = scan_lags(line)
    return np.insert(place, cuts, -1)[start], length, period


def collapse_texts():
    """A function from texts to their runs and to the texts without the repeats."""

    def compute(texts: list[bytes]) -> list:
        split = [t.split() for t in texts]
        sizes = np.array([len(w) for w in split])
        ends = np.cumsum(sizes)
        codes: dict[bytes, int] = {}
        words = np.fromiter((codes.setdefault(w, len(codes)) for text in split for w in text), np.int64, ends[-1])
        start, length, period = runs_of(words, np.repeat(np.arange(len(texts)), sizes))

        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, start + length, -1)
        kept = np.cumsum(dropped[:-1]) == 0
        text = np.searchsorted(ends, start, "right")
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        touched = set(text.tolist())
        collapsed = [
            b" ".join(compress(w, kept[end - len(w) : end]) if i in touched else w)
            for i, (w, end) in enumerate(zip(split, ends.tolist()))
        ]
        first = ends - sizes
        runs = pa.StructArray.from_arrays([start - first[text], length, period], names=["start", "length", "period"])
        return [pa.LargeListArray.from_arrays(bounds, runs).cast(RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]

    return compute


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``id``, its ``runs`` by start and period, and its text ``collapsed``: without the repeats.

    Of each run the first period stays. Words are separated by white space and
    joined by one space. Every row gives one row, whatever its id. A null or
    empty text has no runs and collapses to an empty text. Other columns are not read.
    """
    fields = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return map_texts(docs, text, [id], fields, collapse_texts)


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("size"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    length, period = -F.col("longest.size"), F.col("longest.period")
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("-1000 * longest.size div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
