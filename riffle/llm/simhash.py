"""Near-duplicates by SimHash fingerprints that meet at the anchors of a covering code.

A fingerprint is cut into three blocks. Two fingerprints that differ in few bits
differ in at most a third of those in one of the blocks. Each block is completed
to the 23 bits of the binary Golay code, whose words, the anchors, lie within
three bits of every pattern. A fingerprint is at home at the nearest anchor of a
block, and visits every anchor within three bits and the allowed difference. So
of two near fingerprints one visits the other's home, where they are compared.

With a fixed number of anchors, more fingerprints would mean more at each of
them. So the anchors of a large corpus are divided by the bits outside the block:
these are cut into some more pieces than may differ, and two near fingerprints
agree in as many pieces as were added. A fingerprint goes to every choice of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.llm.components import components
from riffle.llm.rows import number_rows
from riffle.llm.texts import map_texts, mix
from riffle.operators.sinks import materialize

SEED = 42
BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and bits of each block
GOLAY = 0b101011100011  # generator polynomial of the code
RADIUS = 3  # every 23-bit pattern is that near to an anchor
ROOM = 1024  # fingerprints of each side that meet in one cell
HOMES = 256  # fingerprints that are at home at an anchor, on average, before anchors are divided
GROUP_ROWS = 1 << 19  # visits that one group of cells holds, on average
PAIRS = 1 << 21  # pairs that are compared at a time


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit by bit the majority among the hashes of all runs of ``shingle`` words; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined, lengths = b" ".join(words), [len(w) + 1 for w in words]
    ends = list(accumulate(lengths))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[shingle - 1 :]) if len(words) > shingle else [(0, len(joined) + 1)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a : b - 1], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << k for k in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and the 64-bit fingerprint of every document, as a signed number."""

    def start():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64).tolist()]

    return map_texts(docs, text, keep, "fingerprint long", start)


def syndrome(pattern: int) -> int:
    """Remainder of a 23-bit pattern by the generator; anchors have none."""
    for bit in range(22, 10, -1):
        if pattern >> bit & 1:
            pattern ^= GOLAY << (bit - 11)
    return pattern


@lru_cache(maxsize=4)
def anchor_steps(reach: int) -> list[np.ndarray]:
    """For each syndrome the patterns of up to ``reach`` bits that lead to an anchor, fewest bits first."""
    single = [syndrome(1 << b) for b in range(23)]
    steps: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(reach + 1):
        for bits in combinations(range(23), weight):
            left = 0
            for b in bits:
                left ^= single[b]
            steps[left].append(sum(1 << b for b in bits))
    return [np.array(s, np.int64) for s in steps]


def pieces(width: int, count: int) -> list[tuple[int, int]]:
    """First bit and bits of each of ``count`` pieces of ``width`` bits, as even as can be."""
    cuts = [width * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def agreed_pieces(count: int, most_bits: int, homes: int = HOMES) -> int:
    """In how many pieces outside a block fingerprints must agree to meet, given the number of fingerprints."""
    agreed = 0
    while agreed < 8 and count > homes << 12 + agreed * 42 // max(1, most_bits + agreed):
        agreed += 1
    return agreed


def visit_anchors(prints: DataFrame, most_bits: int, agreed: int = 0) -> DataFrame:
    """Every anchor that a fingerprint visits; ``home`` marks the nearest one of each block.

    An anchor stands for a block and a code word, and for the content of
    ``agreed`` pieces of the other bits.
    """
    reach = RADIUS + most_bits // len(BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = anchor_steps(reach)
        counts = np.array([len(s) for s in steps])
        single = np.array([syndrome(1 << b) for b in range(23)])
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            prints = values.view(np.uint64)
            for number, (first, width) in enumerate(BLOCKS):
                block = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
                left = np.zeros(len(block), np.int64)
                for b in range(width):
                    left ^= np.where(block >> b & 1, single[b], 0)
                visits = counts[left]
                anchors = np.repeat(block, visits) ^ (np.concatenate([steps[s] for s in left]) if len(left) else block)
                home = np.zeros(len(anchors), bool)
                home[np.cumsum(visits) - visits] = True
                # The bits outside the block, side by side.
                low = prints & np.uint64((1 << first) - 1)
                rest = low | (prints >> np.uint64(first + width) << np.uint64(first) if first + width < 64 else np.uint64(0))
                cut = pieces(64 - width, most_bits + agreed) if agreed else []
                for choice, chosen in enumerate(combinations(cut, agreed)):
                    part = np.full(len(values), choice, np.uint64)
                    for at, bits in chosen:
                        part = part << np.uint64(bits) | rest >> np.uint64(at) & np.uint64((1 << bits) - 1)
                    key = mix(part.repeat(visits), (anchors * len(BLOCKS) + number).view(np.uint64)) if agreed else anchors * len(BLOCKS) + number
                    yield pa.RecordBatch.from_pydict({"anchor": key.view(np.int64), "home": home, "fingerprint": np.repeat(values, visits)})

    return prints.mapInArrow(run, "anchor long, home boolean, fingerprint long")


def split_anchors(visits: DataFrame) -> DataFrame:
    """Deals the fingerprints of each anchor to cells of bounded size, so that every home meets every visitor once.

    An anchor with h homes and v visitors becomes a grid of h/ROOM by v/ROOM
    cells. Most anchors need one.
    """
    sizes = visits.groupBy("anchor").agg(F.count_if("home").alias("homes"), F.count("*").alias("visitors")).where("homes > 0 and visitors > 1")
    sizes = sizes.select(
        F.col("anchor").alias("_anchor"), F.ceil(F.col("homes") / ROOM).alias("rows"), F.ceil(F.col("visitors") / ROOM).alias("columns")
    )
    placed = visits.join(sizes, F.col("anchor") == F.col("_anchor"))
    slot = lambda n: F.pmod(F.xxhash64("fingerprint"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    homes = placed.where("home").select("anchor", slot("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("home"), "fingerprint")
    visitors = placed.select("anchor", every("rows").alias("row"), slot("columns").alias("column"), F.lit(False).alias("home"), "fingerprint")
    # Cells with equal hashes are compared as one, which only costs time.
    return homes.union(visitors).select(F.xxhash64("anchor", "row", "column").alias("cell"), "home", "fingerprint")


def near_pairs(homes: pa.Table, visitors: pa.Table, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Homes and visitors of the same cell within ``most_bits`` of each other, in parts. Both tables are sorted by cell."""
    cells = visitors["cell"].to_numpy()
    left, right = homes["fingerprint"].to_numpy(), visitors["fingerprint"].to_numpy()
    first = np.searchsorted(cells, homes["cell"].to_numpy())
    count = np.searchsorted(cells, homes["cell"].to_numpy(), "right") - first
    ends = np.cumsum(count)
    at = 0
    while at < len(left):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right")))
        size, before = count[at:stop], ends[at:stop] - count[at:stop]
        other = right[np.arange(before[0], ends[stop - 1]) + np.repeat(first[at:stop] - before, size)]
        one = np.repeat(left[at:stop], size)
        near = np.bitwise_count((one ^ other).view(np.uint64)) <= most_bits
        yield one[near], other[near]
        at = stop


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after the nodes ``a`` and ``b`` are linked pair by pair; a label is the smallest node of its component."""
    while True:
        one, other = labels[a], labels[b]
        apart = one != other
        if not apart.any():
            return labels
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while (labels != (further := labels[labels])).any():
            labels = further


def link_near(prints: DataFrame, most_bits: int) -> DataFrame:
    """Edges that connect all distinct fingerprints within ``most_bits`` of each other.

    Each group of cells returns a star for each set of fingerprints that its
    links connect, never more edges than fingerprints, so large clusters do not
    turn into all their pairs.
    """
    visits = materialize(visit_anchors(prints, most_bits, agreed_pieces(prints.count(), most_bits)), "anchors")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = max(4 * parts, visits.count() // GROUP_ROWS)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("cell")
        nodes = np.unique(group["fingerprint"].to_numpy())
        labels = np.arange(len(nodes))
        for a, b in near_pairs(group.filter(group["home"]), group.filter(pc.invert(group["home"])), most_bits):
            labels = join_labels(labels, np.searchsorted(nodes, a), np.searchsorted(nodes, b))
        linked = np.flatnonzero(labels != np.arange(len(nodes)))
        return pa.table({"a": nodes[linked], "b": nodes[labels[linked]]})

    cells = split_anchors(visits).withColumn("group", F.pmod("cell", F.lit(groups)))
    return cells.groupBy("group").applyInArrow(compare, "a long, b long")


def add_first(prints: DataFrame, first: Column, most_bits: int) -> DataFrame:
    """Adds the least ``first`` among all documents that each one's ``fingerprint`` is linked to, over any number of steps."""
    if not 0 <= most_bits < 3 * len(BLOCKS):
        raise ValueError("most_bits must be from 0 to 8")
    prints = materialize(prints, "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(first).alias("least")), "distinct-fingerprints")
    linked = components(link_near(distinct.select("fingerprint"), most_bits))
    stars = linked.select("node", "root").union(linked.select(F.col("root"), F.col("root")).distinct())
    member = distinct.join(stars, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    member = materialize(member, "near-copies")
    # Written first, so that Spark can split a join where one root has many members.
    roots = materialize(member.groupBy(F.col("root").alias("_root")).agg(F.min("least").alias("first")), "near-copy-roots")
    named = member.join(roots, F.col("root") == F.col("_root")).select(F.col("fingerprint").alias("_fingerprint"), "first")
    return prints.join(named, F.col("fingerprint") == F.col("_fingerprint")).drop("_fingerprint")


def group_near_copies(
    docs: DataFrame, shingle: int = 4, most_bits: int = 4, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The fingerprint of every document and the smallest id it is linked to, over any number of steps.

    Texts without words have fingerprint zero and are linked like others. Null
    ids count as larger than any other. Repeated rows give a row each; other
    columns are left out.
    """
    prints = fingerprints(docs, shingle, [id], text).withColumnRenamed(id, "doc_id")
    return add_first(prints, F.col("doc_id"), most_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, shingle: int = 4, most_bits: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near-copies: that with the smallest id. Null ids come last, and ids may repeat."""
    rows = number_rows(docs, id, text)
    judged = add_first(fingerprints(rows, shingle, ["row", "doc_id"]), F.struct(F.col("doc_id").isNull(), "doc_id", "row"), most_bits)
    dropped = judged.where("row != first.row").select(F.col("row").alias("_dropped"))
    return rows.join(dropped, F.col("row") == F.col("_dropped"), "left_anti").select("document.*")
