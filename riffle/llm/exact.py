"""Exact deduplication by deterministic block naming.

Normalised texts are cut into blocks of a fixed size. Sorting the blocks turns
each distinct one into an integer name. Then adjacent names are paired, and the
pairs are sorted and named in turn, until every document has a single name. Equal
names mean equal texts: blocks are compared whole, so nothing rests on hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.llm.rows import number_rows
from riffle.llm.texts import SPACES, as_bytes, slices
from riffle.operators.sinks import materialize

BLOCK = 8192  # bytes of normalised text
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that do not start a code point


def cut_blocks(docs: DataFrame, id: str, text: str, row: Column | None = None) -> DataFrame:
    """The blocks of every document by ``place``. The first one carries what the result needs of the document."""
    row = F.monotonically_increasing_id() if row is None else row
    rows = docs.select(row.alias("row"), F.col(id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = {"row": [], "place": [], "value": [], "doc_id": [], "n_chars": [], "text_sha256": []}
                for row, doc_id, text in zip(part["row"].to_pylist(), part["doc_id"].to_pylist(), as_bytes(part["text"])):
                    solid = text.translate(None, SPACES)
                    blocks = [solid[i : i + BLOCK] for i in range(0, len(solid), BLOCK)] or [b""]
                    none = [None] * (len(blocks) - 1)
                    out["row"] += [row] * len(blocks)
                    out["place"] += range(len(blocks))
                    out["value"] += blocks
                    out["doc_id"] += [doc_id, *none]
                    out["n_chars"] += [len(text.translate(None, _CONTINUATION)), *none]
                    out["text_sha256"] += [hashlib.sha256(solid).hexdigest(), *none]
                kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_pydict({k: pa.array(v, t) for (k, v), t in zip(out.items(), kinds)})

    return rows.mapInArrow(run, "row long, place long, value binary, doc_id long, n_chars long, text_sha256 string")


def name_values(pieces: DataFrame, step: str) -> DataFrame:
    """Replaces ``value`` by an integer ``name``: the same for equal values, different for others.

    Pieces are sorted over all tasks, by a hash first so that only short keys are
    sampled, and by row last so that a value that a third of all rows share spreads
    over as many tasks as it needs. Within a task, runs of equal values are
    numbered. A value on both sides of a border has two names at first; each task
    also returns its first and last values, which tell the names to join.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = pieces.withColumn("hash", F.xxhash64("value")).repartitionByRange(parts, "hash", "row", "place")
    kept = [f for f in pieces.schema if f.name != "value"]
    names = [*[f.name for f in kept], "name", "edge"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, last, hash = TaskContext.get().partitionId() << 40, None, None
        first: dict[int, bytes] = {}  # names and values of the task's first hash
        latest: dict[int, bytes] = {}  # and of the hash at hand
        start = None
        kinds = None
        for batch in batches:
            if not batch.num_rows:
                continue
            values, hashes = batch["value"], batch["hash"].to_numpy()
            fresh = np.empty(batch.num_rows, bool)
            fresh[0] = last is None or values[0].as_py() != last
            fresh[1:] = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
            numbers = name + np.cumsum(fresh)
            start = int(hashes[0]) if start is None else start
            if hash != hashes[-1]:
                hash, latest = int(hashes[-1]), {}
            for i in np.flatnonzero(fresh & ((hashes == start) | (hashes == hash))).tolist():
                for group, at in ((first, start), (latest, hash)):
                    if hashes[i] == at:
                        group[int(numbers[i])] = values[i].as_py()
            name, last = int(numbers[-1]), values[-1].as_py()
            columns = [*[batch[f.name] for f in kept], pa.array(numbers), pa.nulls(batch.num_rows, pa.binary())]
            kinds = [c.type for c in columns]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        if kinds:
            edges = first | latest
            blank = [pa.nulls(len(edges), t) for t in kinds[:-2]]
            yield pa.RecordBatch.from_arrays([*blank, pa.array([*edges], pa.int64()), pa.array([*edges.values()], pa.binary())], names=names)

    schema = ", ".join([*[f"{f.name} {f.dataType.simpleString()}" for f in kept], "name long, edge binary"])
    named = materialize(hashed.sortWithinPartitions("hash", "value", "row", "place").mapInArrow(run, schema), f"names-{step}")
    edges = named.where("edge is not null").select("edge", F.col("name").alias("_name"))
    joined = edges.join(edges.groupBy("edge").agg(F.min("_name").alias("_first")), "edge").where("_name != _first")
    renamed = named.where("edge is null").drop("edge").join(joined.select("_name", "_first"), F.col("name") == F.col("_name"), "left")
    return renamed.withColumn("name", F.coalesce("_first", "name")).drop("_name", "_first")


def identify(docs: DataFrame, id: str = "doc_id", text: str = "text", row: Column | None = None) -> DataFrame:
    """One row per document with its identity, ``level`` and ``name``, equal for equal texts alone."""
    names = name_values(cut_blocks(docs, id, text, row), "blocks")
    about = names.where("place = 0").select("row", "doc_id", "n_chars", "text_sha256")
    pieces, level = names.select("row", "place", "name"), 0
    done = None
    while True:
        longer = pieces.where("place = 1").select(F.col("row").alias("_row"))
        # Documents that are down to one name are finished; the others pair up.
        finished = pieces.join(longer, F.col("row") == F.col("_row"), "left_anti").select("row", F.lit(level).alias("level"), "name")
        done = finished if done is None else done.unionByName(finished)
        if longer.isEmpty():
            return about.join(done, "row")
        going = pieces.join(longer, F.col("row") == F.col("_row"), "left_semi")
        side = F.col("place") % 2
        pairs = going.groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"), F.max(F.when(side == 1, F.col("name"))).alias("right")
        )
        level += 1
        value = F.concat(F.unhex(F.lpad(F.hex("left"), 16, "0")), F.unhex(F.lpad(F.hex(F.coalesce("right", F.lit(-1))), 16, "0")))
        pieces = name_values(pairs.select("row", "place", value.alias("value")), f"level-{level}")


def judge_copies(docs: DataFrame, id: str, text: str, row: Column | None = None) -> DataFrame:
    """The columns of ``group_copies`` and the ``row`` key of every document."""
    named = materialize(identify(docs, id, text, row), "identities")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    groups = named.groupBy("level", "name").agg(best.alias("best"), F.count("*").alias("group_size"))
    groups = groups.select("level", "name", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    # Written first, so that Spark can split the join where one text has many copies.
    groups = materialize(groups, "copy-groups")
    return named.join(groups, ["level", "name"]).select(
        "row", "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def group_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the ``keep_id`` of its group of equal texts, the group's size, and whether it is ``kept``.

    Texts are equal when they are after white space is deleted. The longest
    original text stays, then the smallest id; a null id comes last, and of
    repeated rows just one stays. Null counts as empty.
    """
    return judge_copies(docs, id, text).drop("row")


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``group_copies`` keeps: one of each group, whether ids repeat or are null."""
    rows = number_rows(docs, id, text)
    dropped = judge_copies(rows, "doc_id", "text", F.col("row")).where("not kept").select(F.col("row").alias("_dropped"))
    return rows.join(dropped, F.col("row") == F.col("_dropped"), "left_anti").select("document.*")
