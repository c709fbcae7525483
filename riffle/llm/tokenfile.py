"""Token files: ids packed word by word, written and read back by Spark.

A file is a run of segments. Each segment holds some consecutive documents:

    magic "TOK1" | five uint32: documents, ids, words, blocks, escapes
    document ids  int64 each, with a uint8 null mark each
    document ends uint32 each, in ids from the start of the segment
    block offsets uint32 each, in words; a block holds BLOCK ids
    escapes       uint64 each
    words         uint64 each
    newline

All numbers are little-endian. A word's top four bits select how many ids share
the other sixty bits evenly, lowest bits first. Selector 15 marks an escape: the
word then holds the place in the escape table of one id too wide for sixty bits.
Files are numbered in ascending document order, and so are the documents in them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffle import workspace
from riffle.llm.bpe import as_numbers, default_tokenizer, encoder, read_definition, shared_cache
from riffle.llm.texts import as_bytes, slices

MAGIC = b"TOK1"
BLOCK = 1024
# How many ids each selector packs into a word; the last one packs a single id of up to 60 bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
SEGMENTS_PER_FILE = 16


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, block offsets in words, and escapes of unsigned 64-bit ids."""
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint32), np.zeros(0, np.uint64)
    # How many of the widths each id exceeds, in blocks with a margin that fits nowhere.
    blocks = -(-n // BLOCK)
    excess = np.full((blocks, BLOCK + int(COUNTS[0])), 255, np.uint8)
    flat = np.zeros(blocks * BLOCK, np.uint8)
    for width in WIDTHS:
        flat[:n] += ids >> np.uint64(width) > 0
    flat[n:] = 255
    wide = flat[:n] == len(WIDTHS)
    excess[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    # The largest excess in the next `count` places decides whether a selector fits there.
    selector = np.full((blocks, BLOCK), ESCAPE, np.uint8)
    largest, span = excess.copy(), 1
    for s in range(len(COUNTS) - 1, -1, -1):
        more = int(COUNTS[s]) - span
        if more:
            largest = np.maximum(largest[:, :-more], largest[:, more:])
            span += more
        selector[largest[:, :BLOCK] <= s] = s
    selector = selector.ravel()[:n]
    step = np.append(COUNTS, [1, 1])[selector]
    # Walk all blocks side by side to find where words begin.
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    begins = []
    while len(at):
        begins.append(at)
        at = at + step[at]
        at, ends = at[at < ends], ends[at < ends]
    begins = np.sort(np.concatenate(begins))
    chosen = selector[begins]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero(chosen == s)
        for k in range(count):
            words[mine] |= ids[begins[mine] + k] << np.uint64(k * width)
    escapes = ids[wide]
    words[chosen == ESCAPE] |= np.arange(len(escapes), dtype=np.uint64)
    offsets = np.searchsorted(begins, np.arange(0, n, BLOCK)).astype(np.uint32)
    return words, offsets, escapes


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids in ``words``, which may start at any block offset."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.append(COUNTS, [1, 1])[selector]
    begins = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS)):
        mine = np.flatnonzero(selector == s)
        for k in range(count):
            ids[begins[mine] + k] = words[mine] >> np.uint64(k * width) & np.uint64((1 << int(width)) - 1)
    escaped = np.flatnonzero(selector == ESCAPE)
    ids[begins[escaped]] = escapes[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return ids


def segment(doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """Consecutive documents in the file format, without the newline that ends a segment."""
    flat = np.concatenate(ids).astype(np.uint64) if ids else np.zeros(0, np.uint64)
    words, offsets, escapes = pack(flat)
    return b"".join([
        MAGIC,
        np.array([len(doc_ids), len(flat), len(words), len(offsets), len(escapes)], "<u4").tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([d is None for d in doc_ids], "u1").tobytes(),
        np.cumsum([len(i) for i in ids]).astype("<u4").tobytes(),
        offsets.astype("<u4").tobytes(),
        escapes.astype("<u8").tobytes(),
        words.astype("<u8").tobytes(),
    ])


def read_segments(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, their ends, and all ids, of each segment of a file."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        if content[at : at + 4] != MAGIC:
            raise ValueError("not a token file")
        at += 4
        documents, _, words, blocks, escapes = take("<u4", 5).tolist()
        numbers, missing, ends = take("<i8", documents), take("u1", documents), take("<u4", documents)
        take("<u4", blocks)
        table = take("<u8", escapes)
        ids = unpack(take("<u8", words), table)
        at += 1
        yield [None if m else n for n, m in zip(numbers.tolist(), missing)], ends, ids


def count_ids(content: bytes) -> int:
    """How many ids a file holds, by the headers of its segments."""
    at = total = 0
    while at < len(content):
        documents, ids, words, blocks, escapes = np.frombuffer(content, "<u4", 5, at + len(MAGIC)).tolist()
        total += ids
        at += len(MAGIC) + 20 + 13 * documents + 4 * blocks + 8 * (escapes + words) + 1
    return total


def write_token_files(
    docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None, id: str = "doc_id", text: str = "text"
) -> None:
    """Encodes whole texts, appends ``end_id`` to each, and writes them under ``path`` by ascending ``id``.

    Rows without an id come first; rows that share one stay next to each other.
    A null or empty text is written as ``end_id`` alone.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer or default_tokenizer()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(definition.value)
        cache = shared_cache("library", definition.value, lambda word: as_numbers(coder.library_ids(word)), 1 << 20)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [np.frombuffer(b"".join([*map(cache.__getitem__, coder.fold(t).split()), end]), "<u4") for t in as_bytes(part.column("text"))]
                yield pa.RecordBatch.from_pydict({"segment": [segment(part.column("id").to_pylist(), ids)]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    ordered = ordered.repartitionByRange(parts, "id").sortWithinPartitions("id")
    # The text writer puts a string's bytes down as they are, each followed by a newline.
    packed = ordered.mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
    packed.write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: its ids' CRC-32, their count, and ``start``, the ids of all documents before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for doc_ids, ends, ids in read_segments(content.as_py()):
                    ends = ends.astype(np.int64)
                    starts = np.append(0, ends[:-1]) if len(ends) else ends
                    values = ids.astype("<u4")
                    sums = [zlib.crc32(values[a:b]) for a, b in zip(starts, ends)]
                    yield pa.RecordBatch.from_pydict({
                        "path": pa.array([name] * len(ends), pa.string()), "doc_id": pa.array(doc_ids, pa.int64()),
                        "before": pa.array(starts + before, pa.int64()), "n_tokens": pa.array(ends - starts, pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    })
                    before += len(ids)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    rows = files.mapInArrow(run, "path string, doc_id long, before long, n_tokens long, ids_crc32 long")
    placed = rows.join(file_offsets(file_sizes(files)), "path")
    return placed.select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def file_sizes(files: DataFrame) -> DataFrame:
    """``path`` and ``ids``, the number of ids, of each token file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_ids(content.as_py()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(counts, pa.int64())], names=["path", "ids"])

    return files.mapInArrow(run, "path string, ids long")


def file_offsets(sizes: DataFrame) -> DataFrame:
    """How many ids lie in the files before each one: ``path`` and ``offset``.

    There is one small row per file. File names ascend with the documents, first by task and then by file of the task.
    """
    name = F.element_at(F.split("path", "/"), -1)
    order = Window.orderBy(F.regexp_extract(name, r"^part-(\d+)", 1).cast("long"), F.regexp_extract(name, r"-c(\d+)\.[^-]*$", 1).cast("long"))
    return sizes.select("path", (F.sum("ids").over(order) - F.col("ids")).alias("offset"))


def token_file_index(docs: DataFrame, end_id: int = 2, tokenizer: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes token files to the shared folder and reads back where each document lies in them.

    Every row gives one row, whatever its id; for those without one, and for those
    that share one, see ``write_token_files``. No rows give no rows.
    """
    spark = docs.sparkSession
    path = workspace.fresh(spark, "tokens", "files")
    write_token_files(docs, path, end_id, tokenizer, id, text)
    return read_token_files(spark, path)
