"""Running a plain function over a text column, in Arrow slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# The white space that separates words: bytes.split() and bytes.strip() use the same six.
SPACES = b" \t\n\v\f\r"
SLICE_BYTES = 4 << 20
LONGEST_KEPT = 64


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with at most ``SLICE_BYTES`` of text each, or one row if that is longer."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
    ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        limit = (ends[start - 1] if start else 0) + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def map_texts(
    docs: DataFrame, text: str, keep: list[str], fields: str, start: Callable[[], Callable[[list[bytes]], list]]
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and new ``fields`` computed from the whole texts.

    ``start`` is called once per task. The function it returns gets the texts of
    a slice as bytes and returns one list or Arrow array per field.
    """
    added = T.StructType.fromDDL(fields)
    read = text if text in keep else "_text"
    source = docs.select(*[F.col(c) for c in keep], *([] if text in keep else [F.col(text).cast("string").alias(read)]))
    schema = T.StructType([*[source.schema[c] for c in keep], *added.fields])
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in slices(batch, read):
                columns = compute(as_bytes(part.column(read)))
                made = [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, arrow)]
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], *made], names=schema.names)

    return source.mapInArrow(run, schema)


class Cache(dict):
    """A dictionary that computes what it lacks and starts afresh when full.

    Keys longer than ``LONGEST_KEPT`` are computed each time. They are rarely
    met again, and a cache of a fixed number of them has no bound in bytes.
    """

    def __init__(self, compute: Callable, size: int = 1 << 20):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


class WordHashes:
    """64-bit hashes of the words of a text, in order."""

    def __init__(self):
        self.known = Cache(lambda word: xxhash.xxh64_intdigest(word), 1 << 17)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of 64-bit numbers."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each window of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    # Doubling: a window is a left part and a right part, and the parts' lengths are powers of two.
    done, total, part, length, base = 0, np.zeros(n, np.uint64), hashes, 1, 0x9E3779B97F4A7C15
    while length <= size:
        if size & length:
            total = total * np.uint64(base) + part[done : done + n]
            done += length
        part = part[:-length] * np.uint64(base) + part[length:] if len(part) > length else part[:0]
        base = base * base & (1 << 64) - 1
        length *= 2
    total ^= total >> np.uint64(32)
    return total * np.uint64(0xD6E8FEB86659FD93)
