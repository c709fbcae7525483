"""Removing passages that repeat across documents, found from fixed-block anchors.

Every document is a reference: its blocks of BLOCK words that start at multiples
of BLOCK are indexed by hash. All rolling windows of the same length probe that
index. A repeat of at least WINDOW words holds a whole indexed block of any
document it stands in, so no repeat is missed. Each hit is then extended: the
windows of WINDOW words around it are compared with those around all other
hits, and what they cover together is the maximal repeat.
Repeated windows come back to their texts as hashes, not as places, so rows that
share an id each lose their own repeats alone.

Both comparisons meet by hash in buckets. Hashes travel packed, sorted and in a
few bytes each, and a slice of documents sends each common one just once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.llm.texts import WordHashes, as_bytes, slices, windows

WINDOW = 50  # words of the shortest repeat
BLOCK = WINDOW // 2  # any WINDOW words hold a whole block, wherever it starts
KEY_BITS = 24  # bits of a block's hash beside its bucket; equal keys of different blocks only cost time
COMMON = 8  # times that a slice sends the same key before it settles the matter itself
GROUP_BYTES = 64 << 20  # text for each bucket of hashes
NULLS = (1 << 63) - (1 << 20)  # from here on, numbers stand for null ids, which are larger than any other

PACKED = "bucket long, least long, keys binary, ids binary, notes binary"
NO_NOTES = np.zeros(0, np.uint64)


def squeeze(values: np.ndarray) -> bytes:
    """Unsigned numbers in as few bytes each as the largest one needs."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unsqueeze(data: bytes) -> np.ndarray:
    width = data[0]
    out = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    return out.view("<u8").ravel()


def pack(hashes: np.ndarray, ids: np.ndarray, bits: int, notes: np.ndarray = NO_NOTES) -> Iterator[tuple]:
    """Rows of ``PACKED`` for sorted hashes, one per bucket of their top ``bits``."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(hashes)]):
        if a < b:
            keys, least = hashes[a:b].copy(), int(ids[a:b].min())
            keys[1:] -= hashes[a : b - 1]
            first = keys[:1].copy()  # kept apart, as it is far larger than the steps
            keys[0] = 0
            yield int(buckets[a]), least, first.tobytes() + squeeze(keys), squeeze((ids[a:b] - least).astype(np.uint64)), squeeze(notes[a:b])


def unpack(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, ids and notes (if any) of all rows of a bucket, sorted by hash and id."""
    hashes, ids, notes = [], [], []
    for least, k, i, n in zip(*(group[c].to_pylist() for c in ("least", "keys", "ids", "notes"))):
        hashes.append(np.cumsum(unsqueeze(k[8:]), dtype=np.uint64) + np.frombuffer(k, "<u8", 1))
        ids.append(unsqueeze(i).astype(np.int64) + least)
        notes.append(unsqueeze(n))
    hashes, ids, notes = map(np.concatenate, (hashes, ids, notes))
    order = np.lexsort((ids, hashes))
    return hashes[order], ids[order], notes[order] if len(notes) else notes


def runs(hashes: np.ndarray) -> np.ndarray:
    """Where each run of equal hashes starts."""
    return np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["bucket", "least", "keys", "ids", "notes"])


def settled(hashes: np.ndarray, ids: np.ndarray) -> Iterator[tuple]:
    """A row for what a slice has decided by itself; its negative bucket passes it through."""
    if len(ids):
        least = int(ids.min())
        bucket = -1 - int(hashes[0] % np.uint64(1 << 20))
        yield bucket, least, hashes.astype("<u8").tobytes(), squeeze((ids - least).astype(np.uint64)), squeeze(NO_NOTES)


def unsettle(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ids of ``settled`` rows."""
    hashes = np.concatenate([np.frombuffer(k, "<u8") for k in group["keys"].to_pylist()])
    ids = [unsqueeze(i).astype(np.int64) + least for i, least in zip(group["ids"].to_pylist(), group["least"].to_pylist())]
    return hashes, np.concatenate(ids)


def hit_blocks(docs: DataFrame, bits: int) -> DataFrame:
    """``doc_id`` and ``key`` of the blocks that an indexed block of another document equals, and of those indexed blocks."""
    drop = np.uint64(64 - bits - KEY_BITS)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                keys, ids, indexed = [], [], []
                for doc_id, text in zip(part["doc_id"].to_pylist(), as_bytes(part["text"])):
                    words = text.split()
                    if len(words) >= WINDOW:
                        keys.append(windows(hashed(words), BLOCK) >> drop << drop)
                        ids.append(np.full(len(keys[-1]), doc_id))
                        indexed.append(np.arange(len(keys[-1])) % BLOCK == 0)
                if not keys:
                    continue
                keys, ids, indexed = map(np.concatenate, (keys, ids, indexed))
                order = np.argsort(keys)
                keys, ids, indexed = keys[order], ids[order], indexed[order]
                # A key that is common in the slice counts as hit here; one probe and one indexed block speak for it elsewhere.
                starts = runs(keys)
                sizes = np.diff(np.append(starts, len(keys)))
                common = np.repeat(sizes >= COMMON, sizes)
                speaks = np.zeros(len(keys), bool)
                speaks[starts] = True
                run = np.repeat(np.arange(len(starts)), sizes)
                candidates = np.flatnonzero(common & indexed)
                speaks[candidates[np.unique(run[candidates], return_index=True)[1]]] = True
                sent = ~common | speaks
                rows = [*pack(keys[sent], ids[sent], bits, indexed[sent].astype(np.uint64))]
                rows += settled(keys[common], ids[common])
                yield packed_batch(rows)

    def meet(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:
            keys, ids = unsettle(group)
        else:
            keys, ids, indexed = unpack(group)
            starts = runs(keys)
            ends = np.append(starts[1:], len(keys)) - 1
            hit = np.repeat((np.maximum.reduceat(indexed, starts) > 0) & (ids[starts] != ids[ends]), ends - starts + 1)
            keys, ids = keys[hit], ids[hit]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "key": pa.array(keys.view(np.int64), pa.int64())})

    return docs.mapInArrow(probe, PACKED).groupBy("bucket").applyInArrow(meet, "doc_id long, key long")


def loses(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of the sorted windows also stand in a document with a smaller id."""
    starts = runs(hashes)
    least = np.repeat(ids[starts], np.diff(np.append(starts, len(hashes))))
    return (least < ids) & (least < NULLS)


def repeated_windows(hit_docs: DataFrame, bits: int) -> DataFrame:
    """``doc_id`` and ``window``, the hash of every window whose words also start in a document with a smaller id."""
    drop = np.uint64(64 - bits - KEY_BITS)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                found, ids = [], []
                for row, (doc_id, hits) in enumerate(zip(part["doc_id"].to_pylist(), part["hits"])):
                    if not hits.is_valid:
                        continue
                    sums = hashed((part["text"][row].as_py() or "").encode().split())
                    keys = np.unique(hits.values.to_numpy().view(np.uint64))
                    hit = np.flatnonzero(np.isin(windows(sums, BLOCK) >> drop << drop, keys))
                    whole = windows(sums, WINDOW)
                    # Windows around a hit start at most WINDOW - BLOCK words before it.
                    edge = np.zeros(len(whole) + WINDOW + 1, np.int64)
                    np.add.at(edge, np.maximum(hit - (WINDOW - BLOCK), 0), 1)
                    np.add.at(edge, hit + 1, -1)
                    found.append(np.unique(whole[np.cumsum(edge)[: len(whole)] > 0]))
                    ids.append(np.full(len(found[-1]), doc_id))
                if not found:
                    continue
                found, ids = map(np.concatenate, (found, ids))
                order = np.lexsort((ids, found))
                found, ids = found[order], ids[order]
                # The smallest document of the slice speaks for a window; the others have lost it already.
                lost = loses(found, ids)
                yield packed_batch([*pack(found[~lost], ids[~lost], bits), *settled(found[lost], ids[lost])])

    def meet(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:
            found, ids = unsettle(group)
        else:
            found, ids, _ = unpack(group)
            lost = loses(found, ids)
            found, ids = found[lost], ids[lost]
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "window": pa.array(found.view(np.int64), pa.int64())})

    return hit_docs.mapInArrow(extend, PACKED).groupBy("bucket").applyInArrow(meet, "doc_id long, window long")


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The words of every document that are left without repeats of documents with smaller ids, as ``kept``.

    A word goes if WINDOW consecutive words around it also stand in a document
    with a smaller id. Rows that share an id do not take words from each other,
    and a null id is larger than any other (ids from ``NULLS`` on count as null).
    Null and empty texts have no words.
    """
    return _without_repeats(docs, id, text, "kept string", lambda kept: kept)


def repeat_digests(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``remove_repeats`` with a SHA-256 digest in place of the kept words."""
    return _without_repeats(docs, id, text, "kept_sha256 string", lambda kept: hashlib.sha256(kept).hexdigest())


def _without_repeats(docs: DataFrame, id: str, text: str, field: str, finish) -> DataFrame:
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(2 * parts, size // GROUP_BYTES).bit_length()
    # Null ids get one of many numbers, so that their rows do not meet in one task.
    number = F.coalesce(F.col(id).cast("long"), NULLS + F.pmod(F.xxhash64(text), F.lit((1 << 20) - 1)))
    rows = docs.select(number.alias("doc_id"), F.col(text).cast("string").alias("text"))
    hits = hit_blocks(rows, bits).groupBy("doc_id").agg(F.collect_set("key").alias("hits"))
    # Both joins deal the texts out alike, so Spark shuffles them once.
    lost = repeated_windows(rows.join(hits, "doc_id", "left"), bits).groupBy("doc_id").agg(F.collect_set("window").alias("lost"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for doc_id, text, lost in zip(part["doc_id"].to_pylist(), as_bytes(part["text"]), part["lost"]):
                    words, removed = text.split(), 0
                    total = len(words)
                    if lost.is_valid:
                        places = np.flatnonzero(np.isin(windows(hashed(words), WINDOW), lost.values.to_numpy().view(np.uint64)))
                        edge = np.zeros(total + 1, np.int64)
                        np.add.at(edge, places, 1)
                        np.add.at(edge, places + WINDOW, -1)
                        stays = np.cumsum(edge)[:total] == 0
                        words = [w for w, s in zip(words, stays.tolist()) if s]
                        removed = total - len(words)
                    out.append((None if doc_id >= NULLS else doc_id, total, removed, finish(b" ".join(words))))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=["doc_id", "n_words", "n_removed", field.split()[0]])

    return rows.join(lost, "doc_id", "left").mapInArrow(cut, f"doc_id long, n_words long, n_removed long, {field}")
