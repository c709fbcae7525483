import zlib

import numpy as np
from tokenizers import Tokenizer

from riffle.llm import bpe, tokenfile


def test_offsets_follow_file_numbers(spark):
    """A part of a file name's random middle may look like a file number."""
    middle = "41c2ab0e-c1d4-c9e8-c3a0-0123456789ab"
    files = [(f"file:/tmp/x-c7.d/part-{task:05d}-{middle}-c{file:03d}.txt", 10**task + file) for task in range(3) for file in range(4)]
    got = {r.path: r.offset for r in tokenfile.file_offsets(spark.createDataFrame(files, "path string, ids long")).collect()}
    before = 0
    for path, ids in files:
        assert got[path] == before
        before += ids


def test_many_files_per_task(spark, monkeypatch):
    monkeypatch.setattr(tokenfile, "SEGMENTS_PER_FILE", 1)
    texts = [f"text {i} " * (i % 7) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        got = {r.doc_id: r for r in tokenfile.token_file_index(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    library, start = Tokenizer.from_file(bpe.default_tokenizer()), 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
