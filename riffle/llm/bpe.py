"""Byte-pair encoding by dynamic programming over prefixes.

For every prefix of a word exactly one token can be the last one of its
encoding. It is the token that ends there, follows the last token of the
shorter prefix, and whose boundary with that token no merge would have crossed.
An automaton over the vocabulary reports the tokens that end at each position,
so one pass over the word fills the table, and the back-pointers give the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from riffle.llm.texts import Cache, map_texts

WORD_END = "</w>"
END = "\n"  # stands for the word end inside the automaton; no byte is written as this character
NEVER = 1 << 60
# The split pattern of the vocabularies that the short way through `pieces` knows.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def latin_pattern() -> re.Pattern:
    """``SPLIT`` for texts whose characters all lie below U+0250."""
    kinds = {"L": "", "N": ""}
    for c in map(chr, range(0x250)):
        if (kind := unicodedata.category(c)[0]) in kinds:
            kinds[kind] += re.escape(c)
    letters, digits = kinds["L"], kinds["N"]
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^ \\t-\\r\\x85\\xa0{letters}{digits}]+")


class WordEncoder:
    """Encodes texts with a byte-level BPE vocabulary whose tokens never span white space.

    ``definition`` is the text of a tokenizer's JSON file. Tokens are numbered by
    the order in which merges make them, single symbols first.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        splitter = json.dumps(model["pre_tokenizer"])
        self.latin = latin_pattern() if json.dumps(SPLIT) in splitter else None
        self.letters = str.maketrans(dict(enumerate(byte_letters())))
        self.lowers = '"Lowercase"' in json.dumps(model["normalizer"])

        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        made = {a + b for a, b in merges}
        names = [t for t in vocabulary if t not in made]
        number = {t: i for i, t in enumerate(names)}
        self.merged: dict[tuple[int, int], int] = {}
        # For each token, the pieces that hold its last (tails) and first (heads) symbol, as merges grow them.
        self.tails = [(i,) for i in range(len(names))]
        self.heads = [(i,) for i in range(len(names))]
        whole = [True] * len(names)  # does the token's own text encode to the token?
        for a, b in merges:
            left, right, new = number[a], number[b], len(names)
            self.merged.setdefault((left, right), new)
            number[a + b] = new
            names.append(a + b)
            self.tails.append((*self.tails[right], new))
            self.heads.append((*self.heads[left], new))
            whole.append(whole[left] and whole[right] and self.crossing(left, right) == new)
        self.names = names
        self.ids = [vocabulary[t] for t in names]
        self.automaton = ahocorasick.Automaton()
        for i, t in enumerate(names):
            if whole[i]:
                symbols = t.replace(WORD_END, END)
                self.automaton.add_word(symbols, (i, len(symbols)))
        self.automaton.make_automaton()
        self.fits = Cache(lambda pair: self.crossing(*pair) is None, 1 << 18)
        self.piece_ids = Cache(self.encode_piece, 1 << 16)
        self.piece_texts = Cache(lambda piece: self.as_text([(self.ids[t], self.names[t]) for t in self.encode_piece(piece)]), 1 << 18)

    def crossing(self, left: int, right: int) -> int | None:
        """The first merge over the boundary of two adjacent tokens, or None if both stay."""
        tail, head = self.tails[left], self.heads[right]
        i = j = 0
        while True:
            after_left = tail[i + 1] if i + 1 < len(tail) else NEVER
            after_right = head[j + 1] if j + 1 < len(head) else NEVER
            over = self.merged.get((tail[i], head[j]), NEVER)
            # Equal merges run from left to right.
            if over < after_left and over <= after_right:
                return over
            if after_left == after_right == NEVER:
                return None
            if after_left <= after_right:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Token numbers of one word, written in byte letters."""
        word = piece + END
        last: list = [None] * (len(word) + 1)  # the last token of each prefix
        starts = [0] * (len(word) + 1)  # and where it starts
        fits = self.fits
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                start = end - length
                before = last[start]
                if not start or before is not None and fits[before, token]:
                    last[end], starts[end] = token, start
        out, at = [], len(word)
        while at:
            out.append(last[at])
            at = starts[at]
        return tuple(reversed(out))

    def pieces(self, text: str) -> list[str]:
        """The words that the vocabulary's normaliser and splitter make of a text, in byte letters."""
        if self.latin and (text.isascii() or max(text) < "ɐ"):
            return [p.encode().decode("latin-1").translate(self.letters) for p in self.latin.findall(text.lower())]
        normal = self.library.normalizer.normalize_str(text)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def fold(self, text: bytes) -> bytes:
        """Lower-cases A-Z where that changes no id, so that fewer different words are left."""
        low = text.lower()
        return low if self.lowers and not any(t.encode() in low for t in self.special) else text

    def library_ids(self, word: bytes) -> list[int]:
        """What ``encode_word`` gives as ids, with the library's own merging."""
        text = word.decode()
        if self.special_pattern.search(text):
            return self.library.encode(text, add_special_tokens=False).ids
        return [t.id for piece in self.pieces(text) for t in self.library.model.tokenize(piece)]

    def encode_word(self, word: bytes) -> tuple[list[int], list[str]]:
        """Ids and token texts of a run of characters between white space."""
        text = word.decode()
        ids, names, at = [], [], 0
        for found in [*self.special_pattern.finditer(text), None]:
            part = text[at : found.start() if found else len(text)]
            for piece in self.pieces(part) if part else ():
                for token in self.piece_ids[piece]:
                    ids.append(self.ids[token])
                    names.append(self.names[token])
            if found:
                ids.append(self.special[found[0]])
                names.append(found[0])
                at = found.end()
        return ids, names

    @staticmethod
    def as_text(tokens: Iterable[tuple[int, str]]) -> tuple[bytes, bytes]:
        """The tokens' ids in decimals and their texts, with a space before each."""
        ids, names = [], []
        for id, name in tokens:
            ids.append(f" {id}")
            names.append(f" {name}")
        return "".join(ids).encode(), "".join(names).encode()

    def word_as_text(self, word: bytes) -> tuple[bytes, bytes]:
        """``as_text`` of what ``encode_word`` gives. Words that differ in punctuation alone share their parts' texts."""
        text = word.decode()
        if self.special_pattern.search(text):
            return self.as_text(zip(*self.encode_word(word)))
        parts = [self.piece_texts[p] for p in self.pieces(text)]
        return parts[0] if len(parts) == 1 else (b"".join([p[0] for p in parts]), b"".join([p[1] for p in parts]))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read on the driver and sent to the tasks (a few MB, whatever the corpus)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(docs: DataFrame, tokenizer: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The BPE ``ids`` of every whole text and their count, ``n_tokens``.

    Null and empty texts give no ids. Repeated rows and null ids give a row each;
    other columns are left out.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer or default_tokenizer()))

    def start():
        coder = encoder(definition.value)
        cache = shared_cache("ids", definition.value, lambda word: as_numbers(coder.encode_word(word)[0]))

        def compute(texts: list[bytes]) -> list:
            coded = [b"".join(map(cache.__getitem__, coder.fold(t).split())) for t in texts]
            counts = [len(c) // 4 for c in coded]
            offsets = pa.array(np.cumsum([0, *counts]), pa.int32())
            return [counts, pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(coded), "<i4")))]

        return compute

    return map_texts(docs, text, [id], "n_tokens long, ids array<int>", start)


def decode(encoded: DataFrame, tokenizer: str | None = None, id: str = "doc_id") -> DataFrame:
    """The ``text`` that the ``ids`` of ``encode`` stand for: their tokens, joined by spaces. Null counts as no ids."""
    spark = encoded.sparkSession
    vocabulary = json.loads(read_definition(tokenizer or default_tokenizer()))
    names = {i: t for t, i in vocabulary["model"]["vocab"].items()} | {t["id"]: t["content"] for t in vocabulary["added_tokens"]}
    table = spark.sparkContext.broadcast(names)  # one entry per token of the vocabulary
    schema = f"{id} {encoded.schema[id].dataType.simpleString()}, text string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [" ".join(map(table.value.__getitem__, ids.as_py() or ())) for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch[id], pa.array(texts, pa.string())], names=[id, "text"])

    return encoded.select(id, "ids").mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, tokenizer: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes and decodes every whole text, and returns SHA-256 digests of the ids and of the decoded text.

    The ids are written as decimals joined by spaces. Odd rows fare as in ``encode``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer or default_tokenizer()))

    def start():
        coder = encoder(definition.value)
        cache = shared_cache("both", definition.value, coder.word_as_text)

        def compute(texts: list[bytes]) -> list:
            counts, ids, decoded = [], [], []
            for t in texts:
                coded = [cache[w] for w in coder.fold(t).split()]
                numbers = b"".join([c[0] for c in coded])
                counts.append(numbers.count(b" "))
                ids.append(hashlib.sha256(numbers[1:]).hexdigest())
                decoded.append(hashlib.sha256(b"".join([c[1] for c in coded])[1:]).hexdigest())
            return [counts, ids, decoded]

        return compute

    return map_texts(docs, text, [id], "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


_caches: dict = {}


def shared_cache(kind: str, definition: str, compute, size: int = 1 << 18) -> Cache:
    """One cache per Python worker, kept from task to task."""
    key = (kind, hash(definition))
    if key not in _caches:
        _caches.clear()
        _caches[key] = Cache(compute, size)
    return _caches[key]


def as_numbers(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)
