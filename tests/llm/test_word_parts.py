import random

from riffle.llm import bpe


class CountingEncoder(bpe.WordEncoder):
    pieces_merged = 0

    def encode_piece(self, piece):
        self.pieces_merged += 1
        return super().encode_piece(piece)


def test_words_that_differ_in_punctuation_are_merged_once():
    """Words are made up for the test, more of them than a small cache holds."""
    rng = random.Random(5)
    words = sorted({"".join(rng.choices("abdeghinorstu", k=rng.randrange(5, 9))) for _ in range(100_000)})
    coder = CountingEncoder(bpe.read_definition(bpe.default_tokenizer()))
    cache = bpe.shared_cache("test", "", coder.word_as_text)
    for ending in ("", ".", ","):
        for word in words:
            cache[(word + ending).encode()]
    assert coder.pieces_merged == len(words) + 2


def test_words_as_text_equal_the_library():
    coder = bpe.encoder(bpe.read_definition(bpe.default_tokenizer()))
    special = next(iter(coder.special))
    for word in ["don't", "(a.b)", "Übergröße,", "語彙x1", "\xa0", "\x07b", special, f"x{special}{special}y."]:
        found = coder.library.encode(word, add_special_tokens=False)
        ids, names = coder.word_as_text(word.encode())
        assert ids.decode() == "".join(f" {i}" for i in found.ids)
        assert names.decode() == "".join(f" {coder.library.id_to_token(i)}" for i in found.ids)
