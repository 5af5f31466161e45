"""Word hashes don't depend on how texts are cut into pieces."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from commutelens.llm import word_hashes
from commutelens.llm.word_hashes import byte_table, hash_words

TABLE = byte_table(b" \n")


def words_of(texts):
    """The hashes of every text's words, in order."""
    return [part.hashes[a:b].tolist() for part in hash_words(pa.array(texts, pa.string()), TABLE)
            for a, b in zip(part.bounds, part.bounds[1:])]


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_long_texts_in_pieces(monkeypatch, size):
    draw = random.Random(size)
    texts = ["".join(draw.choice("aBé \n" if n % 2 else "ab") for _ in range(draw.randrange(90))) for n in range(60)]
    texts += [None, "", " ", "a" * 200, " " * 200, "a " * 100]
    whole = words_of(texts)
    known = {}
    for text, hashes in zip(texts, whole, strict=True):
        own = (text or "").lower().replace("\n", " ").split(" ")
        for word, value in zip([word for word in own if word], hashes, strict=True):
            assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)
    monkeypatch.setattr(word_hashes, "SLICE_BYTES", size)
    assert words_of(texts) == whole


def test_rows_of_slices():
    texts = pa.array(["a b", "x" * (word_hashes.SLICE_BYTES + 5) + " a", "a"])
    parts = list(hash_words(texts, TABLE))
    assert [part.first_row for part in parts] == [0, 1, 2]
    assert [np.diff(part.bounds).tolist() for part in parts] == [[2], [2], [1]]
    assert parts[1].hashes[1] == parts[0].hashes[0] == parts[2].hashes[0]


def test_memory_of_many_texts():
    texts = pa.array(["made up words " * 50] * 4_000)
    list(hash_words(texts.slice(0, 1), TABLE))
    tracemalloc.start()
    try:
        assert sum(part.hashes.size for part in hash_words(texts, TABLE)) == 4_000 * 150
        assert tracemalloc.get_traced_memory()[1] < 15_000_000
    finally:
        tracemalloc.stop()
