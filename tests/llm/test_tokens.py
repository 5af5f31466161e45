"""Token ids, their store on disk, and packed sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from commutelens.llm.packing import pack_documents
from commutelens.llm.packing_plan import plan_sequences
from commutelens.llm.text_encoder import TextEncoder, load_tokenizer
from commutelens.llm.token_store import from_planes, read_token_store, to_planes, write_token_store
from tokenizers import Tokenizer

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def plain_ids(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", FILES)
def test_words_looked_up_equal_whole_texts(name, texts):
    encoder = TextEncoder(load_tokenizer(name))
    odd = ["a  b", " a", "a ", "a\n b", "a \n\n  b\t c", "don't we'll", "1234 5.6²", "a\t\t b   c  ", "ÿ größe. ªº µ x\xad\xadb", "x ́y",
           "a page.<|endoftext|>Another  <|endoftext|> ", "<|startoftext|>a <|ENDOFTEXT|> b"]
    for text, ids in zip([*texts, *odd], plain_ids(name, [*texts, *odd])):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, text


def test_planes_round_trip():
    rng = np.random.default_rng(1)
    for size in (0, 1, 65_536, 200_001):
        ids = rng.integers(0, 2**32, size, np.uint32)
        assert (from_planes(to_planes(ids)) == ids).all()


def test_store_round_trip(spark, docs, no_docs, texts, scratch):
    write_token_store(docs, f"{scratch}/store", load_tokenizer(FILES[0]), 2)
    stored = sorted(read_token_store(spark, f"{scratch}/store").collect())
    start = 0
    for row, ids in zip(stored, plain_ids(FILES[0], texts), strict=True):
        assert (row.start, row.n_tokens) == (start, len(ids) + 1)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids, 2]
        start += row.n_tokens
    index = spark.read.parquet(f"{scratch}/store/index").collect()
    assert sum(row.n_ids for row in index) == start
    write_token_store(no_docs, f"{scratch}/none", load_tokenizer(FILES[0]), 2)
    assert read_token_store(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("counts", [
    {}, {10: 1}, {10: 7, 5: 3}, {3: 100, 4: 50, 7: 60, 6: 41}, {9: 5, 1: 2}, {length: 1000 // length for length in range(1, 65)}])
def test_plan_places_every_piece_once(counts):
    capacity = 64 if len(counts) > 10 else 10
    placed, filled = defaultdict(list), defaultdict(list)
    for run in plan_sequences(counts, capacity):
        for at in range(run.last - run.first + 1):
            placed[run.length].append(run.first + at)
            filled[run.sequence + at].append((run.offset, run.length))
    assert {length: sorted(ranks) for length, ranks in placed.items()} == {length: list(range(n)) for length, n in counts.items()}
    for pieces in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
    assert sorted(filled) == list(range(len(filled)))
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    assert len(filled) <= 1.02 * least + 2


def test_packed_documents(spark, docs, no_docs, texts, scratch):
    rows = pack_documents(docs, f"{scratch}/pieces", load_tokenizer(FILES[1]), 2, capacity=128).collect()
    ids = [[*x, 2] for x in plain_ids(FILES[1], texts)]
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        own = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        assert zlib.crc32(own.tobytes()) == row.ids_crc32
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.piece, row.length))
    for doc, own in pieces.items():
        assert [n for n, _ in sorted(own)] == list(range(len(own))) and sum(x for _, x in own) == len(ids[doc])
        assert all(length == 128 for n, length in own if n)
    assert len(pieces) == len(texts)
    for own in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 128
    assert max(Counter(sequences).values(), default=0) and len(sequences) <= 1.05 * sum(map(len, ids)) / 128 + 2
    assert pack_documents(no_docs, f"{scratch}/none", load_tokenizer(FILES[1]), 2).count() == 0
