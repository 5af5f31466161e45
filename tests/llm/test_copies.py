"""Exact copies, near copies and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from commutelens.llm import near_copies as near
from commutelens.llm.components import connected_components
from commutelens.llm.decontamination import contamination, remove_contaminated
from commutelens.llm.exact_copies import copy_groups, remove_copies
from commutelens.llm.near_copies import _combine, exact_sets, near_copies, similar_sets, texts_of

from llm.conftest import table, words


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def test_copy_groups(spark, docs, no_docs, texts, scratch):
    groups = defaultdict(list)
    for at, text in enumerate(texts):
        groups[lower(text)].append(at)
    got = {row.doc_id: row for row in copy_groups(docs, f"{scratch}/a").collect()}
    assert len(got) == len(texts)
    for at, text in enumerate(texts):
        own = groups[lower(text)]
        assert got[at][1:] == (max(own), len(own), at == max(own), hashlib.sha256(lower(text).encode()).hexdigest())
    kept = remove_copies(docs, f"{scratch}/b")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(max(own) for own in groups.values())
    assert copy_groups(no_docs, f"{scratch}/c").count() == 0


def test_one_text_in_most_rows(spark, scratch):
    rows = copy_groups(table(spark, ["hot text"] * 3000 + [words(at, 9) for at in range(500)]), f"{scratch}/a").collect()
    hot = [row for row in rows if row.group_size > 1]
    assert len(hot) == 3000 and {(row.keep_id, row.group_size) for row in hot} == {(2999, 3000)}
    assert [row.doc_id for row in hot if row.kept] == [2999]


def test_repeated_and_missing_ids(spark, scratch):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "c"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = Counter((row.doc_id, row.text) for row in remove_copies(docs, f"{scratch}/a").collect())
    assert kept == {(1, "a"): 1, (1, "b"): 1, (None, "c"): 1}


def brute_components(texts, size, least):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets.append({tuple(own[at : at + size]) for at in range(max(len(own) - size, 0) + 1)} if own else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]) - 1e-9 and group[a] != group[b]:
                new, old = sorted((group[a], group[b]))
                group = [new if x == old else x for x in group]
    return {at: (len(own), group[at]) for at, own in enumerate(sets)}


@pytest.mark.parametrize("size, least", [(3, 0.9), (5, 0.8), (1, 1.0), (2, 0.5)])
def test_near_copies(docs, texts, scratch, size, least):
    got = {row.doc_id: tuple(row)[1:] for row in near_copies(docs, scratch, size, least).collect()}
    assert got == brute_components(texts, size, least)


@pytest.mark.parametrize("block", [1, 4])
def test_near_copies_in_many_blocks(spark, texts, scratch, monkeypatch, block):
    monkeypatch.setattr("commutelens.llm.near_copies.BLOCK_SETS", block)
    # Chains of changes: most copies are linked through others only.
    chain = [words(50, 60).split()]
    for at in range(40):
        chain.append([*chain[-1]])
        chain[-1][(7 * at) % 60] = f"new{at}"
    apart = [f"{words(60, 40)} {words(at, 12)}" for at in range(70, 95)]
    all_texts = [*texts, *(" ".join(text) for text in chain), *apart]
    got = {row.doc_id: tuple(row)[1:] for row in near_copies(table(spark, all_texts), scratch, 2, 0.8).collect()}
    assert got == brute_components(all_texts, 2, 0.8)


def test_only_large_clusters_are_compared_again(spark, scratch, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", 10)
    compared, compare = [], near._compare_blocks

    def counted(blocks, keys, least):
        compared.append(blocks.select("set_id").distinct().count())
        return compare(blocks, keys, least)

    monkeypatch.setattr(near, "_compare_blocks", counted)
    pairs = [f"{words(seed, 60)}{end}" for seed in range(100, 130) for end in ("", " more")]
    large = [f"{words(99, 60)} {words(at, 1)}" for at in range(25)]
    rows = near_copies(table(spark, [*pairs, *large]), scratch, 2, 0.8).collect()
    assert {row.doc_id: row.component_id for row in rows} == {**{at: at - at % 2 for at in range(60)}, **{at: 60 for at in range(60, 85)}}
    assert compared[0] == 85 and len(compared) > 1 and max(compared[1:]) < 25


def test_copies_in_different_blocks_only(spark, scratch, monkeypatch):
    monkeypatch.setattr(near, "BLOCK_SETS", 1)
    for seed in range(4):
        rows = near_copies(table(spark, [words(seed, 60), f"{words(seed, 60)} more"]), f"{scratch}/{seed}", 2, 0.8).collect()
        assert [row.component_id for row in rows] == [0, 0]


def test_near_copies_of_nothing(no_docs, scratch):
    assert near_copies(no_docs, scratch).count() == 0


def test_similar_sets_in_chains():
    sets = [np.arange(at, at + 100, dtype=np.uint64) for at in (0, 5, 10, 500, 15)]
    assert similar_sets(sets, 0.9).tolist() == [0, 0, 0, 3, 0]


def test_components_of_a_long_path(spark, scratch):
    edges = [(at, at + 1) for at in range(300)] + [(1000, 1001), (5, 5)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), scratch).collect()}
    assert found == {**{at: 0 for at in range(1, 301)}, 1001: 1000}


def brute_matches(own, items, pattern):
    """Longest stretches of ten words or more, or of all words of an item, that
    start nowhere earlier in both texts."""
    found = set()
    for item, text in items:
        other = pattern.findall(lower(text))
        for start in range(len(own)):
            for place in range(len(other)):
                if start and place and own[start - 1] == other[place - 1]:
                    continue
                length = 0
                while start + length < len(own) and place + length < len(other) and own[start + length] == other[place + length]:
                    length += 1
                if length >= min(10, len(other)):
                    found.add((item, start, place, length))
    return found


@pytest.mark.parametrize("block", [4_000_000, 150])
def test_contamination(spark, docs, no_docs, texts, scratch, monkeypatch, block):
    monkeypatch.setattr("commutelens.llm.decontamination.BLOCK_BYTES", block)
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    source = words(3, 92).split()
    items = [("9", " ".join(source[5:30])), ("10", "Fresh " + " ".join(source[40:55]).upper()), ("4", "One, two!"), ("5", ""), ("6", None), ("7", " ".join(source[5:30])), (None, " ".join(source[60:72]))]
    windows = defaultdict(set)
    for item, text in items:
        own = pattern.findall(lower(text))
        for at in range(max(len(own) - 10, 0) + 1 if own else 0):
            windows[tuple(own[at : at + 10])] |= {item} - {None}
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {row.doc_id: row for row in contamination(docs, benchmark, f"{scratch}/a").collect()}
    clean = []
    for doc, text in enumerate(texts):
        own, hit, found = pattern.findall(lower(text)), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(own[at : at + size])]
        assert got[doc][1:4] == (len(own), sorted(hit), sorted(found))
        assert {tuple(match) for match in got[doc].matches} == brute_matches(own, items, pattern)
        clean += [] if hit else [doc]
    assert 0 < len(clean) < len(texts)
    kept = remove_contaminated(docs, benchmark, f"{scratch}/b")
    assert kept.columns == docs.columns and sorted(row.doc_id for row in kept.collect()) == clean
    assert contamination(no_docs, benchmark, f"{scratch}/c").count() == 0
    assert remove_contaminated(docs, benchmark.where("false"), f"{scratch}/d").count() == len(texts)


def test_only_texts_asked_for_are_sent(spark):
    texts = spark.range(5000).selectExpr("id AS doc_id", "concat('made up ', id) AS text")
    found = texts_of(texts, texts.where("doc_id % 50 = 0")).collect()
    assert {r.doc_id for r in found} >= set(range(0, 5000, 50))
    assert len(found) < 110 and all(r.text == f"made up {r.doc_id}" for r in found)


def test_one_python_worker_for_each_task(spark, scratch):
    texts = spark.range(50).selectExpr("id AS doc_id", "concat('made up ', id) AS text")
    texts.selectExpr("doc_id", "0L AS set_id", "0L AS cluster", "1L AS n_shingles").write.parquet(f"{scratch}/few")
    plan = exact_sets(texts, spark.read.parquet(f"{scratch}/few"), 3)._jdf.queryExecution().executedPlan().toString()
    # A shuffle lies between both steps in Python, however few texts are asked for.
    hashing, between, filtering = plan.split("MapInArrow")
    assert "Exchange hashpartitioning" in between and "BroadcastExchange" not in plan


def test_memory_of_shared_words():
    words = np.random.default_rng(1).integers(0, 1 << 40, (10_000, 100))
    lists = pa.ListArray.from_arrays(np.arange(0, words.size + 1, 100, np.int32), words.ravel())
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(10_000)), lists], ["set_id", "words"])
    different = len(np.unique(words))
    tracemalloc.start()
    try:
        assert sum(part.num_rows for part in _combine(iter([batch]))) >= different
        assert tracemalloc.get_traced_memory()[1] < 2 * words.nbytes
    finally:
        tracemalloc.stop()
