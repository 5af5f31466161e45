"""Find and remove documents that repeat passages of a benchmark.

Each slice of a task's documents becomes a suffix array over words: the places
where a passage can start, sorted by the words that follow. Every suffix of a
benchmark item is then looked up by binary search, which gives all places where
its next words occur verbatim. Words outside the benchmark's vocabulary end
every match, so suffixes that reach one too soon are left out beforehand. Places
that follow each other in both texts make up the longest verbatim matches.

Words are runs of letters, digits and characters outside ASCII; case is ignored
for A-Z. Null and empty texts have no words and match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.llm.word_hashes import Words, byte_table, hash_words

SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
TABLE = byte_table(SEPARATORS)

#: Benchmark text sent to the tasks at a time; it takes about 20 times as much
#: memory there and in the driver. A larger benchmark is looked up block by block.
BLOCK_BYTES = 4_000_000

MATCHES = "array<struct<item:string,start:bigint,item_start:bigint,length:bigint>>"
MARKED = f"doc_id bigint, text string, n_words bigint, hits array<bigint>, matches {MATCHES}"


class Passages(NamedTuple):
    """The distinct windows of a block of benchmark items, in order.

    ``words`` are the word hashes of the items, sorted; a window is a row of
    their ranks from 1 on, ended by zeros. Window ``i`` occurs in the items
    ``items`` at the places ``places`` from ``bounds[i]`` to ``bounds[i + 1]``;
    ``ids`` are the items' ids.
    """

    size: int
    words: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    ids: list[str | None]


def passages(rows: list, size: int) -> Passages:
    """Windows of ``size`` words of benchmark rows ``(item_id, text)``; an item
    with fewer words is one window."""
    parts = list(hash_words(pa.array([row[1] for row in rows], pa.string()), TABLE))
    hashes = np.concatenate([np.empty(0, np.uint64), *(part.hashes for part in parts)])
    counts = np.concatenate([np.empty(0, np.int64), *(np.diff(part.bounds) for part in parts)])
    vocabulary, ranks = np.unique(hashes, return_inverse=True)
    starts = np.append(0, np.cumsum(counts))
    windows_of = np.where(counts > 0, np.maximum(counts - size, 0) + 1, 0)
    items = np.repeat(np.arange(len(counts)), windows_of)
    places = np.arange(len(items)) - np.repeat(np.cumsum(windows_of) - windows_of, windows_of)
    windows = np.zeros((len(items), size), np.uint32)
    for ahead in range(size):
        inside = places + ahead < counts[items]
        windows[inside, ahead] = ranks[(starts[items] + places + ahead)[inside]] + 1
    _, first, same = np.unique(_as_keys(windows), return_index=True, return_inverse=True)
    order = np.argsort(same, kind="stable")
    bounds = np.append(0, np.cumsum(np.bincount(same, minlength=len(first))))
    return Passages(size, vocabulary, windows[first], np.minimum(counts, size)[items[first]], bounds, items[order], places[order],
                    [None if row[0] is None else str(row[0]) for row in rows])


def _as_keys(ranks: np.ndarray) -> np.ndarray:
    """Rows of ranks as byte strings that sort in the same order."""
    return np.ascontiguousarray(ranks.astype(">u4")).view(f"S{4 * ranks.shape[1]}").ravel()


def find_occurrences(words: Words, sought: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Places (indexes of words) and windows of all verbatim occurrences."""
    nothing = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(words.hashes) or not len(sought.windows):
        return nothing
    ranks = np.searchsorted(sought.words, words.hashes)
    ranks[ranks == len(sought.words)] = 0
    ranks = np.where(sought.words[ranks] == words.hashes, ranks + 1, 0)
    places = np.arange(len(ranks))
    # Where the known words from each place on end, within its text.
    stops = np.minimum.accumulate(np.where(ranks == 0, places, len(ranks))[::-1])[::-1]
    stops = np.minimum(stops, np.repeat(words.bounds[1:], np.diff(words.bounds)))
    starts = np.flatnonzero(stops - places >= sought.lengths.min())
    if not len(starts):
        return nothing

    suffixes = np.zeros((len(starts), sought.size), np.int64)
    for ahead in range(sought.size):
        inside = starts + ahead < stops[starts]
        suffixes[inside, ahead] = ranks[starts[inside] + ahead]
    suffixes = _as_keys(suffixes)
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]

    after = sought.windows.copy()
    after[np.arange(len(after)), sought.lengths - 1] += 1
    low = np.searchsorted(suffixes, _as_keys(sought.windows))
    count = np.searchsorted(suffixes, _as_keys(after)) - low
    found = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(found)) - np.repeat(np.cumsum(count) - count, count)
    return starts[order[low[found] + nth]], found


def _covered(words: Words, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each word lies in an occurrence."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, places, 1)
    np.add.at(edges, places + lengths, -1)
    return np.cumsum(edges[:-1]) > 0


def _matches(words: Words, places: np.ndarray, found: np.ndarray, sought: Passages) -> Iterator[tuple[int, dict]]:
    """Each longest verbatim match with the row of its text. Occurrences of one
    item that follow each other in both texts are parts of one match."""
    counts = np.diff(sought.bounds)[found]
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    held = np.repeat(sought.bounds[found], counts) + nth
    starts, lengths = np.repeat(places, counts), np.repeat(sought.lengths[found], counts)
    items, inside = sought.items[held], sought.places[held]
    order = np.lexsort((starts, starts - inside, items))
    starts, lengths, items, inside = (x[order] for x in (starts, lengths, items, inside))
    goes_on = (np.diff(items) == 0) & (np.diff(starts) == 1) & (np.diff(inside) == 1)
    first = np.flatnonzero(np.append(True, ~goes_on)[: len(starts)])
    last = np.append(first[1:], len(starts)) - 1
    texts = np.searchsorted(words.bounds, starts[first], "right") - 1
    lengths = starts[last] - starts[first] + lengths[last]
    for text, item, start, item_start, length in zip(*(
        x.tolist() for x in (texts, items[first], starts[first] - words.bounds[texts], inside[first], lengths)
    )):
        yield words.first_row + text, {"item": sought.ids[item], "start": start, "item_start": item_start, "length": length}


def _mark(batches: Iterator[pa.RecordBatch], sought: Passages, last: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids, texts, _, hits, matches = batch.columns
        kind = matches.type
        n_words, hits, matches = [], hits.to_pylist(), matches.to_pylist()
        for words in hash_words(texts, TABLE):
            n_words.append(np.diff(words.bounds))
            places, found = find_occurrences(words, sought)
            if not len(places):
                continue
            hit = np.flatnonzero(_covered(words, places, sought.lengths[found]))
            owners = np.searchsorted(words.bounds, hit, "right") - 1
            for text in np.unique(owners).tolist():
                own = hit[owners == text] - words.bounds[text]
                row = words.first_row + text
                hits[row] = np.union1d(hits[row], own).astype(np.int64).tolist()
            for row, match in _matches(words, places, found, sought):
                matches[row].append(match)
        if last:
            texts = pa.nulls(len(texts), pa.string())
        yield pa.RecordBatch.from_arrays(
            [doc_ids, texts, pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
             pa.array(hits, pa.list_(pa.int64())), pa.array(matches, kind)],
            ["doc_id", "text", "n_words", "hits", "matches"],
        )


def _clean(batches: Iterator[pa.RecordBatch], sought: Passages) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = np.ones(batch.num_rows, bool)
        for words in hash_words(batch.column("text"), TABLE):
            places, _ = find_occurrences(words, sought)
            keep[words.first_row + np.searchsorted(words.bounds, places, "right") - 1] = False
        yield batch.filter(pa.array(keep))


def _each_block(docs: DataFrame, benchmark: DataFrame, size: int, folder: str, look_up) -> DataFrame:
    """Apply ``look_up(docs, block, last)`` for one block of the benchmark after
    the other. Between blocks, documents are written below ``folder``, so that no
    more than one block is held at a time."""
    items = benchmark.select("item_id", F.col("text").cast("string")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text") + 100)).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    for at in range(blocks):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == at).collect()
        docs = look_up(docs, passages(block, size), at == blocks - 1)
        if at < blocks - 1:
            docs.write.parquet(f"{folder}/{at}")
            docs = docs.sparkSession.read.schema(docs.schema).parquet(f"{folder}/{at}")
    return docs


def contamination(docs: DataFrame, benchmark: DataFrame, folder: str, size: int = 10) -> DataFrame:
    """Every document with its benchmark passages.

    A passage is ``size`` consecutive words of an item of ``benchmark``
    (``item_id``, ``text``), or all words of a shorter item. Returns ``doc_id``,
    ``n_words``, ``hits`` (places of the words inside any occurrence, in order),
    ``items`` (ids of the items with occurrences, distinct, in order; items
    without an id have hits only) and ``matches``: each longest stretch of words
    that the document and an ``item`` share, with its ``start`` in both, in words
    from 0, and its ``length``. A large benchmark needs the new folder ``folder``.
    """
    marked = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<bigint>").alias("hits"), F.array().cast(MATCHES).alias("matches"),
    )
    marked = _each_block(marked, benchmark, size, folder, lambda rows, block, last: rows.mapInArrow(partial(_mark, sought=block, last=last), MARKED))
    items = F.filter(F.array_distinct("matches.item"), lambda item: item.isNotNull())
    return marked.select("doc_id", "n_words", "hits", F.array_sort(items).alias("items"), F.array_sort("matches").alias("matches"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, folder: str, size: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with all their columns. A
    large benchmark needs the new folder ``folder``."""
    return _each_block(docs, benchmark, size, folder, lambda rows, block, last: rows.mapInArrow(partial(_clean, sought=block), rows.schema))
