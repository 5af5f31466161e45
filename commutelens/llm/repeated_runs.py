"""Find passages that repeat themselves word for word, and cut the repeats.

A run is a stretch of words with a period: words that far apart are equal. Runs
of short periods are found by comparing the text with itself at each lag. Longer
periods are searched at several scales. At each scale, every passage of a fixed
length has a hash, and only the smallest hash of each window of places is kept (a
minimizer). Inside a run, these minima repeat at the distance of the period, so
two equal ones in a row tell the period and a place to start from; comparing words
to the left and right gives the whole run. Scales double, and few places are kept
at large ones, so the time grows about in proportion to the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.llm.word_hashes import MULTIPLIER, mix

#: A run has this many periods and words at least.
LEAST_PERIODS = 4
LEAST_WORDS = 6

#: Periods up to this one are found by direct comparison; a power of two.
SHORT = 8

#: Words worked on together; a longer text is still taken whole.
SLICE_WORDS = 200_000

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window of ``width`` values."""
    blocks = np.append(values, np.full(-len(values) % width + width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values)], ahead[width - 1 : width - 1 + len(values)])[: max(len(values) - width + 1, 0)]


def _seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of minimizers whose passage comes again at the next minimizer equal
    to it, and the distance to that one, where it is a period of this scale."""
    bits = np.uint64(len(hashes).bit_length())
    places = np.arange(len(hashes), dtype=np.uint64)
    minima = _window_minima((hashes >> bits << bits) | places, scale // 2) & ((np.uint64(1) << bits) - np.uint64(1))
    chosen = minima[np.append(True, minima[1:] != minima[:-1])[: len(minima)]].astype(np.int64)
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    lags = np.diff(chosen)
    good = np.flatnonzero((hashes[chosen[1:]] == hashes[chosen[:-1]]) & (lags > scale // 2) & (lags <= scale))
    good = good[np.argsort(chosen[good], kind="stable")]
    return chosen[good], lags[good]


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` have in common from their start on."""
    length, at, step = min(len(a), len(b)), 0, 64
    while at < length:
        end = min(at + step, length)
        differ = a[at:end] != b[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, 2 * step
    return length


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """All runs of texts given as arrays of word numbers from 0 on.

    Each run is its start, length and smallest period; no neighbouring word
    extends it. Runs are in the order of start, then period."""
    # A number of its own after each text ends every run there.
    ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    words = np.concatenate([part for at, text in enumerate(texts) for part in (text, [-1 - at])] or [[]]).astype(np.int64)
    found: dict[tuple[int, int], int] = {}

    for lag in range(1, SHORT + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], words[lag:] == words[:-lag], [False]]).astype(np.int8)))
        starts, stops = edges[::2], edges[1::2] + lag
        long = stops - starts >= max(LEAST_WORDS, LEAST_PERIODS * lag)
        for run in zip(starts[long].tolist(), stops[long].tolist()):
            found.setdefault(run, lag)

    scale, places, hashes = 1, np.arange(len(words)), mix(words.view(np.uint64) + np.uint64(1))
    lengths = np.repeat(np.diff(ends, prepend=0), np.diff(ends, prepend=0))
    while len(places):
        after = np.append(hashes[scale:], np.zeros(min(scale, len(hashes)), np.uint64))
        hashes, scale = mix(hashes * np.uint64(MULTIPLIER) + after), 2 * scale
        if scale <= SHORT:
            continue
        # Texts too short for a period of this scale are left out from here on.
        long = lengths[places] > LEAST_PERIODS * (scale // 2 + 1)
        places, hashes = places[long], hashes[long]
        reached: dict[int, int] = {}
        for place, lag in zip(*(part.tolist() for part in _seeds(hashes, scale))) if len(places) else ():
            place = int(places[place])
            if place < reached.get(lag, 0):
                continue
            stop = place + _equal_ahead(words[place:], words[place + lag :])
            start = place - _equal_ahead(words[:place][::-1], words[: place + lag][::-1])
            reached[lag] = stop
            if stop + lag - start >= LEAST_PERIODS * lag:
                found[start, stop + lag] = min(lag, found.get((start, stop + lag), lag))

    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (start, stop), period in found.items():
        text = int(np.searchsorted(ends, start, "right"))
        runs[text].append((start - (int(ends[text - 1]) if text else 0), stop - start, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in runs]


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that are in no run, or in the first period of each run that
    holds them."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of all texts, some texts at a time."""
    part, size = [], 0
    for text in texts:
        part.append((text.as_py() or "").encode().split())
        size += len(part[-1])
        if size >= SLICE_WORDS:
            yield part
            part, size = [], 0
    yield part


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for texts in _slices(batch.column("text")):
            numbers: dict[bytes, int] = {}
            coded = [np.fromiter((numbers.setdefault(word, len(numbers)) for word in text), np.int64, len(text)) for text in texts]
            runs = find_runs(coded)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, len(texts)), pa.array(map(len, texts), pa.int64()),
                    pa.array(
                        [[dict(zip(("start", "length", "period"), run)) for run in own] for own in runs],
                        pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])),
                    ),
                    pa.array([b" ".join(collapse(text, own)) for text, own in zip(texts, runs)], pa.string()),
                ],
                ["doc_id", "n_words", "runs", "collapsed"],
            )
            first += len(texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs and its text without their repeats.

    Words are what white space separates. Returns ``doc_id``, ``n_words``,
    ``runs`` (``start``, ``length`` and smallest ``period`` in words, by start,
    then period) and ``collapsed``: the text, with one space between words,
    without the words that repeat the first period of a run. Null and empty texts
    have no words; rows that share an id stay apart.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_find, RUNS)
