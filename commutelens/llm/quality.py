"""Judge the quality of texts by how well they compress with examples at hand.

One zstandard dictionary is made of good text and one of bad text. A text whose
compressed size is smaller with the good one resembles the good examples. The
normalised difference of both sizes, and how far the text compresses at all
(text that repeats itself shrinks to nothing with either), are turned into a
probability on labelled examples that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.llm.labelled_text import fit_logistic, logistic, sample_texts
from commutelens.llm.slices import in_slices

#: Labelled documents that training reads at most.
SAMPLE_ROWS = 4_000
DICTIONARY_BYTES = 65_536
#: A text is compressed in parts of this size, so that the dictionary counts
#: for all of a long text and not only for its start.
PART_BYTES = 512
#: The fewest parts of each kind that make a dictionary.
LEAST_PARTS = 20
LEVEL = 3


class QualityModel(NamedTuple):
    """The dictionaries of both kinds and the weights of the measurements. With
    too few examples they are empty, and the last weight stands alone."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(examples: bytes) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(examples)
    known.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False)


def measure(text: str | None, good: bytes, bad: bytes) -> tuple[float, float]:
    """The normalised difference of a text's compressed sizes, and the log of
    the smaller one's share of its length."""
    data = (text or "").encode()
    if not data:
        return 0.0, 0.0
    parts = _parts(text)
    sizes = [sum(len(known.compress(part)) for part in parts) for known in (_compressor(good), _compressor(bad))]
    return (sizes[1] - sizes[0]) / max(sizes), float(np.log(min(1.0, min(sizes) / len(data))))


def _features(measured: np.ndarray) -> np.ndarray:
    difference, share = measured.T
    # Below a fifth of its length, a text mostly repeats itself.
    return np.column_stack([10 * np.clip(difference, -0.5, 0.5), np.minimum(share, np.log(0.2)) - np.log(0.2)])


def _parts(text: str) -> list[bytes]:
    data = text.encode()
    return [data[at : at + PART_BYTES] for at in range(0, len(data), PART_BYTES)]


def _dictionaries(good: list[bytes], bad: list[bytes]) -> list[bytes]:
    """A dictionary of each kind, both made in the same way."""
    size = min(DICTIONARY_BYTES, min(sum(map(len, good)), sum(map(len, bad))) // 2)
    try:
        return [zstandard.train_dictionary(size, parts).as_bytes() for parts in (good, bad)]
    except zstandard.ZstdError:
        # Too little text, or too much alike, to be summed up: it serves as it is.
        return [b" ".join(dict.fromkeys(parts))[:DICTIONARY_BYTES] for parts in (good, bad)]


def train_quality(sample: list[tuple[str, int]]) -> QualityModel:
    """A model from texts labelled 1 (good) and 0 (bad)."""
    sample = [(text, int(label)) for text, label in sample]
    known, rest = [row for at, row in enumerate(sample) if at % 5 < 3], [row for at, row in enumerate(sample) if at % 5 >= 3]
    good, bad = ([part for text, label in known if label == kind for part in _parts(text)] for kind in (1, 0))
    labels = np.array([label for _, label in rest])
    if min(len(good), len(bad)) < LEAST_PARTS or len(set(labels.tolist())) < 2:
        ones = sum(label for _, label in sample)
        return QualityModel(b"", b"", (float(np.log((ones + 1) / (len(sample) - ones + 1))),))
    good, bad = _dictionaries(good, bad)
    measured = np.array([measure(text, good, bad) for text, _ in rest])
    return QualityModel(good, bad, tuple(fit_logistic(_features(measured), labels).tolist()))


def score_quality(texts: list[str | None], model: QualityModel) -> np.ndarray:
    """The probability that each whole text is good."""
    if not model.good or not texts:
        return np.full(len(texts), logistic(np.array(model.weights[-1])))
    features = _features(np.array([measure(text, model.good, model.bad) for text in texts]))
    return logistic(features @ np.array(model.weights[:-1]) + model.weights[-1])


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        scores = score_quality(batch.column("text").to_pylist(), model)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])


def _keep(batches: Iterator[pa.RecordBatch], model: QualityModel, least: float) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        yield batch.filter(pa.array(score_quality(batch.column("text").to_pylist(), model) >= least))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on up to :data:`SAMPLE_ROWS` documents of ``labels`` (``doc_id``,
    ``label``: 1 good, 0 bad)."""
    return train_quality(sample_texts(docs, labels, SAMPLE_ROWS))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document; null counts as empty."""
    whole = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return whole.mapInArrow(partial(_score, model=model), "doc_id bigint, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    return docs.mapInArrow(partial(_keep, model=model, least=least), docs.schema)
