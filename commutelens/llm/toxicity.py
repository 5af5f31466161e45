"""Score texts for toxicity from confirmed toxic examples and unlabelled text.

No example has to be marked harmless. Unlabelled text holds toxic documents too,
in a known proportion (the class prior), so its share of the risk is corrected
for them; where the correction would turn that share negative, which is a sign
of overfitting, it is held at zero (non-negative positive-unlabelled learning).
The classifier is linear in which words a text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commutelens.llm.labelled_text import logistic, sample_texts
from commutelens.llm.word_hashes import byte_table, hash_words

#: Letters, digits and characters outside ASCII make up words.
TABLE = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

#: Confirmed toxic and unlabelled documents that training reads at most.
TOXIC_ROWS = 3_000
UNLABELLED_ROWS = 6_000

#: Toxic examples that hold a word before it can speak for toxicity.
LEAST_EXAMPLES = 3

STEPS = 600
RATE = 0.05
PENALTY = 3e-5


class ToxicityModel(NamedTuple):
    """Sorted word hashes with their weights, and the constant."""

    words: np.ndarray
    weights: np.ndarray
    constant: float


def _word_sets(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places in ``known`` of the known words that each text holds."""
    rows, places = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for words in hash_words(texts, TABLE) if len(known) else ():
        at = np.searchsorted(known, words.hashes)
        at[at == len(known)] = 0
        found = np.flatnonzero(known[at] == words.hashes)
        owners = words.first_row + np.searchsorted(words.bounds, found, "right") - 1
        pairs = np.unique(owners * len(known) + at[found])
        rows.append(pairs // len(known))
        places.append(pairs % len(known))
    return np.concatenate(rows), np.concatenate(places)


def _document_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words and the number of texts that hold each."""
    held = [np.empty(0, np.uint64)]
    for words in hash_words(texts, TABLE):
        held += [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
    return np.unique(np.concatenate(held), return_counts=True)


def _telling_words(toxic: list[str], unlabelled: list[str]) -> np.ndarray:
    """Words that toxic examples hold far more often than unlabelled text: at
    least three times as often, by four standard errors, and in
    :data:`LEAST_EXAMPLES` different examples."""
    found, counts = _document_counts(pa.array(sorted(set(toxic)), pa.string()))
    common = counts >= LEAST_EXAMPLES
    found, often = found[common], counts[common] / len(set(toxic))
    others, counts = _document_counts(pa.array(unlabelled, pa.string()))
    at = np.minimum(np.searchsorted(others, found), len(others) - 1)
    usual = (np.where(others[at] == found, counts[at], 0) + 1) / (len(unlabelled) + 2) if len(others) else np.ones(len(found))
    error = np.sqrt(usual * (1 - usual) * (1 / len(set(toxic)) + 1 / len(unlabelled)))
    return found[(often >= 3 * usual) & (often - usual >= 4 * error)]


def estimate_prior(toxic: list[str], unlabelled: list[str]) -> float:
    """The share of toxic documents in unlabelled text.

    Unlabelled text holds telling words as often as toxic examples do, times this
    share, and more often if harmless text has them too. Words are taken together
    from the most telling on; the least share that any number of them gives counts,
    once a fifth of the examples hold one."""
    toxic = sorted(set(toxic))
    words = _telling_words(toxic, unlabelled) if toxic and unlabelled else np.empty(0, np.uint64)
    if not len(words):
        return 1 / (len(unlabelled) + 2)
    held = [_word_sets(pa.array(texts, pa.string()), words) for texts in (toxic, unlabelled)]
    often, usual = (np.bincount(places, minlength=len(words)) for _, places in held)
    rank = np.argsort(np.argsort(-(often / (usual + 1)), kind="stable"))
    shares = []
    for texts, (rows, places) in zip((toxic, unlabelled), held):
        first = np.full(len(texts), len(words))
        np.minimum.at(first, rows, rank[places])
        shares.append(np.cumsum(np.bincount(first, minlength=len(words) + 1)[:-1]) / len(texts))
    enough = shares[0] >= min(0.2, shares[0][-1])
    return float(((shares[1] + 1 / len(unlabelled)) / np.maximum(shares[0], 1e-9))[enough].min())


def train_toxicity(toxic: list[str], unlabelled: list[str], prior: float | None = None) -> ToxicityModel:
    """Minimise the non-negative estimate of the risk with logistic loss.

    ``prior`` is the share of toxic documents in unlabelled text, estimated if it
    is not known. Without examples of both kinds, every text scores ``prior``.
    """
    if prior is None:
        prior = estimate_prior(toxic, unlabelled)
    prior = float(np.clip(prior, 1e-3, 0.999))
    flat = ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log(prior / (1 - prior))))
    if not toxic or not unlabelled:
        return flat
    words = _telling_words(toxic, unlabelled)
    texts = pa.array([*toxic, *unlabelled], pa.string())
    rows, places = _word_sets(texts, words)
    positive = np.arange(len(texts)) < len(toxic)
    share = np.where(positive, prior / len(toxic), 0.0)
    other = np.where(positive, -prior / len(toxic), 1 / len(unlabelled))

    weights, constant = np.zeros(len(words)), flat.constant
    means, squares = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, STEPS + 1):
        values = constant + np.bincount(rows, weights[places], len(texts))
        chance = logistic(values)
        harmless_risk = other @ np.logaddexp(0, values)
        slope = share * (chance - 1)
        if harmless_risk >= 0:
            slope = slope + other * chance
        slope = np.append(np.bincount(places, slope[rows], len(words)) + PENALTY * weights, slope.sum())
        means = 0.9 * means + 0.1 * slope
        squares = 0.999 * squares + 0.001 * slope**2
        change = RATE * (means / (1 - 0.9**step)) / (np.sqrt(squares / (1 - 0.999**step)) + 1e-8)
        # Every word here speaks for toxicity; none may excuse another.
        weights, constant = np.maximum(0, weights - change[:-1]), constant - change[-1]
    return ToxicityModel(words, weights, float(constant))


def score_toxicity(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability that each whole text is toxic; null counts as empty."""
    rows, places = _word_sets(texts, model.words)
    return logistic(model.constant + np.bincount(rows, model.weights[places], len(texts)))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = pa.array(score_toxicity(batch.column("text"), model), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])


def toxicity_model(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel:
    """Train on documents of ``docs``.

    ``labels`` has ``doc_id`` and ``label``: up to :data:`TOXIC_ROWS` documents
    with 1 are the toxic examples. Up to :data:`UNLABELLED_ROWS` of all ``docs``
    are the unlabelled text. ``prior`` is the share of toxic documents. If it is not
    given, it is the share of 1 among the labels where some are 0, and else estimated
    (see :func:`estimate_prior`).
    """
    if prior is None:
        share, least = labels.agg(F.avg("label"), F.min("label")).first()
        prior = share if least == 0 else None if least == 1 else 0.0
    toxic = sample_texts(docs, labels.where("label = 1"), TOXIC_ROWS)
    unlabelled = sample_texts(docs, docs.select("doc_id", F.lit(0).alias("label")), UNLABELLED_ROWS)
    return train_toxicity([text for text, _ in toxic], [text for text, _ in unlabelled], prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document; null counts as empty."""
    whole = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return whole.mapInArrow(partial(_score, model=model), "doc_id bigint, score double")
