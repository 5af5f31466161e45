"""Bounded samples of labelled documents for training, and a small logistic
regression to turn measurements into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: the crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("bigint").cast("string").cast("binary")) % folds


def sample_texts(docs: DataFrame, labels: DataFrame, rows: int) -> list[tuple[str, object]]:
    """Whole texts and labels of at most ``rows`` documents.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are left
    out. Documents are chosen by a hash of their id, so the choice is the same
    in every run and doesn't depend on the order of the rows.
    """
    chosen = labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen.select("doc_id", "label")), "doc_id")
    found = found.select("doc_id", "text", "label").limit(rows).collect()
    return [(row.text, row.label) for row in sorted(found, key=lambda row: (row.doc_id, row.text, row.label))]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method.

    ``ridge`` is the penalty on the weights for each row."""
    features = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(features.shape[1])
    penalty = ridge * len(features) * np.diag([1.0] * (len(weights) - 1) + [1e-3])
    for _ in range(steps):
        chance = logistic(features @ weights)
        slope = features.T @ (chance - labels) + penalty @ weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + penalty
        change = np.linalg.solve(curve + 1e-9 * np.eye(len(weights)), slope)
        weights = weights - np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-8:
            break
    return weights


def logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -40, 40)))
