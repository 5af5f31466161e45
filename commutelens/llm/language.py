"""Tell the language of texts by the order of their most frequent letter groups.

A language's profile lists the groups of one to three letters that its texts
use most, in order. A text gets the language whose order is nearest: the sum of
how far each of the text's own top groups is out of place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Length of a profile, and of a text's own list.
PROFILE = 400
#: Documents of each language that its profile is made from.
SAMPLE_ROWS = 600

UNKNOWN = "und"
#: Stands for everything but letters; not 0, or " a" would be the same number as "a".
BLANK = 1
COUNTS = "lang string, gram bigint, count bigint"


class Profiles(NamedTuple):
    """Languages in order, all their groups sorted, and each group's rank in
    each language (:data:`PROFILE` if it is not in the profile)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Groups of one to three characters of a whole text, as numbers in
    ascending order, with their counts. Everything but letters is a blank; a
    group has no blank in the middle and isn't blank alone."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    points = np.where(_letters()[points], points, BLANK)
    points = points[(points > BLANK) | np.append(True, points[:-1] > BLANK)]
    pairs = (points[:-1] << 21) | points[1:]
    threes = (pairs[:-1] << 21) | points[2:]
    return np.unique(np.concatenate([points[points > BLANK], pairs, threes[points[1:-1] > BLANK]]), return_counts=True)


def top_grams(text: str | None) -> np.ndarray:
    """The most frequent groups of a text, first the most frequent; of equally
    frequent ones the smaller number first. Empty if it has no letter."""
    grams, counts = count_grams(text)
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def identify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and how clear the choice is: the runner-up's share
    of both distances, from 0.5 (a tie) to 1. Ties go to the first language in
    alphabetical order. A text without a letter is ``und`` with 0."""
    grams = top_grams(text)
    if not len(grams) or not profiles.languages:
        return UNKNOWN, 0.0
    at = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
    ranks = np.where((profiles.grams[at] == grams)[:, None], profiles.ranks[at], PROFILE)
    distances = np.abs(ranks - np.arange(len(grams))[:, None]).sum(axis=0)
    best = int(distances.argmin())
    others = np.delete(distances, best)
    second = others.min() if len(others) else PROFILE * len(grams)
    return profiles.languages[best], float(second / max(1, second + distances[best]))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            grams, counts = count_grams(text.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts.astype(np.int64))], ["lang", "gram", "count"])


def language_profiles(docs: DataFrame) -> Profiles:
    """Profiles of all values of ``lang``, each from up to :data:`SAMPLE_ROWS`
    whole documents, chosen by a hash of their id."""
    known = docs.where("lang is not null and text is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("at", F.row_number().over(order)).where(F.col("at") <= SAMPLE_ROWS)
    texts = known.select("doc_id", "lang", F.col("text").cast("string")).join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
    counts = texts.select("text", F.col("lang").cast("string")).mapInArrow(_count, COUNTS).groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= PROFILE).select("lang", "gram", "rank").collect()
    languages = sorted({row.lang for row in top})
    grams = np.array(sorted({row.gram for row in top}), np.int64)
    ranks = np.full((len(grams), len(languages)), PROFILE, np.int64)
    for row in top:
        ranks[np.searchsorted(grams, row.gram), languages.index(row.lang)] = row.rank - 1
    return Profiles(languages, grams, ranks)


def _identify(batches: Iterator[pa.RecordBatch], profiles: Profiles) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [identify(text.as_py(), profiles) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, by its whole
    text (see :func:`identify`)."""
    whole = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return whole.mapInArrow(partial(_identify, profiles=profiles), "doc_id bigint, lang_pred string, score double")
