"""Filters of fixed size that know which hashes occur.

They let every known hash pass, and few others, so that only rows that may have a
partner are sent to a join or a count."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit word and the bit that each hash has in a filter of ``bits`` bits."""
    places = hashes & np.uint64(bits - 1)
    return (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63))


def passes(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those that made the filter ``known``."""
    at, bit = filter_places(hashes, 64 * len(known))
    return (known[at] & bit) != 0


def filter_of(marks: DataFrame, bits: int) -> np.ndarray:
    """A filter of ``bits`` bits from the places that are set."""
    marks = marks.groupBy("at").agg(F.bit_or("bit").alias("bit")).toArrow()
    found = np.zeros(max(bits // 64, 1), np.uint64)
    found[marks.column("at").to_numpy()] = marks.column("bit").to_numpy().view(np.uint64)
    return found
