"""Words of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text worked on together; a longer text is hashed in pieces.
SLICE_BYTES = 250_000

#: An odd multiplier for hashes of bytes and words in order.
MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)


class Words(NamedTuple):
    """Hashes of all words in order; text ``i`` has those from ``bounds[i]`` to
    ``bounds[i + 1]``. ``first_row`` is the first text's row in its batch."""

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2 ** 64."""
    return _powers(base, max(1 << max(count, 1).bit_length(), 2 * SLICE_BYTES))[:count]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def byte_table(separators: bytes) -> np.ndarray:
    """A random 64-bit value for each byte that words may hold, 0 for
    separators; capital letters A-Z have the values of small ones."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


def hash_words(texts: pa.Array, table: np.ndarray) -> Iterator[Words]:
    """Words of a string array, slice by slice; null texts have none.

    Words are runs of bytes to which ``table`` (see :func:`byte_table`) gives a
    value. Equal words have equal hashes everywhere.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        held = data[offsets[row] : offsets[end]]
        if len(held) > SLICE_BYTES:
            yield _hash_long_text(held, table, row)
        else:
            yield _hash_slice(held, offsets[row : end + 1] - offsets[row], table, row)
        row = end


def _word_sums(data: np.ndarray, edges: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte of every word, and the hash it has before mixing: byte
    ``i`` of a word counts ``MULTIPLIER ** i`` times. A text starts at each edge."""
    values = table[data]
    inside = values != 0
    # A word starts after a separator and at the start of a text.
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[edges] = inside[edges]
    ends = np.zeros_like(inside)
    ends[:-1] = inside[:-1] & (~inside[1:] | starts[1:])
    if len(data):
        ends[-1] = inside[-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.cumsum(values * powers(MULTIPLIER, len(data)), dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0)) if len(starts) else sums[:0]
    return starts, ends, (sums[ends] - before) * powers(_INVERSE, len(data))[starts]


def _hash_slice(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, row: int) -> Words:
    starts, _, sums = _word_sums(data, offsets[:-1][np.diff(offsets) > 0], table)
    return Words(row, mix(sums), np.searchsorted(starts, offsets))


def _hash_long_text(data: np.ndarray, table: np.ndarray, row: int) -> Words:
    """The words of one text, piece by piece; a word that reaches the end of a
    piece is carried into the next one."""
    hashes, carried, length = [], np.zeros(1, np.uint64), 0
    for at in range(0, len(data), SLICE_BYTES):
        piece = data[at : at + SLICE_BYTES]
        starts, ends, sums = _word_sums(piece, np.zeros(1, np.int64), table)
        if length and len(starts) and starts[0] == 0:
            sums[:1] = carried + sums[:1] * np.uint64(pow(MULTIPLIER, length, 1 << 64))
            starts[0] = -length
        elif length:
            hashes.append(mix(carried))
        length = 0
        if len(ends) and ends[-1] == len(piece) - 1:
            carried, length = sums[-1:], int(len(piece) - starts[-1])
            sums = sums[:-1]
        hashes.append(mix(sums))
    if length:
        hashes.append(mix(carried))
    hashes = np.concatenate(hashes)
    return Words(row, hashes, np.array([0, len(hashes)]))
