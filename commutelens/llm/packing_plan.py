"""Plan how pieces of known lengths fill sequences, from counts by length alone.

The plan's size depends on the number of different lengths, not on the number
of pieces, so it is made on the driver for a corpus of any size.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Patterns of three lengths considered in each round of fitting.
TRIPLES = 6_000
ROUNDS = 12
STEPS = 300


class Run(NamedTuple):
    """Pieces ``first`` to ``last`` of one length go to consecutive sequences
    from ``sequence`` on, each at ``offset``."""

    length: int
    first: int
    last: int
    sequence: int
    offset: int


def full_patterns(left: np.ndarray) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence exactly, from
    lengths that still have pieces; absent places are 0.

    ``left`` has the number of pieces of each length from 0 to the capacity.
    """
    capacity = len(left) - 1
    have = np.flatnonzero(left)
    have = have[have > 0]
    pairs = have[(have <= capacity - have) & (left[capacity - have] > 0)]
    patterns = [np.stack([capacity - pairs, pairs, 0 * pairs], axis=1)]
    a, b = np.meshgrid(have, have, indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (b >= c) & (c > 0)
    triples = np.stack([a[fits], b[fits], c[fits]], axis=1)
    triples = triples[left[triples[:, 2]] > 0]
    common = np.argsort(-left[triples].min(axis=1), kind="stable")[:TRIPLES]
    patterns.append(triples[common])
    if left[capacity]:
        patterns.append(np.array([[capacity, 0, 0]]))
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Repeat counts of the patterns whose pieces come nearest to the counts by
    length: non-negative least squares by accelerated projected gradients."""
    size = len(left)
    places = patterns.ravel()
    used = places > 0
    owners = np.repeat(np.arange(len(patterns)), patterns.shape[1])[used]
    places = places[used]
    uses = np.bincount(places, minlength=size)
    step = 1 / max(1, patterns.shape[1] * uses.max())
    repeats = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(STEPS):
        missing = left - np.bincount(places, ahead[owners], size)
        new = np.maximum(0, ahead + step * np.bincount(owners, missing[places], len(patterns)))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - repeats)
        repeats, pace = new, next_pace
    return repeats


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Runs that place every piece, each in exactly one sequence.

    Full patterns are fitted to the histogram and their repeats rounded down,
    again and again on what is left; the rest is packed best fit first, longest
    pieces first. Sequences are numbered from 0 and have no gaps.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    taken = np.zeros_like(left)
    runs: list[Run] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int) -> None:
        first = int(taken[length])
        runs.append(Run(length, first, first + count - 1, sequence, offset))
        taken[length] += count
        left[length] -= count

    for _ in range(ROUNDS):
        patterns = full_patterns(left)
        if not len(patterns):
            break
        repeats = np.floor(fit_repeats(patterns, left) + 1e-6).astype(np.int64)
        before = sequences
        for at in np.argsort(-repeats, kind="stable"):
            lengths, uses = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            count = int(min(repeats[at], (left[lengths] // uses).min()))
            if count < 1:
                continue
            offset = 0
            for length in patterns[at][patterns[at] > 0].tolist():
                place(length, count, sequences, offset)
                offset += length
            sequences += count
        if sequences == before:
            break

    #: Groups of alike sequences by the room left in them.
    room: dict[int, list[tuple[int, int]]] = {}
    for length in np.flatnonzero(left)[::-1].tolist():
        while count := int(left[length]):
            free = min((space for space in room if space >= length), default=None)
            if free is None:
                free, group = capacity, (sequences, count // (capacity // length) or 1)
                sequences += group[1]
            else:
                group = room[free].pop()
                if not room[free]:
                    del room[free]
            start, size = group
            now = min(count, size)
            place(length, now, start, capacity - free)
            if free > length:
                room.setdefault(free - length, []).append((start, now))
            if now < size:
                room.setdefault(free, []).append((start + now, size - now))
    return runs
