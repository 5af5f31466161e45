"""Work on a few rows of a batch at a time.

Spark hands whole batches of up to ten thousand texts to a Python worker. What is
made of them on the way takes many times their size, and a worker keeps the memory
that it once had."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows that are worked on together.
ROWS = 1_000


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """All rows of the batches in order, at most ``rows`` at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
