"""Arrow batches of bounded size for operators that return whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 256


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that results are built and sent piece by piece.

    Python workers live on after a task; the memory of each batch goes back before the next one is read.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()
