"""Small helpers for functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute  # registers pa.compute


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000,
           max_rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose ``column`` holds about ``max_bytes`` at most.

    Texts vary from a few bytes to megabytes, so rows alone do not bound the
    memory of a step that expands each text.  A longer single text is a run of its own.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and (held + size > max_bytes or i - start >= max_rows):
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)
