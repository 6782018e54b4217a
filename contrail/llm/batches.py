"""Working through Arrow batches in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def parts_of(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in parts whose texts in ``column`` hold at most
    ``most_bytes`` together; a longer text stands alone."""
    for batch in batches:
        first, held = 0, 0
        for i, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if held and held + (size or 0) > most_bytes:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size or 0
        if len(batch) > first:
            yield batch.slice(first)
