"""Arrow batches cut to a size that Python work can hold.

Spark fills a batch with up to thousands of rows.  As Python objects, the pages of
a batch and all that is read from them take many times its bytes, so steps that turn
rows into objects go through a batch in small slices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Page bytes that are held as Python objects at a time.
SLICE_BYTES = 1 << 20


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, in slices whose string or binary ``column``
    holds at most ``max_bytes``; a longer row stands alone.  An empty batch stays."""
    for batch in batches:
        start = held = 0
        for i, size in enumerate(pc.binary_length(batch.column(column)).fill_null(0).to_pylist()):
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        yield batch.slice(start)
