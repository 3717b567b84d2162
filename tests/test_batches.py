"""Work on large batches of pages goes in small slices."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import types as T

from sitelens.functions.batches import SLICE_BYTES, small_batches
from sitelens.operators.pages import _arrow_extractor


def test_slices_keep_all_rows_and_stay_small():
    texts = ["a" * 30, None, "b" * 80, "c" * 500, "", "d" * 60, "e" * 60]
    batch = pa.record_batch({"n": range(7), "html": texts})
    out = [*small_batches([batch, batch.slice(0, 0)], "html", 120)]
    assert [b.column("n").to_pylist() for b in out] == [[0, 1, 2], [3], [4, 5, 6], []]
    assert [t for b in out for t in b.column("html").to_pylist()] == texts


def test_pages_are_extracted_slice_by_slice():
    pages = pa.record_batch({"url": [f"u{i}" for i in range(64)], "html": ["x" * (SLICE_BYTES // 8)] * 64})
    out = [*_arrow_extractor(lambda url, html: url + html[:1], T.StringType(), ["url"])([pages])]
    assert [b.num_rows for b in out] == [8] * 8
    assert [x for b in out for x in b.column("payload").to_pylist()] == [f"u{i}x" for i in range(64)]
