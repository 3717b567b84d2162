"""Bulk HTTP fetching of a URL table into response rows.

URLs are deduplicated and anti-joined with a cache of earlier answers, then
spread over tasks by host and a small per-host salt, so one large host is
fetched by several tasks while no host sees more than ``per_host`` concurrent
requesters.  The transport is injected: a callable taking
``(method, url, context)`` and returning an answer dict, or raising on a
transport failure.  ``context`` is an optional column of the work table passed
through, which lets a test transport answer from recorded data.

Each request is attempted up to ``attempts`` times with linear back-off.  GET
follows redirects within a budget and needs status 200; HEAD does not follow
redirects.  Results should be written once (fetching is a side effect), so
callers materialise the returned frame instead of re-reading it lazily.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.urls import authority
from sitelens.sources.tables import RESPONSES

Transport = Callable[[str, str, object], dict]

ANSWER_FIELDS = ["status", "content_type", "content_length", "location", "etag", "last_modified", "final_url"]


def _attempt(transport: Transport, method: str, url: str, context, attempts: int, backoff: float):
    error = None
    for i in range(1, attempts + 1):
        try:
            return transport(method, url, context), None
        except Exception as exc:  # transport failures are data, kept as rows
            error = str(exc) or type(exc).__name__
            if i < attempts and backoff > 0:
                time.sleep(backoff * i)
    return None, error


def fetch_one(transport: Transport, method: str, url: str, context=None, attempts: int = 10, backoff: float = 1.0) -> dict:
    """One response row for ``url``."""
    current = url
    answer, error = _attempt(transport, method, current, context, attempts, backoff)
    seen = {url}
    while method == "GET" and answer is not None and 300 <= (answer.get("status") or 0) < 400 and answer.get("location"):
        following = urljoin(current, answer["location"])
        if following in seen:  # a loop never ends in an answer
            break
        seen.add(following)
        current = following
        answer, error = _attempt(transport, method, current, None, attempts, backoff)
    row = {"url": url, "method": method, "error": error, "fetched_at": datetime.now(timezone.utc)}
    for f in ANSWER_FIELDS:
        row[f] = None if answer is None else answer.get(f)
    if answer is not None and row["final_url"] is None:
        row["final_url"] = current
    if method == "GET" and answer is not None and row["status"] != 200 and error is None:
        row["error"] = f"status {row['status']}"
    row["recorded_at"] = datetime.now(timezone.utc)
    return row


def fetch_urls(
    work: DataFrame,
    method: str,
    transport: Transport,
    cache: DataFrame | None = None,
    per_host: int = 4,
    attempts: int = 10,
    backoff: float = 1.0,
) -> DataFrame:
    """Response rows for the distinct URLs of ``work`` (columns ``url``, and
    optionally ``site`` and ``context``) not already answered in ``cache``."""
    cols = ["url"] + [c for c in ("site", "context") if c in work.columns]
    todo = work.select(*cols).dropDuplicates(["url"])
    if cache is not None:
        done = cache.filter(F.col("method") == method).select("url").distinct()
        todo = todo.join(done, "url", "left_anti")
    if "site" not in todo.columns:
        todo = todo.withColumn("site", authority("url"))
    if "context" not in todo.columns:
        todo = todo.withColumn("context", F.lit(None).cast("string"))
    salt = F.abs(F.xxhash64("url")) % per_host
    spread = todo.repartition(F.lower(authority("url")), salt)
    arrow_schema = pa.schema(
        [
            ("url", pa.string()),
            ("site", pa.string()),
            ("method", pa.string()),
            ("status", pa.int32()),
            ("content_type", pa.string()),
            ("content_length", pa.int64()),
            ("location", pa.string()),
            ("etag", pa.string()),
            ("last_modified", pa.string()),
            ("final_url", pa.string()),
            ("error", pa.string()),
            ("fetched_at", pa.timestamp("us", tz="UTC")),
            ("recorded_at", pa.timestamp("us", tz="UTC")),
        ]
    )

    def run(batches):
        for batch in batches:
            rows = []
            for url, site, ctx in zip(
                batch.column("url").to_pylist(), batch.column("site").to_pylist(), batch.column("context").to_pylist()
            ):
                row = fetch_one(transport, method, url, ctx, attempts, backoff)
                row["site"] = site
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    return spread.select("url", "site", "context").mapInArrow(run, RESPONSES)
