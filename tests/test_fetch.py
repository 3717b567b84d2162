"""Bulk fetching through an in-memory transport (no network)."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

from conftest import at, rows_of
from sitelens.sources.fetch import fetch_one, fetch_urls

# Made-up answers of an invented host.
ANSWERS = {
    "http://f.test/ok": {"status": 200, "content_type": "text/html", "content_length": 5},
    "http://f.test/moved": {"status": 301, "location": "/ok"},
    "http://f.test/gone": {"status": 404, "content_type": "text/html"},
}


# Python workers cannot import this test module; ship its functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def transport(method, url, context):
    if url == "http://f.test/flaky" and context != "warm":
        raise TimeoutError("timeout")
    if url not in ANSWERS:
        raise ConnectionError("refused")
    return dict(ANSWERS[url])


def test_get_follows_redirects_head_does_not():
    got = fetch_one(transport, "GET", "http://f.test/moved", attempts=1, backoff=0)
    assert (got["status"], got["final_url"], got["error"]) == (200, "http://f.test/ok", None)
    head = fetch_one(transport, "HEAD", "http://f.test/moved", attempts=1, backoff=0)
    assert (head["status"], head["location"]) == (301, "/ok")


def test_failures_become_rows_after_all_attempts():
    calls = []

    def counting(method, url, context):
        calls.append(url)
        return transport(method, url, context)

    row = fetch_one(counting, "HEAD", "http://f.test/flaky", attempts=3, backoff=0)
    assert row["status"] is None and row["error"] == "timeout" and len(calls) == 3
    assert fetch_one(transport, "GET", "http://f.test/gone", attempts=1, backoff=0)["error"] == "status 404"


def test_fetch_urls_skips_cached_and_duplicate_urls(spark, table):
    work = spark.createDataFrame(
        [("http://f.test/ok", None), ("http://f.test/ok", None), ("http://f.test/gone", None), ("http://f.test/new", None)],
        "url string, context string",
    )
    cache = table("responses", [{"url": "http://f.test/gone", "site": "f.test", "method": "HEAD", "status": 404,
                                 "fetched_at": at(0), "recorded_at": at(0)}])
    got = rows_of(fetch_urls(work, "HEAD", transport, cache=cache, attempts=1, backoff=0), "url", "site", "status", "error")
    assert got == {("http://f.test/ok", "f.test", 200, None), ("http://f.test/new", "f.test", None, "refused")}
