"""HTTP answers: current response per URL, redirect chains and URL types.

The response log holds repeats, re-fetches and rows recorded late.  The
current answer of a (url, method) is its latest fetch; recording time plays no
part.  Redirect chains are followed with five unrolled equi-joins against the
current HEAD answers, one per allowed request, so each step is a partitioned
join instead of a per-URL loop.  Rows whose chain already ended carry a
per-row key that matches nothing, so they spread over all partitions instead
of piling into the partition of the NULL key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.urls import resolve_url

RESPONSE_COLUMNS = [
    "url",
    "method",
    "site",
    "status",
    "content_type",
    "content_length",
    "location",
    "etag",
    "last_modified",
    "final_url",
    "error",
    "fetched_at",
]

MAX_REQUESTS = 5

# Order of the answers to one (url, method): the latest fetch wins; rows
# fetched at the same instant are ranked by recording time and then by their
# other fields (NULL lowest), so the choice never depends on how the log is
# split into files or batches.
ANSWER_ORDER = [
    "fetched_at",
    "recorded_at",
    "status",
    "error",
    "location",
    "final_url",
    "content_type",
    "content_length",
    "etag",
    "last_modified",
    "site",
]


def answer_order(prefix: str = "") -> Column:
    """Sort key of an answer; ``prefix`` selects fields inside a struct."""
    return F.struct(*[F.col(prefix + c).alias(c) for c in ANSWER_ORDER])


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per (url, method): the latest fetch (ties broken by
    ``ANSWER_ORDER``), and how many distinct rows the log holds for it
    (exact repeats count once)."""
    payload = F.struct(*[c for c in RESPONSE_COLUMNS if c not in ("url", "method")])
    whole_row = F.struct(*responses.columns)
    return (
        responses.groupBy("url", "method")
        .agg(
            F.max_by(payload, answer_order()).alias("_r"),
            F.count_distinct(whole_row).alias("attempts"),
        )
        .select("url", "method", "_r.*", "attempts")
        .select(*RESPONSE_COLUMNS, "attempts")
    )


def is_redirect(status: Column, location: Column) -> Column:
    return status.between(300, 399) & location.isNotNull()


def head_answers(current: DataFrame) -> DataFrame:
    """Current HEAD answers keyed by URL, with redirect targets resolved."""
    heads = current.filter(F.col("method") == "HEAD")
    return heads.select(
        "url",
        "status",
        "location",
        "content_type",
        "content_length",
        "etag",
        "last_modified",
        F.when(is_redirect(F.col("status"), F.col("location")), resolve_url(F.col("url"), F.col("location"))).alias(
            "next_url"
        ),
    )


def follow_redirects(targets: DataFrame, heads: DataFrame) -> DataFrame:
    """Follow each (site, url) through at most five requests.

    Adds ``_req1`` .. ``_req5`` (URL of each request made, NULL once the
    chain has ended) and ``_r1`` .. ``_r5`` (its current HEAD answer).
    """
    answer = F.struct("status", "location", "next_url", "content_type", "content_length").alias("_ans")
    h = heads.select(F.col("url").alias("_hurl"), answer)
    cur = targets.select("site", "url", F.col("url").alias("_req1"))
    for i in range(1, MAX_REQUESTS + 1):
        req = F.col(f"_req{i}")
        key = F.coalesce(req, F.concat(F.lit("\u0000"), F.col("url")))
        cur = cur.withColumn("_key", key).join(h, F.col("_key") == F.col("_hurl"), "left").drop("_key", "_hurl")
        cur = cur.withColumn(f"_r{i}", F.when(req.isNotNull(), F.col("_ans"))).drop("_ans")
        if i < MAX_REQUESTS:
            r = F.col(f"_r{i}")
            cur = cur.withColumn(
                f"_req{i + 1}", F.when(is_redirect(r.status, r.location), r.next_url)
            )
    return cur


def _redirected(i: int) -> Column:
    r = F.col(f"_r{i}")
    return F.col(f"_req{i}").isNotNull() & F.coalesce(is_redirect(r.status, r.location), F.lit(False))


def _summarise(chains: DataFrame) -> DataFrame:
    hops = reduce(lambda a, b: a + b, [F.when(_redirected(i), 1).otherwise(0) for i in range(1, MAX_REQUESTS + 1)])
    last_req = F.coalesce(*[F.col(f"_req{i}") for i in range(MAX_REQUESTS, 0, -1)])
    final = None
    for i in range(MAX_REQUESTS, 0, -1):
        cond = F.col(f"_req{i}").isNotNull()
        final = F.when(cond, F.col(f"_r{i}")) if final is None else final.when(cond, F.col(f"_r{i}"))
    target = None
    for i in range(MAX_REQUESTS, 0, -1):
        cond = _redirected(i)
        val = F.col(f"_r{i}.next_url")
        target = F.when(cond, val) if target is None else target.when(cond, val)
    return chains.select(
        "*",
        hops.cast("int").alias("hops"),
        F.coalesce(target, F.col("url")).alias("target"),
        _redirected(MAX_REQUESTS).alias("exhausted"),
        last_req.alias("last_url"),
        final.alias("_final"),
    )


def resolve_redirects(targets: DataFrame, current: DataFrame | None = None, heads: DataFrame | None = None) -> DataFrame:
    """Redirect resolution of distinct (site, url) targets with internals.

    Takes the current answers, or ``heads`` already built by ``head_answers``
    (the five joins read them five times, so a caller that stores them once
    avoids resolving every Location header five times).  Keeps ``_req*``,
    ``_r*`` and ``_final`` (the answer to the last request) for the
    classification and chain reports.
    """
    if heads is None:
        heads = head_answers(current)
    return _summarise(follow_redirects(targets.select("site", "url").distinct(), heads))


def redirect_resolution(resolved: DataFrame) -> DataFrame:
    return resolved.select(
        "site",
        "url",
        "target",
        "hops",
        "exhausted",
        "last_url",
        F.col("_final.status").alias("final_status"),
    )


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def url_classification(resolved: DataFrame) -> DataFrame:
    """MIME type without parameters and size after redirects, or 'broken-link'."""
    r = F.col("_final")
    mime = _trim(F.substring_index(r.content_type, ";", 1))
    broken = (
        F.col("exhausted")
        | r.isNull()
        | r.status.isNull()
        | r.status.between(300, 399)
        | (r.status >= 400)
        | r.content_type.isNull()
        | (_trim(r.content_type) == "")
    )
    return resolved.select(
        "site",
        "url",
        F.when(broken, F.lit("broken-link")).otherwise(mime).alias("content_type"),
        F.when(broken, F.lit(0).cast("bigint")).otherwise(F.coalesce(r.content_length, F.lit(0).cast("bigint"))).alias(
            "content_length"
        ),
        F.col("last_url").alias("real_url"),
    )


def redirect_chains(resolved: DataFrame) -> DataFrame:
    """Every hop of every redirect chain, with whether it revisits a URL."""
    hops = []
    for i in range(1, MAX_REQUESTS + 1):
        r = F.col(f"_r{i}")
        revisit = reduce(lambda a, b: a | b, [r.next_url == F.col(f"_req{j}") for j in range(1, i + 1)])
        hops.append(
            F.when(
                _redirected(i),
                F.struct(
                    F.lit(i).alias("hop"),
                    F.col(f"_req{i}").alias("from_url"),
                    r.location.alias("location"),
                    r.next_url.alias("to_url"),
                    r.status.alias("status"),
                    F.coalesce(revisit, F.lit(False)).alias("revisit"),
                ),
            )
        )
    return (
        resolved.filter(F.col("hops") > 0)
        .select("site", "url", F.explode(F.filter(F.array(*hops), lambda x: x.isNotNull())).alias("h"))
        .select("site", "url", "h.*")
    )
