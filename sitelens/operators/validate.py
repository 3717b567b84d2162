"""Ingest validation: split raw captures into clean rows and a quarantine.

Every row is kept with the first failed check as its reason, so quarantined
rows can be inspected and replayed; nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.urls import authority, has_http_scheme


def validate_captures(captures: DataFrame, crawl_hosts: DataFrame) -> DataFrame:
    """Captures with ``valid`` and ``reason``: 'no_html', 'bad_scheme',
    'host_mismatch' or 'repeat' (a capture with HTML of the same (site, url)
    came earlier), checked in that order."""
    hosts = crawl_hosts.select("site", F.col("netloc").alias("_auth")).distinct().withColumn("_host_ok", F.lit(True))
    first_html = (
        captures.filter(F.col("html").isNotNull())
        .groupBy("site", "url")
        .agg(F.min(F.struct("fetched_at", "capture_id")).alias("_first"))
    )
    rows = (
        captures.select("capture_id", "site", "url", "fetched_at", F.col("html").isNull().alias("_no_html"))
        .withColumn("_auth", authority("url"))
        .join(hosts, ["site", "_auth"], "left")
        .join(first_html, ["site", "url"], "left")
    )
    later = F.struct("fetched_at", "capture_id") > F.col("_first")
    reason = (
        F.when(F.col("_no_html"), "no_html")
        .when(~has_http_scheme("url"), "bad_scheme")
        .when(F.col("_host_ok").isNull(), "host_mismatch")
        .when(F.coalesce(later, F.lit(False)), "repeat")
    )
    return rows.select("capture_id", "site", "url", reason.alias("reason")).withColumn(
        "valid", F.col("reason").isNull()
    ).select("capture_id", "site", "url", "valid", "reason")
