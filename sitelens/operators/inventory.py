"""URL inventory, page adjacency and broken links of each site.

All three aggregate the in-scope edges.  Edges are summed per (site, url)
before any metadata is joined, so a navigation link present on every page is
one row by the time it meets the classification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.links import last_referrer


def url_inventory(scoped: DataFrame, classified: DataFrame) -> DataFrame:
    """One row per in-scope (site, url) with type, size, final URL and the
    number of link occurrences (distinct raw targets per page)."""
    counts = scoped.groupBy("site", "url").agg(F.sum("variants").alias("count"))
    return counts.join(classified, ["site", "url"], "inner").select(
        "site", "url", "content_type", "content_length", "real_url", "count"
    )


def page_children(scoped: DataFrame) -> DataFrame:
    """Distinct in-scope children per page, ordered by first position."""
    return scoped.groupBy("site", "page_url").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "url"))), lambda s: s["url"]).alias("children")
    )


def page_adjacency(pages: DataFrame, scoped: DataFrame) -> DataFrame:
    """Per parsed page: its number of captures with HTML and its ordered
    distinct in-scope children (empty when it has none)."""
    children = page_children(scoped).withColumnRenamed("page_url", "url")
    return pages.select("site", "url", F.col("n_captures").alias("count")).join(
        children, ["site", "url"], "left"
    ).select("site", "url", "count", F.coalesce("children", F.array().cast("array<string>")).alias("children"))


def failed_captures(captures: DataFrame) -> DataFrame:
    """(site, url) of captures whose rows all lack HTML."""
    return (
        captures.groupBy("site", "url")
        .agg(F.count("html").alias("_with_html"))
        .filter(F.col("_with_html") == 0)
        .select("site", "url")
    )


def broken_links(inventory: DataFrame, scoped: DataFrame, captures: DataFrame) -> DataFrame:
    """Broken targets with their last referrer, plus URLs whose every capture
    failed (referrer NULL).  A URL of both kinds is reported as failed.

    Referrers are looked up for the broken URLs, so a report that only counts
    these reads no edges.
    """
    broken = inventory.filter(F.col("content_type") == "broken-link").select("site", "url")
    referrers = last_referrer(scoped.join(broken, ["site", "url"], "left_semi"))
    failed = failed_captures(captures).withColumn("_failed", F.lit(True))
    return (
        broken.join(referrers, ["site", "url"], "left")
        .join(failed, ["site", "url"], "full")
        .select("site", "url", F.when(F.col("_failed").isNull(), F.col("referrer")).alias("referrer"))
    )


def known_urls(adjacency: DataFrame) -> DataFrame:
    """Parsed pages together with all their children, per site."""
    pages = adjacency.select("site", "url")
    children = adjacency.select("site", F.explode("children").alias("url"))
    return pages.unionByName(children).distinct()
