"""Site analytics over the inventory, the adjacency and the edges.

All of these are plain aggregations and joins: no Python runs in them.
Per-site rankings use ``row_number`` with a rank filter, which Spark plans as a
group limit before the shuffle, so a large site never sorts whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.urls import authority, canonical_url, directory_of, first_section, path_segments, size_label

BROKEN = "broken-link"


def content_type_rollup(inventory: DataFrame) -> DataFrame:
    """URL count and bytes per (site, content type), plus a total row per site,
    with a readable size."""
    agg = inventory.groupBy("site", "content_type").agg(
        F.count(F.lit(1)).alias("count"), F.sum("content_length").alias("bytes")
    )
    totals = agg.groupBy("site").agg(F.sum("count").alias("count"), F.sum("bytes").alias("bytes"))
    rows = agg.select("site", "content_type", F.lit(False).alias("is_total"), "count", "bytes").unionByName(
        totals.select(
            "site", F.lit(None).cast("string").alias("content_type"), F.lit(True).alias("is_total"), "count", "bytes"
        )
    )
    return rows.select(
        "site",
        "content_type",
        "is_total",
        F.col("count").cast("bigint").alias("count"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        size_label(F.coalesce(F.col("bytes"), F.lit(0))).alias("size_label"),
    )


def coverage_audit(inventory: DataFrame, pages: DataFrame, known: DataFrame) -> DataFrame:
    """HTML inventory URLs that were never parsed, and whether they are known
    at all (a page or a child of one)."""
    html = inventory.filter(F.col("content_type") == "text/html").select("site", "url")
    unparsed = html.join(pages.select("site", "url"), ["site", "url"], "left_anti")
    flagged = unparsed.join(known.withColumn("_known", F.lit(True)), ["site", "url"], "left")
    return flagged.select(
        "site", "url", F.lit(True).alias("not_parsed"), F.col("_known").isNull().alias("not_known")
    )


def case_variant_audit(inventory: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Inventory URLs with capitals that collide when lower-cased, or whose
    lower-case twin has another length."""
    inv = inventory.select("site", "url", "content_length")
    cands = inv.filter(F.lower("url") != F.col("url")).withColumn("url_lc", F.lower("url"))
    if exclude:
        cands = cands.filter(~F.col("url").isin(list(exclude)))
    variants = cands.groupBy("site", "url_lc").agg(F.count(F.lit(1)).alias("variants"))
    twins = inv.select("site", F.col("url").alias("url_lc"), F.col("content_length").alias("_lc_len"))
    out = cands.join(variants, ["site", "url_lc"]).join(twins, ["site", "url_lc"], "left")
    out = out.withColumn(
        "length_differs",
        F.when(F.col("_lc_len").isNotNull(), F.col("content_length") != F.col("_lc_len")),
    )
    return out.filter((F.col("variants") >= 2) | F.col("length_differs").isNotNull()).select(
        "site", "url", "url_lc", "variants", "length_differs"
    )


def image_directory_rollup(adjacency: DataFrame, inventory: DataFrame) -> DataFrame:
    """Page references per image and per image directory."""
    images = inventory.filter(F.col("content_type").contains("image")).select("site", "url")
    refs = (
        adjacency.select("site", F.explode(F.array_distinct("children")).alias("url"))
        .join(images, ["site", "url"], "left_semi")
        .groupBy("site", "url")
        .agg(F.count(F.lit(1)).alias("refs"))
        .withColumn("dir", directory_of("url"))
    )
    per_dir = refs.groupBy("site", "dir").agg(F.sum("refs").alias("dir_refs"))
    return refs.join(per_dir, ["site", "dir"]).select("site", "dir", "url", "refs", F.col("dir_refs").cast("bigint"))


def pages_linking_type(adjacency: DataFrame, inventory: DataFrame, content_type: str = "video") -> DataFrame:
    """Pages that link to content whose type contains ``content_type``."""
    kinds = inventory.filter(F.col("content_type").contains(content_type)).select("site", "url", "content_type")
    children = adjacency.select("site", F.col("url").alias("page_url"), F.explode(F.array_distinct("children")).alias("url"))
    return children.join(kinds, ["site", "url"]).select("site", "page_url", "url", "content_type")


def top_path_sections(inventory: DataFrame, k: int = 10) -> DataFrame:
    """First path segments ranked by the number of path-tree leaves below them.

    A leaf is a distinct segment list that is no proper prefix of another;
    leaves are found by anti-joining the lists with all their proper prefixes.
    """
    paths = inventory.select("site", path_segments("url").alias("segs")).distinct()
    prefixes = (
        paths.filter(F.size("segs") > 1)
        .select("site", "segs", F.sequence(F.lit(1), F.size("segs") - 1).alias("_n"))
        .select("site", F.transform("_n", lambda n: F.slice("segs", 1, n)).alias("_pre"))
        .select("site", F.explode("_pre").alias("segs"))
        .distinct()
    )
    leaves = paths.join(prefixes, ["site", "segs"], "left_anti")
    counted = leaves.groupBy("site", F.element_at("segs", 1).alias("section")).agg(F.count(F.lit(1)).alias("leaves"))
    w = Window.partitionBy("site").orderBy(F.desc("leaves"), F.asc("section"))
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site", "section", "leaves", F.col("rank").cast("int"))
    )


def global_nav_links(
    inventory: DataFrame, pages: DataFrame, threshold: float = 0.7, denominator: str = "urls"
) -> DataFrame:
    """URLs linked often enough to be site-wide navigation: inventory count
    over the site's inventory size (or parsed pages), strictly above
    ``threshold``."""
    if denominator == "urls":
        totals = inventory.groupBy("site").agg(F.count(F.lit(1)).alias("_den"))
    elif denominator == "pages":
        totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("_den"))
    else:
        raise ValueError("denominator must be 'urls' or 'pages'")
    ratio = inventory.join(totals, "site").withColumn("ratio", F.col("count") / F.col("_den"))
    return ratio.filter(F.col("ratio") > threshold).select("site", "url", F.col("ratio").cast("double"))


def section_size_rollup(inventory: DataFrame) -> DataFrame:
    """Inventory size split by first path section."""
    return (
        inventory.withColumn("section", first_section("url"))
        .groupBy("site", "section")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            F.coalesce(F.sum("content_length"), F.lit(0)).cast("bigint").alias("bytes"),
            F.count_if(F.col("content_type") == BROKEN).alias("broken"),
            F.count_if(F.col("content_type") == "text/html").alias("html"),
        )
    )


def host_type_rollup(inventory: DataFrame) -> DataFrame:
    """URL count and bytes per site, host and content type.

    The host is the URL's authority as written (port and case kept), so a
    site's main host and its media hosts are sized apart: what an offline copy
    downloads from each.
    """
    return (
        inventory.withColumn("host", authority("url"))
        .groupBy("site", "host", "content_type")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            F.coalesce(F.sum("content_length"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def redirect_alias_groups(inventory: DataFrame) -> DataFrame:
    """Final URLs that several inventory URLs resolve to.

    One row per (site, real_url) reached from at least two inventory URLs:
    ``aliases`` = those URLs, ``refs`` = their summed reference counts,
    ``content_type`` and ``content_length`` = the answer they share.  Each
    group is downloaded once, not once per alias.
    """
    return (
        inventory.groupBy("site", "real_url")
        .agg(
            F.count(F.lit(1)).alias("aliases"),
            F.sum("count").cast("bigint").alias("refs"),
            F.max("content_type").alias("content_type"),
            F.max("content_length").alias("content_length"),
        )
        .filter(F.col("aliases") >= 2)
        .select("site", "real_url", "content_type", "content_length", "aliases", "refs")
    )


def top_linked_urls(scoped: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most linked in-scope URLs of each site by linking pages."""
    agg = scoped.groupBy("site", "url").agg(
        F.count_distinct("page_url").alias("inlinks"), F.sum("variants").alias("occurrences")
    )
    w = Window.partitionBy("site").orderBy(F.desc("inlinks"), F.asc("url"))
    return (
        agg.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("site", "url", "inlinks", F.col("occurrences").cast("bigint"), F.col("rank").cast("int"))
    )


def orphan_pages(pages: DataFrame, scoped: DataFrame) -> DataFrame:
    """Parsed pages that no other page of the site links to."""
    # Pages that link to a URL lie between the least and the greatest; if both are
    # the page itself, only it links there.
    inbound = scoped.filter(F.col("page_url") != F.col("url")).groupBy("site", F.col("url").alias("_canon")).agg(
        F.min("page_url").alias("_low"), F.max("page_url").alias("_high")
    )
    keyed = pages.select("site", "url", F.col("n_captures").alias("captures"), canonical_url("url").alias("_canon"))
    other = (keyed["site"] == inbound["site"]) & (keyed["_canon"] == inbound["_canon"]) & ((inbound["_low"] != keyed["url"]) | (inbound["_high"] != keyed["url"]))
    return keyed.join(inbound, other, "left_anti").select("site", "url", "captures")


def recapture_changes(captures: DataFrame) -> DataFrame:
    """URLs captured at least twice with HTML, and whether the HTML changed.

    Distinct versions are counted on a 256-bit digest of the HTML, so the
    pages themselves are not shuffled.
    """
    ok = captures.filter(F.col("html").isNotNull()).select(
        "site", "url", "fetched_at", F.sha2(F.col("html"), 256).alias("_digest")
    )
    return (
        ok.groupBy("site", "url")
        .agg(
            F.count(F.lit(1)).alias("captures"),
            F.count_distinct("_digest").alias("versions"),
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
        )
        .filter(F.col("captures") >= 2)
        .select("site", "url", "captures", "versions", (F.col("versions") > 1).alias("changed"), "first_at", "last_at")
    )


def _child_rows(adjacency: DataFrame) -> DataFrame:
    return adjacency.select("site", "url", F.explode_outer(F.array_distinct("children")).alias("child"))


def broken_links_by_page(adjacency: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per parsed page, how many of its in-scope children are broken."""
    types = inventory.select("site", F.col("url").alias("child"), "content_type")
    counted = (
        _child_rows(adjacency)
        .join(types, ["site", "child"], "left")
        .groupBy("site", "url")
        .agg(F.count_if(F.col("content_type") == BROKEN).alias("broken"))
    )
    sizes = adjacency.select("site", "url", F.size("children").cast("bigint").alias("children"))
    return sizes.join(counted, ["site", "url"]).select(
        "site",
        "url",
        "children",
        "broken",
        F.when(F.col("children") > 0, F.col("broken") / F.col("children")).alias("share"),
    )


def page_weight(adjacency: DataFrame, scoped: DataFrame, inventory: DataFrame) -> DataFrame:
    """Bytes a parsed page pulls in through its in-scope children."""
    meta = inventory.select("site", F.col("url").alias("child"), "content_type", "content_length")
    assets = scoped.select("site", F.col("page_url").alias("url"), F.col("url").alias("child"), "is_asset")
    rows = _child_rows(adjacency).join(assets, ["site", "url", "child"], "left").join(meta, ["site", "child"], "left")
    zero = F.lit(0).cast("bigint")
    return rows.groupBy("site", "url").agg(
        F.coalesce(F.sum(F.when(F.col("is_asset"), F.col("content_length"))), zero).alias("asset_bytes"),
        F.coalesce(F.sum(F.when(F.col("content_type") == "text/html", F.col("content_length"))), zero).alias(
            "linked_html_bytes"
        ),
        F.count_if(F.col("content_type") == BROKEN).alias("broken"),
    )


def approx_distinct_targets(edges: DataFrame, pages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct canonical targets and linking pages per site
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    per_site = edges.groupBy("site").agg(
        F.approx_count_distinct("url", rsd).alias("targets"), F.approx_count_distinct("page_url", rsd).alias("pages")
    )
    sites = pages.select("site").distinct()
    return sites.join(per_site, "site", "left").select(
        "site",
        F.coalesce("targets", F.lit(0)).cast("bigint").alias("targets"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
    )


def approx_inlink_quantiles(scoped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of in-links per URL, and the
    exact maximum, for each site."""
    inlinks = scoped.groupBy("site", "url").agg(F.count_distinct("page_url").alias("inlinks"))
    q = F.percentile_approx("inlinks", [0.5, 0.9, 0.99], accuracy)
    return inlinks.groupBy("site").agg(q.alias("_q"), F.max("inlinks").alias("max_inlinks")).select(
        "site",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max_inlinks").cast("bigint"),
    )


def section_copy_cost(captures: DataFrame, scoped: DataFrame, inventory: DataFrame) -> DataFrame:
    """What an offline copy of each site section costs: its pages, and the files
    that these link to.

    A file counts once per section, under its final URL.  ``own_files`` and
    ``own_bytes`` are those that no other section of the site needs.
    """
    size = F.min_by(F.octet_length("html"), F.struct("fetched_at", "capture_id"))
    parsed = captures.filter(F.col("html").isNotNull()).groupBy("site", "url").agg(size.alias("n_bytes"))
    pages = parsed.groupBy("site", first_section(canonical_url("url")).alias("section")).agg(
        F.count("*").alias("pages"), F.sum("n_bytes").alias("page_bytes")
    )
    files = inventory.filter(F.col("content_type").contains("/") & (F.lower("content_type") != "text/html")).select("site", "url", "real_url", "content_length")
    needed = scoped.select("site", first_section(canonical_url("page_url")).alias("section"), "url").distinct().join(files, ["site", "url"])
    needed = needed.groupBy("site", "section", "real_url").agg(F.max("content_length").alias("n_bytes"))
    own = needed.groupBy("site", "real_url").agg(F.min("section").alias("section"), F.max("section").alias("_last"), F.max("n_bytes").alias("n_bytes")).filter("section = _last")

    def total(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("site", "section").agg(F.count("*").alias(f"{name}files"), F.sum("n_bytes").alias(f"{name}bytes"))

    all_files = total(needed, "file_").withColumnRenamed("file_files", "files")
    out = pages.join(all_files, ["site", "section"], "left").join(total(own, "own_"), ["site", "section"], "left")
    counts = ["pages", "page_bytes", "files", "file_bytes", "own_files", "own_bytes"]
    return out.select("site", "section", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
