"""Breadth-first closure of each site's link graph, and selections built on it.

The traversal runs one DataFrame step per depth level for all sites at once:
frontier joined with the expansion edges, aggregated per child to its first
reach, anti-joined with everything reached before.  Reach order is "by depth,
then the parent's reach order, then the child's position"; every reached URL
carries its path of child positions from the seed, and ``(depth, path)``
sorts exactly in reach order.  So the first reach of a child is a plain
``min_by``, and the order number is assigned once at the end.  Each level is
checkpointed to the shared work folder, so lineage stays short and a lost
executor only costs the current level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.ordering import number_rows
from sitelens.functions.urls import url_path
from sitelens.session import work_dir

HTML = "text/html"


def seeds(pages: DataFrame) -> DataFrame:
    """Seed per site: its parsed page with the least capture id."""
    return pages.groupBy("site").agg(F.min_by("url", "capture_id").alias("url"))


def expansion_edges(seed: DataFrame, inventory: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Children a reached URL expands to, in page order: those of the parsed page
    stored at its final URL.  Only HTML URLs and seeds expand.

    ``site, url, children``, one row per URL: every level of the traversal joins
    these lists, and unfolds only those of the URLs it has reached.
    """
    html = inventory.filter(F.col("content_type") == HTML).select("site", "url", "real_url")
    seed_real = seed.join(inventory.select("site", "url", "real_url"), ["site", "url"], "left").select(
        "site", "url", F.coalesce("real_url", "url").alias("real_url")
    )
    expandable = html.unionByName(seed_real).distinct()
    pages = adjacency.select("site", F.col("url").alias("real_url"), "children")
    return expandable.join(pages, ["site", "real_url"]).select("site", "url", "children")


def reachable(
    pages: DataFrame,
    inventory: DataFrame,
    adjacency: DataFrame,
    max_depth: int | None = None,
    expansion: DataFrame | None = None,
) -> DataFrame:
    """All reached URLs: ``site, url, depth, parent_url, key, ancestors``.

    ``key`` is the path of child positions from the seed and ``ancestors`` the
    URLs on the way, seed first.  ``expansion`` may hold the result of
    ``expansion_edges``, if that is stored already.
    """
    spark = pages.sparkSession
    work_dir(spark)
    seed = seeds(pages)
    exp = (expansion_edges(seed, inventory, adjacency) if expansion is None else expansion).checkpoint()
    level = seed.select(
        "site",
        "url",
        F.lit(0).alias("depth"),
        F.lit(None).cast("string").alias("parent_url"),
        F.array().cast("array<int>").alias("key"),
        F.array().cast("array<string>").alias("ancestors"),
    ).checkpoint()
    levels = [level]
    reached = level.select("site", "url")
    depth = 0
    while max_depth is None or depth < max_depth:
        unfolded = level.join(exp, ["site", "url"]).select("*", F.posexplode("children").alias("cidx", "child"))
        cand = unfolded.select(
            "site",
            F.col("child").alias("url"),
            F.struct(
                F.array_append("key", F.col("cidx")).alias("key"),
                F.col("url").alias("parent_url"),
                F.array_append("ancestors", F.col("url")).alias("ancestors"),
            ).alias("_c"),
        )
        first = cand.groupBy("site", "url").agg(F.min_by("_c", F.col("_c.key")).alias("_c"))
        new = (
            first.join(reached, ["site", "url"], "left_anti")
            .select(
                "site",
                "url",
                F.lit(depth + 1).alias("depth"),
                F.col("_c.parent_url").alias("parent_url"),
                F.col("_c.key").alias("key"),
                F.col("_c.ancestors").alias("ancestors"),
            )
            .checkpoint()
        )
        if new.isEmpty():
            break
        depth += 1
        levels.append(new)
        reached = reached.unionByName(new.select("site", "url"))
        level = new
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def reachable_pages(
    pages: DataFrame,
    inventory: DataFrame,
    adjacency: DataFrame,
    limit: int | None = None,
    max_depth: int | None = None,
) -> DataFrame:
    """Breadth-first closure with its reach order ``ord`` per site; with
    ``limit`` only the first ``limit`` reached URLs of each site remain."""
    reached = reachable(pages, inventory, adjacency, max_depth)
    numbered = number_rows(reached, ["site"], ["depth", "key"], "ord")
    if limit is not None:
        numbered = numbered.filter(F.col("ord") <= limit)
    return numbered.select("site", "url", F.col("depth").cast("int"), "parent_url", "ord")


def crawl_frontier(inventory: DataFrame, captures: DataFrame, reached: DataFrame) -> DataFrame:
    """The next crawl's work list: in-scope HTML URLs never captured.

    One row per inventory URL typed 'text/html' with no captures row of the
    same (site, url), neither under its own URL nor under its final URL:
    ``refs`` = its reference count, ``real_url`` = where it resolves, ``depth``
    = its breadth-first depth from the seed (NULL when unreachable).
    """
    seen = captures.select("site", "url").distinct()
    html = inventory.filter(F.col("content_type") == HTML).select("site", "url", "real_url", F.col("count").alias("refs"))
    missing = html.join(seen, ["site", "url"], "left_anti").join(
        seen.withColumnRenamed("url", "real_url"), ["site", "real_url"], "left_anti"
    )
    return missing.join(reached.select("site", "url", "depth"), ["site", "url"], "left").select(
        "site", "url", "real_url", F.col("refs").cast("bigint"), F.col("depth").cast("int")
    )


def crawl_depth_histogram(reached: DataFrame, inventory: DataFrame) -> DataFrame:
    """Reached URLs per (site, depth), and how many are HTML (seeds count)."""
    types = inventory.select("site", "url", "content_type")
    return (
        reached.join(types, ["site", "url"], "left")
        .groupBy("site", "depth")
        .agg(
            F.count(F.lit(1)).alias("urls"),
            F.count_if((F.col("content_type") == HTML) | (F.col("depth") == 0)).alias("html"),
        )
        .select("site", F.col("depth").cast("int"), "urls", "html")
    )


def _path_qualifies(url, include_dirs: list[str]):
    path = url_path(url)
    cond = F.lit(False)
    for d in include_dirs:
        cond = cond | (path == d) | path.startswith(d.rstrip("/") + "/")
    return cond


def mirror_set(
    reached: DataFrame,
    scoped: DataFrame,
    inventory: DataFrame,
    include_dirs: list[str] | None = None,
    max_depth: int = 10,
) -> DataFrame:
    """Pages within a depth limit and directory list, plus every asset they
    link to; ``role`` is 'page' or 'asset'.  The seed is always a page."""
    include_dirs = ["/es"] if include_dirs is None else include_dirs
    html = inventory.filter(F.col("content_type") == HTML).select("site", "url")
    qualified = reached.filter((F.col("depth") <= max_depth) & _path_qualifies(F.col("url"), include_dirs))
    chosen = qualified.join(html, ["site", "url"], "left_semi").select("site", "url")
    chosen = chosen.unionByName(reached.filter(F.col("depth") == 0).select("site", "url")).distinct()
    assets = (
        scoped.filter("is_asset")
        .join(chosen.withColumnRenamed("url", "page_url"), ["site", "page_url"], "left_semi")
        .select("site", "url")
        .distinct()
    )
    pages_out = chosen.withColumn("role", F.lit("page"))
    assets_out = assets.join(chosen, ["site", "url"], "left_anti").withColumn("role", F.lit("asset"))
    return pages_out.unionByName(assets_out)
