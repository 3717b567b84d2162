"""Site trees derived from the breadth-first closure.

Every link of an expanded page is a tree node, but only the first discovery of
a URL (the node under its reach parent) has children.  So the tree is one row
per (expanded URL, child) pair plus a root per site, and node depth and
ancestors come from the reach path.  No recursion is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HTML = "text/html"


def site_tree(reached: DataFrame, expansion: DataFrame, inventory: DataFrame) -> DataFrame:
    """Tree nodes: ``site, parent_url, url, depth, kind, is_leaf, ancestors``.

    ``reached`` holds ``site, url, depth, parent_url, ancestors`` of the
    closure; ``expansion`` the ``site, url, children`` of URLs that expand.
    """
    links = expansion.select("site", "url", F.explode("children").alias("child"))
    expanded = reached.join(links, ["site", "url"]).select(
        "site",
        F.col("url").alias("parent_url"),
        F.col("child").alias("url"),
        (F.col("depth") + 2).alias("depth"),
        F.array_append("ancestors", F.col("url")).alias("ancestors"),
    )
    roots = reached.filter(F.col("depth") == 0).select(
        "site",
        F.lit(None).cast("string").alias("parent_url"),
        "url",
        F.lit(1).alias("depth"),
        F.array().cast("array<string>").alias("ancestors"),
    )
    nodes = roots.unionByName(expanded)
    # A node has children when it is the first discovery of a URL that expands.
    has_children = (
        reached.join(links.select("site", "url").distinct(), ["site", "url"], "left_semi")
        .select("site", "url", F.col("parent_url").alias("_first_parent"))
        .withColumn("_inner", F.lit(True))
    )
    nodes = nodes.join(has_children, ["site", "url"], "left").withColumn(
        "is_leaf",
        ~F.coalesce(
            F.col("_inner") & F.col("parent_url").eqNullSafe(F.col("_first_parent")), F.lit(False)
        ),
    )
    # The seed is a page wherever it stands in the tree.
    seeds = reached.filter(F.col("depth") == 0).select("site", "url").withColumn("_seed", F.lit(True))
    types = inventory.select("site", "url", "content_type")
    nodes = nodes.join(types, ["site", "url"], "left").join(seeds, ["site", "url"], "left").withColumn(
        "kind", F.when((F.col("content_type") == HTML) | F.col("_seed"), "page").otherwise("media")
    )
    return nodes.select("site", "parent_url", "url", F.col("depth").cast("int"), "kind", "is_leaf", "ancestors")


def pruned_site_tree(tree: DataFrame, nav: DataFrame) -> DataFrame:
    """Remove leaf nodes that are global navigation, in one pass: a parent
    that loses its children stays as it was."""
    nav_urls = nav.select("site", "url").withColumn("_nav", F.lit(True))
    flagged = tree.join(nav_urls, ["site", "url"], "left")
    return flagged.filter(~(F.col("is_leaf") & F.coalesce(F.col("_nav"), F.lit(False)))).select(*tree.columns)


def site_outline(tree: DataFrame, depth: int = 4) -> DataFrame:
    """Nodes down to ``depth``; nodes at the cut carry descendant counts by kind."""
    upper = tree.filter(F.col("depth") < depth).select(
        "site",
        "parent_url",
        "url",
        "depth",
        "kind",
        F.lit(None).cast("string").alias("descendant_kind"),
        F.lit(None).cast("bigint").alias("n"),
    )
    cut = tree.filter(F.col("depth") == depth)
    below = tree.filter(F.col("depth") > depth).select(
        "site",
        (F.try_element_at("ancestors", F.lit(depth - 1)) if depth > 1 else F.lit(None).cast("string")).alias("parent_url"),
        F.try_element_at("ancestors", F.lit(depth)).alias("url"),
        F.col("kind").alias("descendant_kind"),
    )
    counts = below.groupBy("site", "parent_url", "url", "descendant_kind").agg(F.count(F.lit(1)).alias("n"))
    joined = cut.join(
        counts.withColumnsRenamed({"site": "_s", "parent_url": "_p", "url": "_u"}),
        (F.col("site") == F.col("_s")) & F.col("parent_url").eqNullSafe(F.col("_p")) & (F.col("url") == F.col("_u")),
        "left",
    ).select("site", "parent_url", "url", "depth", "kind", "descendant_kind", F.col("n").cast("bigint"))
    return upper.unionByName(joined)


def tree_media_rollup(tree: DataFrame, inventory: DataFrame) -> DataFrame:
    """Media count and bytes per content type, counted per tree node."""
    media = tree.filter(F.col("kind") == "media").select("site", "url")
    meta = inventory.select("site", "url", "content_type", "content_length")
    return (
        media.join(meta, ["site", "url"])
        .groupBy("site", "content_type")
        .agg(F.count(F.lit(1)).alias("count"), F.coalesce(F.sum("content_length"), F.lit(0)).cast("bigint").alias("bytes"))
    )
