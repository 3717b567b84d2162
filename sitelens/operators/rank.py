"""Importance of pages within their site's link graph.

Every round each page deals its rank out over its links, and pages without links
deal theirs out over the whole site.  All sites advance together, one written table
of ranks a round, until the greatest possible error of any page is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.urls import canonical_url
from sitelens.session import materialize

HTML = "text/html"


def page_graph(pages: DataFrame, scoped: DataFrame, inventory: DataFrame) -> DataFrame:
    """The nodes of each site's page graph: ``site, url, targets, inlinks, n``.

    Nodes are the final URLs of in-scope HTML URLs and the canonical URLs of parsed
    pages.  ``targets`` are the other nodes that a node links to, ``inlinks`` counts
    the links to it, and ``n`` the nodes of its site.
    """
    html = inventory.filter(F.col("content_type") == HTML).select("site", F.col("real_url").alias("url"))
    nodes = html.union(pages.select("site", canonical_url("url"))).distinct()
    ends = scoped.select("site", "page_url", "url").join(inventory.select("site", "url", "real_url"), ["site", "url"])
    links = ends.select("site", canonical_url("page_url").alias("source"), F.col("real_url").alias("url")).filter(F.col("source") != F.col("url"))
    links = links.distinct().join(nodes, ["site", "url"], "left_semi")
    targets = links.groupBy("site", F.col("source").alias("from")).agg(F.collect_list("url").alias("targets")).withColumnRenamed("from", "url")
    inlinks = links.groupBy("site", "url").agg(F.count("*").alias("inlinks"))
    sizes = nodes.groupBy("site").agg(F.count("*").alias("n"))
    return nodes.join(targets, ["site", "url"], "left").join(inlinks, ["site", "url"], "left").join(sizes, "site").select(
        "site", "url", "targets", F.coalesce("inlinks", F.lit(0)).alias("inlinks"), "n"
    )


def link_rank(graph: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-3, rounds: int = 250) -> DataFrame:
    """``site, url, inlinks, rank`` for every node of ``graph``.

    Ranks of a site sum to 1 and are within ``tolerance`` of the solution, relative
    to each: what the last round moved on a site bounds how far its ranks can still
    move.  Every round writes its ranks to ``folder``.
    """
    graph = materialize(graph, f"{folder}/graph")
    links = graph.filter("targets is not null").select("site", "url", "targets")
    ranks = graph.select("site", "url", "n", F.col("targets").isNull().alias("ends"), (1 / F.col("n")).alias("rank"))
    for number in range(rounds):
        dealt = ranks.join(links, ["site", "url"]).select("site", F.explode("targets").alias("url"), (F.col("rank") / F.size("targets")).alias("share"))
        shares = dealt.groupBy("site", "url").agg(F.sum("share").alias("share"))
        common = ranks.filter("ends").groupBy("site").agg(F.sum("rank").alias("common"))
        moved = ranks.join(shares, ["site", "url"], "left").join(common, "site", "left")
        new = (1 - damping + damping * F.coalesce("common", F.lit(0.0))) / F.col("n") + damping * F.coalesce("share", F.lit(0.0))
        ranks = materialize(moved.select("site", "url", "n", "ends", new.alias("rank"), F.abs(new - F.col("rank")).alias("change")), f"{folder}/ranks/{number}")
        error = F.sum("change") * damping / (1 - damping) / F.min("rank")
        worst = ranks.groupBy("site").agg(error.alias("error")).agg(F.max("error")).first()[0]
        if worst is None or worst <= tolerance:
            break
    return graph.select("site", "url", "inlinks").join(ranks.select("site", "url", "rank"), ["site", "url"])
