"""Link graph, redirects, inventory and traversal on a small invented crawl."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import crawl_case as case
from conftest import at, rows_of
from sitelens.operators import analytics as an
from sitelens.operators import tree as tr
from sitelens.operators.inventory import broken_links
from sitelens.plans.crawl_graph import CrawlGraph

A = case.A


@pytest.fixture(scope="module")
def graph(spark, table, tmp_path_factory):
    return CrawlGraph(
        table("captures", case.CAPTURES),
        table("responses", case.RESPONSES),
        table("crawl_hosts", case.CRAWL_HOSTS),
        table("ignore_rules", case.IGNORE_RULES),
    ).persist_to(str(tmp_path_factory.mktemp("graph")))


def test_page_links_only_first_capture_is_parsed(graph):
    links = graph.links
    assert rows_of(links, "page_url", "capture_id") == {(A + "/", 1), (A + "/p1", 2)}
    home = sorted(rows_of(links.filter(links.page_url == A + "/"), "pos", "tag", "attr", "raw", "abs_url"))
    assert [p for p, *_ in home] == list(range(1, 19))
    assert home[1] == (2, "a", "href", "/p1#top", A + "/p1#top")
    assert home[-1] == (18, "img", "src", "//cdn.a.test/i.png", "http://cdn.a.test/i.png")


def test_canonical_edges_dedupe_variants_and_flag_assets(graph):
    edges = rows_of(graph.edges.filter(graph.edges.page_url == A + "/"), "url", "pos", "variants", "is_asset")
    assert (A + "/p1", 1, 2, False) in edges
    assert (A + "/d/e", 7, 1, False) in edges
    assert ("http://cdn.a.test/i.png", 18, 1, True) in edges
    assert ("mailto:me@a.test", 5, 1, False) in edges
    p1 = rows_of(graph.edges.filter(graph.edges.page_url == A + "/p1"), "url", "pos", "variants")
    assert (A + "/p2", 2, 1) in p1


def test_scope_and_ignore_rules_partition_the_edges(graph):
    scoped = rows_of(graph.scoped.filter(graph.scoped.page_url == A + "/"), "url")
    assert scoped == {(u,) for u in case.SCOPED_FROM_HOME}
    ignored = rows_of(graph.ignored, "url", "referrer")
    assert ignored == {(u, A + "/") for u in case.REJECTED_FROM_HOME}
    assert graph.scoped.count() + graph.ignored.count() == graph.edges.count()


def test_redirect_resolution(graph):
    got = rows_of(graph.redirects, "url", "target", "hops", "exhausted", "last_url", "final_status")
    assert case.REDIRECTS <= got
    assert len(got) == len(case.INVENTORY)


def test_url_inventory(graph):
    got = rows_of(graph.inventory, "url", "content_type", "content_length", "real_url", "count")
    assert got == case.INVENTORY


def test_page_adjacency(graph):
    got = {u: (n, c) for u, n, c in rows_of(graph.adjacency, "url", "count", "children")}
    assert got[A + "/"] == (1, tuple(case.SCOPED_FROM_HOME))
    assert got[A + "/p1"] == (2, (A + "/", A + "/p2", "http://cdn.a.test/i.png"))
    assert got[A + "/p2"] == (1, ())
    assert len(got) == 3


def test_broken_links_both_kinds(graph):
    got = rows_of(graph.broken, "url", "referrer")
    broken = {u for u, t, *_ in case.INVENTORY if t == "broken-link"}
    assert got == {(u, A + "/") for u in broken} | {(A + "/fail", None)}


def test_reachable_pages_breadth_first_order(graph):
    from sitelens.operators import crawl as cr

    got = sorted(rows_of(cr.reachable_pages(graph.pages, graph.inventory, graph.adjacency), "ord", "url", "depth", "parent_url"))
    assert got[0] == (1, A + "/", 0, None)
    assert [u for _, u, _, _ in got[1:]] == case.SCOPED_FROM_HOME
    assert all(d == 1 and p == A + "/" for _, _, d, p in got[1:])
    limited = cr.reachable_pages(graph.pages, graph.inventory, graph.adjacency, limit=3)
    assert rows_of(limited, "ord") == {(1,), (2,), (3,)}


def test_site_tree_first_discovery_has_children(graph):
    tree = rows_of(graph.tree, "parent_url", "url", "depth", "kind", "is_leaf")
    assert (None, A + "/", 1, "page", False) in tree
    assert (A + "/", A + "/p1", 2, "page", False) in tree
    # p1 links back to the seed and to p2; both were first reached elsewhere.
    assert (A + "/p1", A + "/", 3, "page", True) in tree
    assert (A + "/p1", A + "/p2", 3, "page", True) in tree
    assert (A + "/", A + "/p2", 2, "page", True) in tree
    assert (A + "/", A + "/b4", 2, "media", True) in tree
    assert len(tree) == 1 + 12 + 3


def test_site_outline_counts_descendants_at_the_cut(graph):
    got = rows_of(tr.site_outline(graph.tree, 2), "url", "depth", "descendant_kind", "n")
    assert (A + "/", 1, None, None) in got
    assert (A + "/p1", 2, "page", 2) in got
    assert (A + "/p1", 2, "media", 1) in got
    assert (A + "/b4", 2, None, None) in got


def test_content_type_rollup(graph):
    got = rows_of(an.content_type_rollup(graph.inventory), "content_type", "is_total", "count", "bytes", "size_label")
    assert ("text/html", False, 5, 310, "310") in got
    assert ("broken-link", False, 5, 0, "0.00") in got
    assert ("image/png", False, 2, 550, "550") in got
    assert (None, True, 13, 867, "867") in got


def test_global_nav_threshold_is_strict(graph):
    # Each of the 13 URLs is referred at most twice: 2/13 and 2/3 stay below 0.7.
    assert an.global_nav_links(graph.inventory, graph.pages).count() == 0
    by_pages = rows_of(an.global_nav_links(graph.inventory, graph.pages, 0.5, "pages"), "url")
    assert by_pages == {(A + "/p1",), (A + "/p2",), ("http://cdn.a.test/i.png",)}


def test_ignore_rules_of_any_number(spark, table):
    from sitelens.operators import links as lk

    edges = spark.createDataFrame(
        [(case.SITE, u) for u in case.SCOPED_FROM_HOME + case.REJECTED_FROM_HOME]
        + [("other.site", "http://a.test/p1"), ("b.test", "http://a.test/skip/x"), (case.SITE, "http://a.test/aba"), (case.SITE, None)],
        "site string, url string",
    )
    few = table("ignore_rules", case.IGNORE_RULES)
    # Made-up rules that match nothing, and one with a back-reference.
    more = spark.range(5000).select(
        (F.col("id") + 1000).alias("rule_id"), F.lit(case.SITE).alias("site"), F.lit("regex").alias("kind"),
        F.concat(F.lit("(x)unused"), F.col("id").cast("string")).alias("pattern"), F.lit(None).cast("timestamp").alias("added_at"),
    )
    back = more.limit(1).withColumn("pattern", F.lit(r"http://a\.test/(a)b\1$"))
    flags = rows_of(lk.ignored_flag(edges, few), "site", "url", "_ignored")
    many = lk.ignored_flag(edges, few.unionByName(more).unionByName(back))
    assert rows_of(many, "site", "url", "_ignored") ^ flags == {(case.SITE, "http://a.test/aba", v) for v in (False, True)}
    assert (case.SITE, A + "/skip/this", True) in flags
    assert (case.SITE, None, False) in flags
    assert ("other.site", "http://a.test/p1", True) in flags
    assert ("b.test", "http://a.test/skip/x", False) in flags
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_redirect_chains_list_every_hop_and_revisits(graph):
    from sitelens.operators import responses as rs

    chains = rs.redirect_chains(graph.resolved)
    loop = sorted(rows_of(chains.filter(chains.url == A + "/loop1"), "hop", "from_url", "location", "to_url", "status", "revisit"))
    assert [h for h, *_ in loop] == [1, 2, 3, 4, 5]
    assert loop[0] == (1, A + "/loop1", "/loop2", A + "/loop2", 301, False)
    assert loop[1] == (2, A + "/loop2", "loop1", A + "/loop1", 301, True)
    r1 = sorted(rows_of(chains.filter(chains.url == A + "/r1"), "hop", "to_url", "revisit"))
    assert r1 == [(1, A + "/r2", False), (2, A + "/p2", False)]
    assert chains.filter(chains.url == A + "/missing").count() == 0


def test_ignore_rules_given_as_code(graph):

    from sitelens.operators import links as lk

    def no_typed_pages(url, site):
        return url.endswith("203") & (site == F.lit(case.SITE))

    kept = lk.scoped_edges(graph.edges, graph.crawl_hosts, graph.ignore_rules, no_typed_pages)
    assert rows_of(kept.filter(kept.page_url == A + "/"), "url") == {
        (u,) for u in case.SCOPED_FROM_HOME if not u.endswith("203")
    }
    rejected = rows_of(lk.ignored_links(graph.edges, graph.crawl_hosts, graph.ignore_rules, no_typed_pages), "url")
    assert (A + "/typed203",) in rejected


def test_expansion_is_stored_once_as_one_list_per_url(graph, spark):
    expansion = graph.expansion
    assert expansion.count() == expansion.select("site", "url").distinct().count()
    home = {r["url"]: r["children"] for r in expansion.collect()}[A + "/"]
    assert set(home) == set(case.SCOPED_FROM_HOME) and len(home) == len(set(home))
    assert all("/expansion/" in f for f in expansion.inputFiles())


def test_last_referrer_is_the_newest_parsed_page(spark):
    from sitelens.operators.links import last_referrer

    edges = spark.createDataFrame(
        [("s", "http://s/a", "http://s/x", 3), ("s", "http://s/b", "http://s/x", 9), ("s", "http://s/c", "http://s/x", 9),
         ("s", "http://s/a", "http://s/y", 3)],
        "site string, page_url string, url string, capture_id long",
    )
    assert rows_of(last_referrer(edges), "url", "referrer") == {("http://s/x", "http://s/c"), ("http://s/y", "http://s/a")}


def test_reachable_pages_max_depth(graph):
    from sitelens.operators import crawl as cr

    seed_only = cr.reachable_pages(graph.pages, graph.inventory, graph.adjacency, max_depth=0)
    assert rows_of(seed_only, "url", "depth", "ord") == {(A + "/", 0, 1)}
    one = cr.reachable_pages(graph.pages, graph.inventory, graph.adjacency, max_depth=1)
    assert one.count() == 1 + len(case.SCOPED_FROM_HOME)


def test_broken_links_of_repeated_and_failed_captures(spark, table):
    inventory = spark.createDataFrame(
        [("s", "gone", "broken-link"), ("s", "both", "broken-link"), ("t", "gone", "broken-link"), ("s", "fine", "text/html")],
        "site string, url string, content_type string",
    )
    scoped = spark.createDataFrame(
        [("s", "p1", "gone", 1), ("s", "p2", "gone", 2), ("s", "p1", "both", 1), ("t", "p3", "gone", 3), ("s", "p1", "fine", 1)],
        "site string, page_url string, url string, capture_id bigint",
    )
    captures = table(
        "captures",
        [
            (1, "s", "both", at(0), 500, None),
            (2, "s", "both", at(1), 500, None),
            (3, "s", "never", at(2), None, None),
            (4, "s", "gone", at(3), 500, None),
            (5, "s", "gone", at(4), 200, ""),
            (6, "t", "both", at(5), 500, None),
        ],
    )
    got = [tuple(r) for r in broken_links(inventory, scoped, captures).collect()]
    expected = [("s", "gone", "p2"), ("s", "both", None), ("t", "gone", "p3"), ("s", "never", None), ("t", "both", None)]
    assert sorted(got, key=str) == sorted(expected, key=str)
