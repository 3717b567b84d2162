"""Site reports over a real table folder, checked against DuckDB SQL over the
link-graph relations that Spark built (edges, scoped edges, inventory,
adjacency).  The link graph itself is checked in ``test_link_graph``."""

from __future__ import annotations

import os

import duckdb
import pytest

import compare
from sitelens.operators import analytics as an
from sitelens.operators import crawl as cr
from sitelens.operators import links as lk
from sitelens.plans.crawl_graph import CrawlGraph


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def graph(request, spark, data_root, tmp_path_factory):
    g = CrawlGraph.from_dir(spark, os.path.join(data_root, request.param), persist=False)
    return g.persist_to(str(tmp_path_factory.mktemp("reports")))


@pytest.fixture(scope="module")
def duck(graph):
    con = duckdb.connect()
    for name in ["edges", "scoped", "inventory", "adjacency", "pages", "crawl_hosts"]:
        con.register(name, getattr(graph, name).toPandas())
    return con


def check(df, con, sql):
    cols = df.columns
    got = compare.spark_rows(df, cols)
    want = compare.duck_rows(con, sql, cols)
    assert got, "empty result"
    assert got == want, compare.diff(got, want)


def test_top_linked_urls(graph, duck):
    check(an.top_linked_urls(graph.scoped, 10), duck, """
        SELECT * FROM (
          SELECT site, url, count(DISTINCT page_url) AS inlinks, sum(variants) AS occurrences,
                 row_number() OVER (PARTITION BY site ORDER BY count(DISTINCT page_url) DESC, url::BLOB) AS rank
          FROM scoped GROUP BY site, url) WHERE rank <= 10""")


def test_orphan_pages(graph, duck):
    check(an.orphan_pages(graph.pages, graph.scoped), duck, r"""
        WITH canon AS (
          SELECT site, url, n_captures,
                 split_part(url, '#', 1) AS u FROM pages),
        c2 AS (
          SELECT site, url, n_captures,
                 CASE WHEN regexp_matches(u, '^[^/?#]*://')
                      THEN regexp_extract(u, '^[^/?#]*://[^/?#]*', 0)
                           || replace(regexp_extract(substr(u, length(regexp_extract(u, '^[^/?#]*://[^/?#]*', 0)) + 1), '^[^?]*', 0), '//', '/')
                           || substr(substr(u, length(regexp_extract(u, '^[^/?#]*://[^/?#]*', 0)) + 1),
                                     length(regexp_extract(substr(u, length(regexp_extract(u, '^[^/?#]*://[^/?#]*', 0)) + 1), '^[^?]*', 0)) + 1)
                      ELSE u END AS canon
          FROM canon)
        SELECT site, url, n_captures AS captures FROM c2 p
        WHERE NOT EXISTS (SELECT 1 FROM scoped s WHERE s.site = p.site AND s.url = p.canon AND s.page_url <> p.url)""")


def test_broken_links_by_page(graph, duck):
    check(an.broken_links_by_page(graph.adjacency, graph.inventory), duck, """
        WITH kids AS (SELECT a.site, a.url AS page, unnest(a.children) AS child FROM adjacency a)
        SELECT a.site, a.url, len(a.children) AS children,
               (SELECT count(*) FROM kids k JOIN inventory i ON i.site = k.site AND i.url = k.child
                WHERE k.site = a.site AND k.page = a.url AND i.content_type = 'broken-link') AS broken,
               CASE WHEN len(a.children) = 0 THEN NULL ELSE
                 (SELECT count(*) FROM kids k JOIN inventory i ON i.site = k.site AND i.url = k.child
                  WHERE k.site = a.site AND k.page = a.url AND i.content_type = 'broken-link') / len(a.children) END AS share
        FROM adjacency a""")


def test_page_weight(graph, duck):
    check(an.page_weight(graph.adjacency, graph.scoped, graph.inventory), duck, """
        WITH kids AS (
          SELECT s.site, s.page_url, s.url, s.is_asset, i.content_type, i.content_length
          FROM scoped s JOIN inventory i USING (site, url))
        SELECT a.site, a.url,
               coalesce((SELECT sum(content_length) FROM kids k WHERE k.site = a.site AND k.page_url = a.url AND k.is_asset), 0) AS asset_bytes,
               coalesce((SELECT sum(content_length) FROM kids k WHERE k.site = a.site AND k.page_url = a.url AND k.content_type = 'text/html'), 0) AS linked_html_bytes,
               (SELECT count(*) FROM kids k WHERE k.site = a.site AND k.page_url = a.url AND k.content_type = 'broken-link') AS broken
        FROM adjacency a""")


SECTION = r"""coalesce(list_extract(string_split(regexp_replace(
    CASE WHEN strpos(url, '://') > 0 THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*([^?#]*)', 1) ELSE '' END,
    '^/', ''), '/'), 1), '')"""


def test_section_size_rollup(graph, duck):
    check(an.section_size_rollup(graph.inventory), duck, f"""
        SELECT site, {SECTION} AS section, count(*) AS urls, sum(content_length) AS bytes,
               count(*) FILTER (WHERE content_type = 'broken-link') AS broken,
               count(*) FILTER (WHERE content_type = 'text/html') AS html
        FROM inventory GROUP BY ALL""")


def test_image_directory_rollup(graph, duck):
    check(an.image_directory_rollup(graph.adjacency, graph.inventory), duck, r"""
        WITH refs AS (
          SELECT i.site, i.url, count(DISTINCT a.url) AS refs
          FROM inventory i JOIN (SELECT site, url, unnest(children) AS child FROM adjacency) a
            ON a.site = i.site AND a.child = i.url
          WHERE strpos(i.content_type, 'image') > 0 GROUP BY ALL),
        d AS (SELECT *, regexp_extract(regexp_replace(url, '/$', ''), '^(.*)/[^/]*$', 1) AS dir FROM refs)
        SELECT site, dir, url, refs, sum(refs) OVER (PARTITION BY site, dir) AS dir_refs FROM d""")


def test_case_variant_audit(graph, duck):
    check(an.case_variant_audit(graph.inventory), duck, """
        WITH c AS (SELECT site, url, lower(url) AS url_lc, content_length FROM inventory WHERE url <> lower(url)),
        v AS (SELECT *, count(*) OVER (PARTITION BY site, url_lc) AS variants FROM c),
        j AS (SELECT v.*, CASE WHEN i.url IS NULL THEN NULL ELSE i.content_length <> v.content_length END AS length_differs
              FROM v LEFT JOIN inventory i ON i.site = v.site AND i.url = v.url_lc)
        SELECT site, url, url_lc, variants, length_differs FROM j WHERE variants >= 2 OR length_differs IS NOT NULL""")


def test_pages_linking_type(graph, duck):
    check(an.pages_linking_type(graph.adjacency, graph.inventory, "image"), duck, """
        SELECT DISTINCT a.site, a.url AS page_url, i.url, i.content_type
        FROM (SELECT site, url, unnest(children) AS child FROM adjacency) a
        JOIN inventory i ON i.site = a.site AND i.url = a.child
        WHERE strpos(i.content_type, 'image') > 0""")


def test_external_link_hosts(graph, duck):
    check(lk.external_link_hosts(graph.edges, graph.crawl_hosts), duck, r"""
        WITH e AS (
          SELECT *, regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*', 0) AS auth
          FROM edges WHERE lower(url) LIKE 'http://%' OR lower(url) LIKE 'https://%')
        SELECT site, lower(auth) AS host, count(DISTINCT page_url) AS pages, count(DISTINCT url) AS urls,
               sum(variants) AS occurrences
        FROM e WHERE NOT EXISTS (SELECT 1 FROM crawl_hosts h WHERE h.site = e.site AND h.netloc = e.auth)
        GROUP BY ALL""")


def test_known_urls_and_coverage(graph, duck):
    from sitelens.operators.inventory import known_urls

    known = known_urls(graph.adjacency)
    check(known, duck, """
        SELECT site, url FROM adjacency UNION SELECT site, unnest(children) FROM adjacency""")
    check(an.coverage_audit(graph.inventory, graph.pages, known), duck, """
        WITH k AS (SELECT site, url FROM adjacency UNION SELECT site, unnest(children) FROM adjacency)
        SELECT i.site, i.url, true AS not_parsed,
               NOT EXISTS (SELECT 1 FROM k WHERE k.site = i.site AND k.url = i.url) AS not_known
        FROM inventory i
        WHERE i.content_type = 'text/html'
          AND NOT EXISTS (SELECT 1 FROM pages p WHERE p.site = i.site AND p.url = i.url)""")


def test_content_type_rollup_counts(graph, duck):
    rollup = an.content_type_rollup(graph.inventory).drop("size_label")
    check(rollup, duck, """
        SELECT site, content_type, false AS is_total, count(*) AS count, sum(content_length) AS bytes
        FROM inventory GROUP BY site, content_type
        UNION ALL
        SELECT site, NULL, true, count(*), sum(content_length) FROM inventory GROUP BY site""")


def test_global_nav_by_pages(graph, duck):
    check(an.global_nav_links(graph.inventory, graph.pages, 0.3, "pages"), duck, """
        SELECT i.site, i.url, i.count / p.n AS ratio
        FROM inventory i JOIN (SELECT site, count(*) AS n FROM pages GROUP BY site) p USING (site)
        WHERE i.count / p.n > 0.3""")


def test_approximate_reports_within_bounds(graph, duck):
    approx = {r.site: r for r in an.approx_distinct_targets(graph.edges, graph.pages).collect()}
    exact = duck.sql("SELECT site, count(DISTINCT url), count(DISTINCT page_url) FROM edges GROUP BY site").fetchall()
    assert exact
    for site, targets, pages in exact:
        assert abs(approx[site].targets - targets) <= 0.05 * targets
        assert abs(approx[site].pages - pages) <= 0.05 * pages
    quant = {r.site: r for r in an.approx_inlink_quantiles(graph.scoped).collect()}
    inlinks = duck.sql(
        "SELECT site, list(n ORDER BY n) FROM (SELECT site, url, count(DISTINCT page_url) AS n FROM scoped GROUP BY ALL) GROUP BY site"
    ).fetchall()
    for site, values in inlinks:
        row = quant[site]
        assert row.max_inlinks == values[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            lo, hi = values.index(v) + 1, len(values) - values[::-1].index(v)
            n = len(values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_crawl_depth_histogram(graph, duck, spark):
    reached = graph.reached
    duck.register("reached", reached.toPandas())
    check(cr.crawl_depth_histogram(reached, graph.inventory), duck, """
        SELECT r.site, r.depth::INT AS depth, count(*) AS urls,
               count(*) FILTER (WHERE i.content_type = 'text/html' OR r.depth = 0) AS html
        FROM reached r LEFT JOIN inventory i USING (site, url) GROUP BY ALL""")


def test_tree_media_rollup_counts_occurrences(graph, duck):
    from sitelens.operators import tree as tr

    duck.register("tree", graph.tree.drop("ancestors").toPandas())
    check(tr.tree_media_rollup(graph.tree, graph.inventory), duck, """
        SELECT t.site, i.content_type, count(*) AS count, coalesce(sum(i.content_length), 0) AS bytes
        FROM tree t JOIN inventory i USING (site, url) WHERE t.kind = 'media' GROUP BY ALL""")


def test_site_summary(graph, duck, spark):
    from sitelens.plans.runs import site_summary

    from pyspark.sql import functions as F

    duck.register("captures", graph.captures.select("site", "url", F.col("html").isNotNull().alias("has_html")).toPandas())
    duck.register("broken", graph.broken.toPandas())
    check(site_summary(graph), duck, """
        WITH k AS (SELECT site, url FROM adjacency UNION SELECT site, unnest(children) FROM adjacency),
        cov AS (
          SELECT i.site, count(*) AS not_parsed,
                 count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.site = i.site AND k.url = i.url)) AS not_known
          FROM inventory i
          WHERE i.content_type = 'text/html' AND NOT EXISTS (SELECT 1 FROM pages p WHERE p.site = i.site AND p.url = i.url)
          GROUP BY i.site),
        inv AS (
          SELECT site, count(*) AS urls, sum(content_length) AS bytes,
                 count(*) FILTER (WHERE content_type = 'text/html') AS html_urls,
                 count(*) FILTER (WHERE content_type = 'broken-link') AS broken_urls,
                 count(*) FILTER (WHERE real_url <> url) AS redirected_urls
          FROM inventory GROUP BY site),
        parsed AS (SELECT site, count(DISTINCT url) AS parsed_pages FROM captures WHERE has_html GROUP BY site),
        err AS (SELECT site, count(*) AS error_rows FROM broken GROUP BY site)
        SELECT s.site, coalesce(parsed_pages, 0) AS parsed_pages, coalesce(urls, 0) AS urls, coalesce(bytes, 0) AS bytes,
               coalesce(html_urls, 0) AS html_urls, coalesce(broken_urls, 0) AS broken_urls,
               coalesce(redirected_urls, 0) AS redirected_urls, coalesce(not_parsed, 0) AS not_parsed,
               coalesce(not_known, 0) AS not_known, coalesce(error_rows, 0) AS error_rows
        FROM (SELECT DISTINCT site FROM captures) s
        LEFT JOIN parsed USING (site) LEFT JOIN inv USING (site) LEFT JOIN cov USING (site) LEFT JOIN err USING (site)""")


def test_mirror_set(graph, duck):
    duck.register("reached_all", graph.reached.drop("key", "ancestors").toPandas())
    got = cr.mirror_set(graph.reached, graph.scoped, graph.inventory, ["/es", "/articles"], 3)
    check(got, duck, r"""
        WITH r AS (
          SELECT *, CASE WHEN strpos(url, '://') > 0
                         THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*([^?#]*)', 1) END AS path
          FROM reached_all),
        pages_ AS (
          SELECT DISTINCT r.site, r.url FROM r LEFT JOIN inventory i USING (site, url)
          WHERE r.depth = 0 OR (r.depth <= 3 AND i.content_type = 'text/html'
                AND (path = '/es' OR starts_with(path, '/es/') OR path = '/articles' OR starts_with(path, '/articles/')))),
        assets AS (
          SELECT DISTINCT s.site, s.url FROM scoped s JOIN pages_ p ON p.site = s.site AND p.url = s.page_url
          WHERE s.is_asset)
        SELECT site, url, 'page' AS role FROM pages_
        UNION ALL
        SELECT site, url, 'asset' FROM assets a WHERE NOT EXISTS (SELECT 1 FROM pages_ p WHERE p.site = a.site AND p.url = a.url)""")


def test_pruned_site_tree_removes_navigation_leaves_once(graph, duck):
    from sitelens.operators import tree as tr

    nav = an.global_nav_links(graph.inventory, graph.pages, 0.3, "pages")
    duck.register("nav", nav.toPandas())
    duck.register("tree_all", graph.tree.drop("ancestors").toPandas())
    pruned = tr.pruned_site_tree(graph.tree, nav).drop("ancestors")
    check(pruned, duck, """
        SELECT * FROM tree_all t
        WHERE NOT (t.is_leaf AND EXISTS (SELECT 1 FROM nav n WHERE n.site = t.site AND n.url = t.url))""")
    assert pruned.count() < graph.tree.count()


def test_host_type_rollup(graph, duck):
    check(an.host_type_rollup(graph.inventory), duck, r"""
        SELECT site, CASE WHEN strpos(url, '://') > 0
                          THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/?#]*', 0) END AS host,
               content_type, count(*) AS urls, coalesce(sum(content_length), 0) AS bytes
        FROM inventory GROUP BY ALL""")


def test_redirect_alias_groups(graph, duck):
    check(an.redirect_alias_groups(graph.inventory), duck, """
        SELECT site, real_url, max(content_type) AS content_type, max(content_length) AS content_length,
               count(*) AS aliases, sum(count) AS refs
        FROM inventory GROUP BY site, real_url HAVING count(*) >= 2""")


def test_crawl_frontier(graph, duck, spark):
    from pyspark.sql import functions as F

    duck.register("reached_depths", graph.reached.select("site", "url", "depth").toPandas())
    duck.register("captured", graph.captures.select("site", "url").distinct().toPandas())
    got = cr.crawl_frontier(graph.inventory, graph.captures, graph.reached)
    check(got, duck, """
        SELECT i.site, i.url, i.real_url, i.count AS refs, r.depth::INT AS depth
        FROM inventory i LEFT JOIN reached_depths r USING (site, url)
        WHERE i.content_type = 'text/html'
          AND NOT EXISTS (SELECT 1 FROM captured c WHERE c.site = i.site AND c.url = i.url)
          AND NOT EXISTS (SELECT 1 FROM captured c WHERE c.site = i.site AND c.url = i.real_url)""")
    assert got.filter(F.col("depth").isNotNull()).count() > 0
