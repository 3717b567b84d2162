"""Ready-to-run reports over a folder of input tables.

Each function takes a session and the folder that holds the input tables
(``captures.parquet``, ``responses.parquet`` and so on) and returns the report
as a lazy DataFrame.  They are thin: the work is in ``operators`` and
``plans``, and these only choose the inputs and the default parameters.

Jobs that keep state take ``state_dir``, a folder on shared storage: a later run
with the same folder goes on from there.  Without it a run starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import analytics as an
from sitelens.operators import blocks as bl
from sitelens.operators import catalog as ct
from sitelens.operators import crawl as cr
from sitelens.operators import links as lk
from sitelens.operators import rank as rk
from sitelens.operators import offline as of
from sitelens.operators import responses as rs
from sitelens.operators import search as se
from sitelens.operators import tree as tr
from sitelens.operators.snapshots import snapshot_changes
from sitelens.plans import crawling, runs, saved_copies
from sitelens.plans.crawl_graph import CrawlGraph
from sitelens.session import materialize, run_dir
from sitelens.sources import catalog_json as cj
from sitelens.sources.tables import Tables, table_path
from sitelens.streaming import jobs as sj


def _graph(spark: SparkSession, tables_dir: str) -> CrawlGraph:
    return CrawlGraph.from_dir(spark, tables_dir)


# Link graph ----------------------------------------------------------------


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).links


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lk.page_text(Tables(spark, tables_dir).captures)


def canonical_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).edges


def scoped_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).scoped


def ignored_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).ignored


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.latest_responses(Tables(spark, tables_dir).responses)


def redirect_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).redirects


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.redirect_chains(_graph(spark, tables_dir).resolved)


def url_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).classified


def url_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).inventory


def page_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).adjacency


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).broken


def known_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).known


def external_link_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return lk.external_link_hosts(g.edges, g.crawl_hosts)


def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return se.search_index(Tables(spark, tables_dir).captures, run_dir(spark, "search-index"))


def ignore_rule_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return lk.ignore_rule_effects(g.edges, g.crawl_hosts, g.ignore_rules)


# Site analytics ------------------------------------------------------------


def content_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.content_type_rollup(_graph(spark, tables_dir).inventory)


def coverage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.coverage_audit(g.inventory, g.pages, g.known)


def case_variant_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.case_variant_audit(_graph(spark, tables_dir).inventory)


def image_directory_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.image_directory_rollup(g.adjacency, g.inventory)


def pages_linking_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.pages_linking_type(g.adjacency, g.inventory, "video")


def top_path_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_path_sections(_graph(spark, tables_dir).inventory, 10)


def global_nav_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.global_nav_links(g.inventory, g.pages)


def section_size_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.section_size_rollup(_graph(spark, tables_dir).inventory)


def section_copy_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.section_copy_cost(g.captures, g.scoped, g.inventory)


def page_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bl.page_blocks(Tables(spark, tables_dir).captures)


def host_type_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.host_type_rollup(_graph(spark, tables_dir).inventory)


def redirect_alias_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.redirect_alias_groups(_graph(spark, tables_dir).inventory)


def top_linked_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_linked_urls(_graph(spark, tables_dir).scoped, 10)


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.orphan_pages(g.pages, g.scoped)


def crawl_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_changes(Tables(spark, tables_dir).snapshot_urls)


def recapture_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.recapture_changes(Tables(spark, tables_dir).captures)


def broken_links_by_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.broken_links_by_page(g.adjacency, g.inventory)


def page_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.page_weight(g.adjacency, g.scoped, g.inventory)


def approx_distinct_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return an.approx_distinct_targets(g.edges, g.pages)


def approx_inlink_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_inlink_quantiles(_graph(spark, tables_dir).scoped)


def link_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return rk.link_rank(rk.page_graph(g.pages, g.scoped, g.inventory), run_dir(spark, "link-rank"))


# Traversal and trees -------------------------------------------------------


def reachable_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return cr.reachable_pages(g.pages, g.inventory, g.adjacency)


def crawl_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return cr.crawl_depth_histogram(g.reached, g.inventory)


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return cr.crawl_frontier(g.inventory, g.captures, g.reached)


def mirror_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return cr.mirror_set(g.reached, g.scoped, g.inventory, ["/es"], 10)


def site_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).tree


def pruned_site_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return tr.pruned_site_tree(g.tree, g.nav)


def site_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.site_outline(_graph(spark, tables_dir).tree, 4)


def tree_media_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return tr.tree_media_rollup(g.tree, g.inventory)


# Validation ----------------------------------------------------------------


def captures_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.ingest_captures(spark, tables_dir, run_dir(spark, "captures-ingest"))


def catalog_ingest_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.ingest_catalog_records(spark, tables_dir, run_dir(spark, "catalog-ingest"))


# Catalogs ------------------------------------------------------------------


def article_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.article_catalog(Tables(spark, tables_dir).captures)


def pending_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ct.pending_captures(ct.article_catalog(t.captures), t.saved_files, "article")


def listing_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.listing_catalog(Tables(spark, tables_dir).captures)


def module_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.module_catalog(Tables(spark, tables_dir).captures)


def catalog_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ct.catalog_enrichment(ct.module_catalog(t.captures), rs.latest_responses(t.responses))


def catalog_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return runs.upsert_catalog(spark, tables_dir, state_dir or run_dir(spark, "catalog"))


def catalog_migration(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return runs.migrate_catalog(spark, tables_dir, state_dir or run_dir(spark, "catalog"))


def module_catalog_publish(spark: SparkSession, tables_dir: str, table: str = "published_modules") -> DataFrame:
    return runs.publish_catalog(spark, tables_dir, table, run_dir(spark, "published-modules"))


def archive_refresh_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ct.archive_refresh_plan(ct.catalog_upsert(t.catalog_entries), t.saved_files)


def catalog_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ct.catalog_change_log(Tables(spark, tables_dir).catalog_entries)


def stale_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ct.stale_archives(ct.catalog_upsert(t.catalog_entries), rs.latest_responses(t.responses))


# Offline copies ------------------------------------------------------------


def media_download_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return of.media_download_plan(g.inventory, Tables(spark, tables_dir).saved_files)


def simplified_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return of.simplified_pages(of.parsed_page_html(Tables(spark, tables_dir).captures))


def localized_media_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    local = of.local_media_map(g.scoped, g.inventory)
    return of.localized_media_links(of.parsed_page_html(g.captures), local, crawl_hosts=g.crawl_hosts)


def archive_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.expand_planned_archives(spark, tables_dir, run_dir(spark, "archive-expansion"))


# Streaming -----------------------------------------------------------------


def incremental_crawl_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return sj.run_crawl_merge(spark, table_path(tables_dir, "captures"), state_dir or run_dir(spark, "crawl-merge"))


def capture_progress_daily(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return sj.run_capture_progress(spark, table_path(tables_dir, "captures"), state_dir or run_dir(spark, "capture-progress"))


def response_status_windows(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return sj.run_response_windows(spark, table_path(tables_dir, "responses"), state_dir or run_dir(spark, "response-windows"))


def new_broken_targets(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return sj.run_broken_targets(spark, table_path(tables_dir, "responses"), state_dir or run_dir(spark, "broken-targets"))


def latest_responses_incremental(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return sj.run_latest_responses(spark, table_path(tables_dir, "responses"), state_dir or run_dir(spark, "latest-responses"))


# Whole jobs ----------------------------------------------------------------


def crawl_graph_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.build_crawl_graph(spark, tables_dir, run_dir(spark, "crawl-graph"))


def site_crawl(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    t, folder = Tables(spark, tables_dir), state_dir or run_dir(spark, "site-crawl")
    network = crawling.RecordedNetwork(t.captures, t.responses, f"{folder}/network")
    return crawling.SiteCrawl(network, t.crawl_hosts, t.ignore_rules, folder).run()


def crawl_resume(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return crawling.resume_crawl(t.captures, t.responses, t.crawl_hosts, t.ignore_rules, t.snapshot_urls, state_dir or run_dir(spark, "crawl-resume"))


def crawl_site_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.crawl_site_summary(spark, tables_dir, run_dir(spark, "site-summary"))


def crawl_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.crawl_snapshot_export(spark, tables_dir, run_dir(spark, "snapshot-export"))


def offline_article_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.offline_article_copy(spark, tables_dir, run_dir(spark, "offline-articles"))


def article_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, folder = Tables(spark, tables_dir), run_dir(spark, "article-refresh")
    return saved_copies.refresh_articles(ct.article_catalog(t.captures), t.captures, t.saved_files, f"{folder}/site", folder)


def offline_link_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, saved, folder = _graph(spark, tables_dir), Tables(spark, tables_dir).saved_files, run_dir(spark, "link-check")
    articles = materialize(saved_copies.article_states(ct.article_catalog(g.captures), g.captures, saved), f"{folder}/articles")
    return saved_copies.check_links(articles, g.captures, saved_copies.media_work_list(g.inventory, saved), saved)


def saved_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    g, t = _graph(spark, tables_dir), Tables(spark, tables_dir)
    media = saved_copies.media_work_list(g.inventory, t.saved_files)
    return saved_copies.audit_saved_files(ct.article_catalog(g.captures), media, ct.catalog_upsert(t.catalog_entries), t.saved_files)


def module_archive_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.module_archive_refresh(spark, tables_dir, run_dir(spark, "archive-refresh"))


def offline_site_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.offline_site_assembly(spark, tables_dir)


def file_tree_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.archive_files(spark, tables_dir, run_dir(spark, "archive-files"))


def catalog_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_dir(spark, "catalog-json")
    current = materialize(ct.catalog_upsert(Tables(spark, tables_dir).catalog_entries), f"{folder}/current")
    return cj.export_catalog_json(current, "module", f"{folder}/json", "module-catalog.json")
