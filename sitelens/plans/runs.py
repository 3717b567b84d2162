"""Whole jobs: each chains operators end to end and writes its tables.

Every job takes its inputs as DataFrames (or a folder of input tables) and an
output folder, writes its results there as Parquet tables or file trees, and
returns a scan of its main result.  Relations that several later stages read
are written once under the output folder, which cuts lineage and makes a lost
executor cost only the stage it was running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import analytics as an
from sitelens.operators import catalog as ct
from sitelens.operators import offline as of
from sitelens.operators import responses as rs
from sitelens.operators import validate as va
from sitelens.plans.crawl_graph import CrawlGraph
from sitelens.plans.saved_copies import media_work_list
from sitelens.session import materialize
from sitelens.streaming.state import VersionedTable, upsert
from sitelens.sources.catalog_json import replace_catalog_table
from sitelens.sources.files import write_file_tree
from sitelens.sources.snapshot import export_crawl_snapshot
from sitelens.sources.tables import Tables


def _write(df: DataFrame, folder: str, name: str) -> DataFrame:
    return materialize(df, os.path.join(folder, name))


# Crawl ------------------------------------------------------------------------


def write_relations(g: CrawlGraph, out: str) -> DataFrame:
    """Write the five relations of a crawl graph under ``out``; returns the
    inventory (``urls``)."""
    inventory = _write(g.inventory, out, "urls")
    _write(g.adjacency, out, "adjacency")
    _write(g.redirects.filter(F.col("hops") > 0), out, "redirects")
    _write(g.broken, out, "errors")
    _write(g.ignored, out, "ignored")
    return inventory


def build_crawl_graph(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The whole crawl job.

    Reads captures, responses, crawl hosts and ignore rules with explicit
    schemas and writes the URL inventory (``urls``), page adjacency
    (``adjacency``), resolved redirects (``redirects``), broken links
    (``errors``) and rejected links (``ignored``) under ``out``.  Returns
    the inventory.
    """
    g = CrawlGraph.from_dir(spark, tables_dir, persist=False).persist_to(os.path.join(out, "_shared"))
    return write_relations(g, out)


def site_summary(g: CrawlGraph) -> DataFrame:
    """One health row per site with at least one capture."""
    sites = g.captures.select("site").distinct()
    inv = g.inventory.groupBy("site").agg(
        F.count(F.lit(1)).alias("urls"),
        F.sum("content_length").alias("bytes"),
        F.count_if(F.col("content_type") == "text/html").alias("html_urls"),
        F.count_if(F.col("content_type") == "broken-link").alias("broken_urls"),
        F.count_if(F.col("real_url") != F.col("url")).alias("redirected_urls"),
    )
    cov = an.coverage_audit(g.inventory, g.pages, g.known).groupBy("site").agg(
        F.count(F.lit(1)).alias("not_parsed"), F.count_if("not_known").alias("not_known")
    )
    err = g.broken.groupBy("site").agg(F.count(F.lit(1)).alias("error_rows"))
    parsed = g.page_index.groupBy("site").agg(F.count(F.lit(1)).alias("parsed_pages"))
    out = sites.join(parsed, "site", "left").join(inv, "site", "left").join(cov, "site", "left").join(err, "site", "left")
    counts = ["parsed_pages", "urls", "bytes", "html_urls", "broken_urls", "redirected_urls", "not_parsed", "not_known", "error_rows"]
    return out.select("site", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def crawl_site_summary(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The whole analysis job: writes and returns the per-site summary."""
    g = CrawlGraph.from_dir(spark, tables_dir, persist=False).persist_to(os.path.join(out, "_shared"))
    return _write(site_summary(g), out, "site_summary")


def crawl_snapshot_export(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the five crawl relations of every site as keyed JSON files under
    ``out``; returns the manifest."""
    g = CrawlGraph.from_dir(spark, tables_dir, persist=False).persist_to(os.path.join(out, "_shared"))
    sites = g.captures.select("site").distinct()
    redirects = g.redirects.filter(F.col("hops") > 0)
    manifest = export_crawl_snapshot(sites, g.inventory, g.adjacency, redirects, g.broken, g.ignored, os.path.join(out, "json"))
    return _write(manifest, out, "manifest")


# Offline copies ---------------------------------------------------------------


def offline_article_copy(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The whole offline-copy job for article sites.

    Article catalog, pending pages (not yet saved), media plan, simplified
    pages with localised media links, written under ``out/site`` as
    ``<site>/raw/article-<id>.html``.  All sites share one ``media`` folder
    beside theirs; ``media_plan`` names each file in it, and every localised
    link leads to one of those.  Pages with too few content blocks are kept in
    the manifest with their error.  Returns the manifest of written pages.
    """
    t = Tables(spark, tables_dir)
    g = CrawlGraph(t.captures, t.responses, t.crawl_hosts, t.ignore_rules).persist_to(os.path.join(out, "_shared"))
    articles = _write(ct.article_catalog(t.captures), out, "articles")
    pending = ct.pending_captures(articles, t.saved_files, "article")
    _write(media_work_list(g.inventory, t.saved_files), out, "media_plan")
    html = of.parsed_page_html(t.captures).join(pending.select("site", "url", "path"), ["site", "url"])
    # Written once: both the pages to localize and the error rows read it.
    simple = _write(of.simplified_pages(html), out, "simplified")
    ok = simple.filter(F.col("error").isNull())
    media = of.local_media_map(g.scoped, g.inventory, link_prefix="../../")
    local = of.localized_media_links(ok, media, crawl_hosts=t.crawl_hosts)
    files = local.join(pending.select("site", "url", "path"), ["site", "url"]).select(
        F.concat_ws("/", "site", "path").alias("path"), F.col("html").alias("content")
    )
    written = write_file_tree(files, os.path.join(out, "site"))
    failed = simple.filter(F.col("error").isNotNull()).join(pending.select("site", "url", "path"), ["site", "url"]).select(
        F.concat_ws("/", "site", "path").alias("path"),
        F.lit(None).cast("bigint").alias("n_bytes"),
        F.lit(False).alias("written"),
        "error",
    )
    return _write(written.unionByName(failed), out, "manifest")


def module_archive_refresh(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """The whole archive job.

    Current catalog (upsert), migration, refresh plan, expansion of the
    archives to refresh, overlay of the expanded sets (a later fetch wins),
    renaming and link rewriting, written under ``out/site``.  Returns the
    manifest, including one row per expansion error.
    """
    t = Tables(spark, tables_dir)
    current = _write(ct.catalog_upsert(t.catalog_entries), out, "catalog")
    _write(ct.catalog_migration(current), out, "catalog_migrated")
    plan = _write(ct.archive_refresh_plan(current, t.saved_files), out, "refresh_plan")
    expanded = _write(of.expand_archives(t.archives, plan), out, "expanded")
    fetched = t.archives.select("archive_url", "fetched_at")
    layered = (
        expanded.filter(F.col("error").isNull())
        .join(fetched, "archive_url")
        .select("path", "content", F.unix_micros("fetched_at").alias("layer"))
    )
    site = of.assemble_offline_site(layered)
    written = write_file_tree(site, os.path.join(out, "site"))
    errors = expanded.filter(F.col("error").isNotNull()).select(
        F.coalesce("path", "archive_url").alias("path"),
        F.lit(None).cast("bigint").alias("n_bytes"),
        F.lit(False).alias("written"),
        F.concat_ws(": ", "member", "error").alias("error"),
    )
    return _write(written.unionByName(errors), out, "manifest")


def offline_site_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled offline site files (``path, content``) from the archives due
    for expansion, a later fetch overriding an earlier one."""
    t = Tables(spark, tables_dir)
    plan = ct.archive_refresh_plan(ct.catalog_upsert(t.catalog_entries), t.saved_files)
    expanded = of.expand_archives(t.archives, plan).filter(F.col("error").isNull())
    layered = expanded.join(t.archives.select("archive_url", "fetched_at"), "archive_url").select(
        "path", "content", F.unix_micros("fetched_at").alias("layer")
    )
    return of.assemble_offline_site(layered)


def archive_files(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write every fetched archive as ``zip-files/<name>`` under ``out``;
    returns the manifest."""
    archives = Tables(spark, tables_dir).archives
    files = archives.select(
        F.concat(F.lit("zip-files/"), F.substring_index("archive_url", "/", -1)).alias("path"), "content"
    )
    return write_file_tree(files, out)


def current_responses_table(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write the current answer per (url, method) as a table."""
    return _write(rs.latest_responses(Tables(spark, tables_dir).responses), out, "current_responses")


# Ingest validation --------------------------------------------------------------


def ingest_captures(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Validate raw captures (read with their explicit schema): valid rows go
    whole to the clean table ``out/clean``, invalid rows with their reason to
    ``out/quarantine``.  Returns the check of each capture."""
    t = Tables(spark, tables_dir)
    checked = _write(va.validate_captures(t.captures, t.crawl_hosts), out, "checked")
    rows = t.captures.join(checked.select("capture_id", "valid", "reason"), "capture_id")
    _write(rows.filter("valid").drop("valid", "reason"), out, "clean")
    _write(rows.filter(~F.col("valid")).drop("valid"), out, "quarantine")
    return checked


def ingest_catalog_records(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Validate raw catalog records: valid ones to ``out/clean``, invalid ones
    with their reason to ``out/quarantine``.  Returns the checks."""
    checked = _write(ct.validate_catalog_records(Tables(spark, tables_dir).catalog_entries), out, "checked")
    _write(checked.filter("valid").drop("valid", "reason"), out, "clean")
    _write(checked.filter(~F.col("valid")).drop("valid"), out, "quarantine")
    return checked.select("entry_id", "perma_ref", "valid", "reason")


# Stored catalog -------------------------------------------------------------------


def upsert_catalog(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Merge the scraped record versions into the stored record log under
    ``out/records`` (each entry id once; every run adds a committed version),
    then write the replaced current catalog to ``out/catalog`` and return
    it.  Running it again with the same records changes nothing."""
    log = VersionedTable(spark, os.path.join(out, "records"))
    run = (log.last_batch() or 0) + 1
    upsert(log, run, lambda stored: ct.merge_records(stored, Tables(spark, tables_dir).catalog_entries))
    return _write(ct.catalog_upsert(log.current()), out, "catalog")


def migrate_catalog(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Upsert the catalog, then write the migrated catalog back as the table
    ``out/catalog_migrated`` and return it."""
    current = upsert_catalog(spark, tables_dir, out)
    return _write(ct.catalog_migration(current), out, "catalog_migrated")


def publish_catalog(spark: SparkSession, tables_dir: str, table: str, out: str) -> DataFrame:
    """Scan the topic pages for modules, compare their archives with the stored
    catalog (``modules_to_publish``) and replace ``table`` with the result.

    The old table stays until all rows are computed.  ``out`` should be new for each run.
    """
    t = Tables(spark, tables_dir)
    modules = ct.modules_to_publish(ct.module_catalog(t.captures), rs.latest_responses(t.responses), ct.catalog_upsert(t.catalog_entries))
    replace_catalog_table(_write(modules, out, "modules"), table, os.path.join(out, "published"))
    return spark.table(table)


# Archives ---------------------------------------------------------------------------


def expand_planned_archives(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Expand the archives the refresh plan marks for expansion, write every
    member file under ``out/site/<dest_dir>``, and return one row per member
    or failure (every error row kept)."""
    t = Tables(spark, tables_dir)
    plan = ct.archive_refresh_plan(ct.catalog_upsert(t.catalog_entries), t.saved_files)
    expanded = _write(of.expand_archives(t.archives, plan), out, "expanded")
    manifest = write_file_tree(expanded.filter(F.col("path").isNotNull()).select("path", "content"), os.path.join(out, "site"))
    failed = manifest.filter(F.col("error").isNotNull()).count()
    if failed:
        raise RuntimeError(f"{failed} member files could not be written")
    return expanded.drop("content")
