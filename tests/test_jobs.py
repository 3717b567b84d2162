"""Whole jobs write the tables and files they promise."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of
from sitelens.plans import runs


def test_capture_ingest_writes_clean_and_quarantine(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    checked = runs.ingest_captures(spark, tables, str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    captures = spark.read.parquet(os.path.join(tables, "captures.parquet"))
    assert clean.count() + quarantine.count() == captures.count()
    assert clean.count() == checked.filter("valid").count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0
    assert set(clean.columns) == set(captures.columns)


def test_catalog_upsert_reruns_change_nothing(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    first = rows_of(runs.upsert_catalog(spark, tables, str(tmp_path)))
    second = rows_of(runs.upsert_catalog(spark, tables, str(tmp_path)))
    assert first == second
    migrated = runs.migrate_catalog(spark, tables, str(tmp_path))
    assert migrated.filter(F.col("zip_http_url") != "").count() == 0


def test_archive_expansion_writes_member_files(spark, data_root, tmp_path):
    rows = runs.expand_planned_archives(spark, os.path.join(data_root, "sf0.01"), str(tmp_path)).collect()
    written = [r for r in rows if r.path is not None]
    assert written
    for r in written:
        assert os.path.getsize(tmp_path / "site" / r.path) == r.n_bytes


def test_crawl_graph_build_writes_the_five_relations(spark, data_root, tmp_path):
    from sitelens.plans.crawl_graph import CrawlGraph
    from sitelens.sources.snapshot import import_crawl_snapshot

    tables = os.path.join(data_root, "sf0.001")
    inventory = runs.build_crawl_graph(spark, tables, str(tmp_path / "build"))
    g = CrawlGraph.reopen(spark, tables, str(tmp_path / "build" / "_shared"))
    assert rows_of(inventory) == rows_of(g.inventory)
    for name, rel in [("adjacency", g.adjacency), ("errors", g.broken), ("ignored", g.ignored)]:
        assert rows_of(spark.read.parquet(str(tmp_path / "build" / name))) == rows_of(rel.select(*rel.columns))
    redirects = spark.read.parquet(str(tmp_path / "build" / "redirects"))
    assert redirects.filter("hops = 0").count() == 0 and redirects.count() > 0
    manifest = runs.crawl_snapshot_export(spark, tables, str(tmp_path / "snap"))
    assert manifest.filter(F.col("error").isNotNull()).count() == 0
    back = import_crawl_snapshot(spark, str(tmp_path / "snap" / "json"))
    assert rows_of(back["urls"]) == rows_of(inventory)
    assert rows_of(back["errors"]) == rows_of(g.broken)


def test_command_line_writes_a_report(spark, data_root, tmp_path, capsys):
    from sitelens.__main__ import main, reports

    assert "content_type_rollup" in reports() and "crawl_frontier" in reports()
    assert main(["--list"]) == 0 and "url_inventory" in capsys.readouterr().out
    out = str(tmp_path / "rollup")
    assert main(["content_type_rollup", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
