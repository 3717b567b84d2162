"""Physical plan shapes: no pairing of all rows, no Python in the reports,
and column pruning at the page scan."""

from __future__ import annotations

import os

import pytest

from sitelens import jobs
from sitelens.operators import analytics as an
from sitelens.plans.crawl_graph import CrawlGraph


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "content_type_rollup", "broken_links", "top_path_sections", "page_weight", "external_link_hosts",
    "catalog_upsert", "archive_refresh_plan", "stale_archives", "recapture_changes", "catalog_change_log",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_nested_loop(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


def test_reports_over_a_stored_graph_run_without_python(spark, data_root, tmp_path):
    g = CrawlGraph.from_dir(spark, os.path.join(data_root, "sf0.001"), persist=False).persist_to(str(tmp_path))
    g.inventory.count()
    g.adjacency.count()
    for df in [
        an.content_type_rollup(g.inventory),
        an.section_size_rollup(g.inventory),
        an.broken_links_by_page(g.adjacency, g.inventory),
        an.top_path_sections(g.inventory),
    ]:
        plan = plan_of(df)
        assert "ArrowEvalPython" not in plan and "MapInArrow" not in plan and "BatchEvalPython" not in plan


def test_page_parse_reads_only_needed_columns(spark, data_root):
    g = CrawlGraph.from_dir(spark, os.path.join(data_root, "sf0.001"), persist=False)
    plan = plan_of(g.link_lists)
    assert "PushedFilters: [IsNotNull(html)]" in plan
    assert "status" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_counting_broken_links_reads_no_edges_and_captures_once(spark, data_root, tmp_path):
    g = CrawlGraph.from_dir(spark, os.path.join(data_root, "sf0.001"), persist=False).persist_to(str(tmp_path))
    plan = plan_of(g.broken.groupBy("site").count())
    assert "page_url" not in plan
    assert plan.count("html:string") == 1


def test_reopened_graph_reads_written_relations(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    first = CrawlGraph.from_dir(spark, tables, persist=False).persist_to(str(tmp_path))
    expected = sorted(first.inventory.collect())
    again = CrawlGraph.reopen(spark, tables, str(tmp_path))
    plan = plan_of(again.inventory)
    assert "MapInArrow" not in plan and "ArrowEvalPython" not in plan
    assert sorted(again.inventory.collect()) == expected
    assert again.adjacency.count() == first.adjacency.count()
