"""Properties of the link graph and the size report over real tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of
from sitelens.operators import analytics as an
from sitelens.plans.crawl_graph import CrawlGraph
from sitelens.sources.tables import Tables


def test_results_do_not_depend_on_partitioning(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "odd"))
    one = CrawlGraph(t.captures.coalesce(1), t.responses.coalesce(1), t.crawl_hosts, t.ignore_rules)
    many = CrawlGraph(t.captures.repartition(7), t.responses.repartition(5, "url"), t.crawl_hosts, t.ignore_rules)
    one.persist_to(str(tmp_path / "one"))
    many.persist_to(str(tmp_path / "many"))
    assert rows_of(one.inventory) == rows_of(many.inventory)
    assert rows_of(one.adjacency) == rows_of(many.adjacency)
    assert rows_of(one.broken) == rows_of(many.broken)


def test_type_rows_sum_to_the_site_total(spark, data_root):
    g = CrawlGraph.from_dir(spark, os.path.join(data_root, "sf0.001"))
    rollup = an.content_type_rollup(g.inventory)
    parts = rollup.filter(~F.col("is_total")).groupBy("site").agg(F.sum("count").alias("n"), F.sum("bytes").alias("b"))
    totals = rollup.filter("is_total").select("site", F.col("count").alias("n"), F.col("bytes").alias("b"))
    assert rows_of(parts) == rows_of(totals)
    assert totals.count() == g.inventory.select("site").distinct().count()
