"""The crawl graph of one set of input tables, built lazily and shared.

``CrawlGraph`` wires the link-graph operators together: parsed pages, link
occurrences, canonical and in-scope edges, current responses, redirect
resolution, URL classification, inventory and adjacency.  Each relation is
built on first use and reused by every later one, so a report that needs the
inventory and the adjacency parses the corpus once.  ``persist_to`` turns the
shared relations into written tables, which whole jobs use to cut lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import analytics as an
from sitelens.operators import crawl as cr
from sitelens.operators import inventory as inv
from sitelens.operators import links as lk
from sitelens.operators import pages as pg
from sitelens.operators import responses as rs
from sitelens.operators import tree as tr
from sitelens.session import materialize, run_dir, table_written
from sitelens.sources.tables import Tables


# Relations written once per graph when it persists.
SHARED = ["link_lists", "edges", "scoped", "heads", "resolved", "inventory", "adjacency", "expansion"]


class CrawlGraph:
    """Lazily built crawl relations over ``captures``, ``responses``,
    ``crawl_hosts`` and ``ignore_rules``."""

    def __init__(
        self,
        captures: DataFrame,
        responses: DataFrame | None = None,
        crawl_hosts: DataFrame | None = None,
        ignore_rules: DataFrame | None = None,
    ):
        self.captures = captures
        self.responses = responses
        self.crawl_hosts = crawl_hosts
        self.ignore_rules = ignore_rules
        self._built: dict[str, DataFrame] = {}
        self._store: str | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str, persist: bool = True) -> "CrawlGraph":
        """The graph of the tables in ``tables_dir``.

        With ``persist`` (the default) the shared relations are written once
        under a fresh run folder of the session's work folder, so reports
        that read the inventory or the adjacency several times parse the
        corpus and follow redirects only once.
        """
        t = Tables(spark, tables_dir)
        g = cls(t.captures, t.responses, t.crawl_hosts, t.ignore_rules)
        return g.persist_to(run_dir(spark, "crawl-graph")) if persist else g

    @classmethod
    def reopen(cls, spark: SparkSession, tables_dir: str, folder: str) -> "CrawlGraph":
        """The graph of ``tables_dir`` whose shared relations were written
        under ``folder`` by an earlier run (``persist_to``).

        Completed relations are read back instead of rebuilt, so reports run
        after a nightly build parse nothing; missing ones are built and
        written there.  The caller vouches that the tables did not change.
        """
        g = cls.from_dir(spark, tables_dir, persist=False).persist_to(folder)
        for name in SHARED:
            path = os.path.join(folder, name)
            if table_written(spark, path):
                g._built[name] = spark.read.parquet(path)
        return g

    def persist_to(self, folder: str) -> "CrawlGraph":
        """Write shared relations under ``folder`` when first built."""
        self._store = folder
        return self

    def _get(self, name: str, build, shared: bool = False) -> DataFrame:
        if name not in self._built:
            df = build()
            if shared and self._store is not None:
                df = materialize(df, os.path.join(self._store, name))
            self._built[name] = df
        return self._built[name]

    # Pages and links -------------------------------------------------
    @property
    def link_lists(self) -> DataFrame:
        return self._get("link_lists", lambda: lk.page_link_lists(self.captures), shared=True)

    @property
    def pages(self) -> DataFrame:
        """Parsed pages: ``site, url, capture_id, n_captures``."""
        return self._get("pages", lambda: self.link_lists.drop("payload"))

    @property
    def links(self) -> DataFrame:
        return self._get("links", lambda: lk.explode_links(self.link_lists))

    @property
    def edges(self) -> DataFrame:
        return self._get("edges", lambda: lk.canonical_edges(self.links), shared=True)

    @property
    def scoped(self) -> DataFrame:
        return self._get("scoped", lambda: lk.scoped_edges(self.edges, self.crawl_hosts, self.ignore_rules), shared=True)

    @property
    def ignored(self) -> DataFrame:
        return self._get("ignored", lambda: lk.ignored_links(self.edges, self.crawl_hosts, self.ignore_rules))

    # Responses -------------------------------------------------------
    @property
    def current(self) -> DataFrame:
        return self._get("current", lambda: rs.latest_responses(self.responses))

    @property
    def heads(self) -> DataFrame:
        """Current HEAD answers with resolved redirect targets."""
        return self._get("heads", lambda: rs.head_answers(self.current), shared=True)

    @property
    def resolved(self) -> DataFrame:
        return self._get("resolved", lambda: rs.resolve_redirects(self.scoped, heads=self.heads), shared=True)

    @property
    def redirects(self) -> DataFrame:
        return self._get("redirects", lambda: rs.redirect_resolution(self.resolved))

    @property
    def classified(self) -> DataFrame:
        return self._get("classified", lambda: rs.url_classification(self.resolved))

    # Inventory -------------------------------------------------------
    @property
    def inventory(self) -> DataFrame:
        return self._get("inventory", lambda: inv.url_inventory(self.scoped, self.classified), shared=True)

    @property
    def adjacency(self) -> DataFrame:
        return self._get("adjacency", lambda: inv.page_adjacency(self.pages, self.scoped), shared=True)

    @property
    def broken(self) -> DataFrame:
        return self._get("broken", lambda: inv.broken_links(self.inventory, self.scoped, self.captures))

    @property
    def known(self) -> DataFrame:
        return self._get("known", lambda: inv.known_urls(self.adjacency))

    @property
    def page_index(self) -> DataFrame:
        """Parsed pages without parsing any HTML."""
        return self._get("page_index", lambda: pg.parsed_pages(self.captures))

    # Traversal and trees ---------------------------------------------
    @property
    def seeds(self) -> DataFrame:
        return self._get("seeds", lambda: cr.seeds(self.pages))

    @property
    def expansion(self) -> DataFrame:
        return self._get("expansion", lambda: cr.expansion_edges(self.seeds, self.inventory, self.adjacency), shared=True)

    @property
    def reached(self) -> DataFrame:
        """Breadth-first closure without limit: site, url, depth, parent_url, key, ancestors."""
        stored = self.expansion if self._store is not None else None
        return self._get("reached", lambda: cr.reachable(self.pages, self.inventory, self.adjacency, expansion=stored))

    @property
    def nav(self) -> DataFrame:
        return self._get("nav", lambda: an.global_nav_links(self.inventory, self.pages))

    @property
    def tree(self) -> DataFrame:
        return self._get("tree", lambda: tr.site_tree(self.reached, self.expansion, self.inventory))
