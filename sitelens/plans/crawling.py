"""Crawls that run in rounds, and crawls that go on from a saved URL list."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import crawl as cr
from sitelens.operators import links as lk
from sitelens.operators import pages as pg
from sitelens.operators import responses as rs
from sitelens.plans.crawl_graph import CrawlGraph
from sitelens.plans.runs import write_relations
from sitelens.session import materialize, table_written
from sitelens.sources.tables import SCHEMAS
from sitelens.streaming.state import VersionedTable


class RecordedNetwork:
    """Answers requests from recorded captures and responses.

    A live crawl passes an object with the same methods.
    """

    def __init__(self, captures: DataFrame, responses: DataFrame, folder: str):
        self.captures = captures
        self.index = self._once(pg.parsed_pages(captures).select("site", "url", "capture_id"), f"{folder}/pages")
        current = responses.filter(F.col("method") == "HEAD").groupBy("url").agg(F.max_by(F.struct(*responses.columns), rs.answer_order()).alias("r"))
        self.answers = self._once(current.select("r.*"), f"{folder}/answers")
        self.heads = self._once(rs.head_answers(self.answers), f"{folder}/heads")

    @staticmethod
    def _once(df: DataFrame, path: str) -> DataFrame:
        return df.sparkSession.read.parquet(path) if table_written(df.sparkSession, path) else materialize(df, path)

    def seeds(self) -> DataFrame:
        """``site`` and ``url`` of the page where the crawl of each site begins."""
        return cr.seeds(self.index)

    def get(self, requests: DataFrame) -> DataFrame:
        """The captures of the pages at the requested (site, url)."""
        found = self.index.join(requests, ["site", "url"], "left_semi").select("capture_id")
        return self.captures.join(found, "capture_id", "left_semi").select(self.captures.columns)

    def follow(self, urls: DataFrame) -> DataFrame:
        """Request (site, url) rows by HEAD and follow their redirects."""
        return rs.resolve_redirects(urls, heads=self.heads)

    def responses(self, chains: DataFrame) -> DataFrame:
        """The answers to all requests that were made for ``chains``."""
        made = chains.select(F.explode(F.array(*[f"_req{i}" for i in range(1, rs.MAX_REQUESTS + 1)])).alias("url")).distinct()
        return self.answers.join(made, "url", "left_semi").select(self.answers.columns)


class SiteCrawl:
    """A crawl of many sites in rounds, kept under ``folder``.

    Each round requests all HTML pages that are linked but were not requested yet
    (the seeds at first) and stores the pages it gets, their in-scope links, and the
    answers of the link targets.  Its requests are written last and complete it, so a
    crawl that was stopped anywhere goes on with the first incomplete round.
    """

    def __init__(self, network: RecordedNetwork, crawl_hosts: DataFrame, ignore_rules: DataFrame, folder: str):
        self.spark, self.network, self.folder = crawl_hosts.sparkSession, network, folder.rstrip("/")
        self.crawl_hosts, self.ignore_rules = crawl_hosts, ignore_rules
        self.rounds = 0
        while table_written(self.spark, f"{self.folder}/requests/{self.rounds + 1}"):
            self.rounds += 1

    def _stored(self, name: str, rounds: int | None = None) -> DataFrame:
        """All rows that the rounds so far stored in the table ``name``."""
        return self.spark.read.parquet(*[f"{self.folder}/{name}/{i}" for i in range(1, (rounds or self.rounds) + 1)])

    def _wanted(self) -> DataFrame:
        """``site``, ``url`` and ``final_url`` of the next round's requests."""
        if not self.rounds:
            return self.network.seeds().select("site", "url", F.col("url").alias("final_url"))
        html = rs.url_classification(self._stored("chains")).filter(F.col("content_type") == cr.HTML).select("site", "url", F.col("real_url").alias("final_url"))
        return html.join(self._stored("requests"), ["site", "url"], "left_anti")

    def step(self) -> bool:
        """Run the next round; False if nothing was left to request."""
        number = self.rounds + 1
        wanted = materialize(self._wanted(), f"{self.folder}/wanted/{number}")
        if wanted.isEmpty():
            return False
        places = wanted.select("site", F.col("final_url").alias("url")).distinct()
        if self.rounds:
            places = places.join(self._stored("captures").select("site", "url"), ["site", "url"], "left_anti")
        got = materialize(self.network.get(places), f"{self.folder}/captures/{number}")
        edges = lk.scoped_edges(lk.canonical_edges(lk.page_links(got)), self.crawl_hosts, self.ignore_rules)
        edges = materialize(edges, f"{self.folder}/edges/{number}")
        new = edges.select("site", "url").distinct()
        if self.rounds:
            new = new.join(self._stored("chains"), ["site", "url"], "left_anti")
        chains = materialize(self.network.follow(new), f"{self.folder}/chains/{number}")
        materialize(self.network.responses(chains), f"{self.folder}/responses/{number}")
        pages = self._stored("captures", number).select("site", F.col("url").alias("final_url"), "capture_id")
        links = self._stored("edges", number).groupBy("site", F.col("page_url").alias("final_url")).agg(F.count("*").alias("links"))
        requests = wanted.join(pages, ["site", "final_url"], "left").join(links, ["site", "final_url"], "left")
        materialize(
            requests.select("site", "url", F.lit(number).alias("round"), "final_url", "capture_id", F.coalesce("links", F.lit(0)).alias("links")),
            f"{self.folder}/requests/{number}",
        )
        self.rounds = number
        return True

    def run(self) -> DataFrame:
        """Go on until no HTML page is left, save the crawl's relations under
        ``folder`` and return all requests."""
        while self.step():
            pass
        if not self.rounds:
            return self.spark.createDataFrame([], "site string, url string, round int, final_url string, capture_id long, links long")
        answers = self._stored("responses").dropDuplicates(["url", "method"])
        g = CrawlGraph(self._stored("captures"), answers, self.crawl_hosts, self.ignore_rules)
        write_relations(g.persist_to(f"{self.folder}/_shared"), self.folder)
        return self._stored("requests")


def _last_snapshots(given: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The newest URL list of each site; a stored one wins over a given one of the
    same time."""
    rows = given.select(SCHEMAS["snapshot_urls"].names).withColumn("own", F.lit(0))
    if stored is not None:
        rows = rows.unionByName(stored.withColumn("own", F.lit(1)))
    newest = rows.groupBy("site").agg(F.max(F.struct("saved_at", "own")).alias("last")).select("site", "last.*")
    return rows.join(newest, ["site", "saved_at", "own"], "left_semi").drop("own")


def resume_crawl(
    captures: DataFrame, responses: DataFrame, crawl_hosts: DataFrame, ignore_rules: DataFrame, snapshots: DataFrame, folder: str
) -> DataFrame:
    """Fold the pages captured since each site's last URL list into it.

    A page is read once, when its first capture is later than the list; its links
    add to the counts, and URLs that the list lacks come with their type, size and
    final URL.  The result is saved under ``folder`` as the list from which the next
    run with the same folder starts, dated by the newest page it has read.
    """
    log = VersionedTable(captures.sparkSession, f"{folder}/snapshots")
    number = (log.last_batch() or 0) + 1
    last = materialize(_last_snapshots(snapshots, log.current()), f"{folder}/last/{number}")
    dates = last.groupBy("site").agg(F.max("saved_at").alias("saved_at"))
    first = captures.filter(F.col("html").isNotNull()).groupBy("site", "url").agg(
        F.min_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"), F.min("fetched_at").alias("fetched_at")
    )
    dated = first.join(dates, "site", "left")
    new = materialize(dated.filter(F.col("saved_at").isNull() | (F.col("fetched_at") > F.col("saved_at"))), f"{folder}/pages/{number}")
    edges = lk.canonical_edges(lk.page_links(captures.join(new.select("capture_id"), "capture_id", "left_semi")))
    scoped = lk.scoped_edges(edges, crawl_hosts, ignore_rules)
    found = materialize(scoped.groupBy("site", "url").agg(F.sum("variants").alias("added")), f"{folder}/links/{number}")
    unknown = found.join(last, ["site", "url"], "left_anti")
    types = rs.url_classification(rs.resolve_redirects(unknown, rs.latest_responses(responses)))
    kept = last.drop("saved_at").join(found, ["site", "url"], "left").withColumn("is_new", F.lit(False))
    added = unknown.join(types, ["site", "url"]).withColumn("count", F.lit(0)).withColumn("is_new", F.lit(True))
    urls = kept.unionByName(added).withColumn("count", F.coalesce("count", F.lit(0)) + F.coalesce("added", F.lit(0))).drop("added")
    urls = materialize(urls.select("site", "url", "content_type", "content_length", "real_url", "count", "is_new"), f"{folder}/result/{number}")
    newest = dates.unionByName(new.select("site", F.col("fetched_at").alias("saved_at"))).groupBy("site").agg(F.max("saved_at").alias("saved_at"))
    log.commit(urls.drop("is_new").join(newest, "site").select(SCHEMAS["snapshot_urls"].names), number)
    return urls
