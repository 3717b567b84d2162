"""Crawls in rounds, resumed crawls, the search index and link rank on small sites."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
import regex

from conftest import at, rows_of
from crawl_case import A, CAPTURES, CRAWL_HOSTS, HOME_URL, IGNORE_RULES, INVENTORY, RESPONSES, SCOPED_FROM_HOME, SITE
from sitelens.operators import rank
from sitelens.plans.crawl_graph import CrawlGraph
from sitelens.plans.crawling import RecordedNetwork, SiteCrawl, resume_crawl


@pytest.fixture(scope="module")
def site(table):
    return [table(n, r) for n, r in zip(("captures", "responses", "crawl_hosts", "ignore_rules"), (CAPTURES, RESPONSES, CRAWL_HOSTS, IGNORE_RULES), strict=True)]


REQUESTS = {
    (SITE, HOME_URL, 1, HOME_URL, 1, len(SCOPED_FROM_HOME)),
    (SITE, A + "/p1", 2, A + "/p1", 2, 3),
    (SITE, A + "/p2", 2, A + "/p2", 6, 0),
    (SITE, A + "/r1", 2, A + "/p2", 6, 0),
    (SITE, "http://A.TEST/upper", 2, "http://A.TEST/upper", None, 0),
}


def test_a_stopped_crawl_goes_on(spark, site, tmp_path):
    captures, responses, hosts, rules = site

    def crawl(name):
        folder = str(tmp_path / name)
        return SiteCrawl(RecordedNetwork(captures, responses, f"{folder}/network"), hosts, rules, folder)

    assert rows_of(crawl("whole").run()) == REQUESTS
    stopped = crawl("stopped")
    assert stopped.step()
    # A round that broke off before its requests were written.
    captures.write.parquet(str(tmp_path / "stopped" / "captures" / "2"))
    resumed = crawl("stopped")
    assert resumed.rounds == 1 and rows_of(resumed.run()) == REQUESTS
    assert rows_of(crawl("stopped").run()) == REQUESTS
    urls = {r[1:] for r in rows_of(spark.read.parquet(str(tmp_path / "stopped" / "urls")))}
    assert urls == INVENTORY
    assert all((tmp_path / "stopped" / name / "_SUCCESS").exists() for name in ("adjacency", "redirects", "errors", "ignored"))


def test_sites_without_pages_are_not_crawled(table, site, tmp_path):
    network = RecordedNetwork(table("captures", []), site[1], str(tmp_path / "network"))
    assert SiteCrawl(network, site[2], site[3], str(tmp_path)).run().count() == 0


def test_several_resumed_runs_equal_one(table, site, tmp_path):
    captures, responses, hosts, rules = site
    # An invented list saved before /p2 was first captured.
    saved = table("snapshot_urls", [(SITE, at(2), A + "/p2", "kept ", 5, A + "/x", None), (SITE, at(2), A + "/old", None, None, None, 4), (SITE, at(1), A + "/older", "", 1, "", 1)])
    none = table("snapshot_urls", [])
    one = rows_of(resume_crawl(captures, responses, hosts, rules, none, str(tmp_path / "one")))
    assert {r[1:6] for r in one} == INVENTORY and all(r[6] for r in one)
    for minute in (0, 1, 3, 9, 9):
        early = captures.filter(captures.fetched_at <= at(minute))
        last = resume_crawl(early, responses, hosts, rules, none, str(tmp_path / "several"))
    assert {r[:6] for r in rows_of(last)} == {r[:6] for r in one} and not any(r[6] for r in rows_of(last))
    got = rows_of(resume_crawl(captures, responses, hosts, rules, saved, str(tmp_path / "saved")))
    assert got == {(SITE, A + "/p2", "kept ", 5, A + "/x", 0, False), (SITE, A + "/old", None, None, None, 4, False)}


PAGES = [
    "<title>Über CAFÉ café</title><p>foo<br>bar foo&amp;bar x<!-- no -->y n² 12a_b",
    "<head><title>a</title><script>never</script></head><body>Fish &eacute;té<style>p{}</style> FISH<script>var fish</script>cat</body>",
    "<p> … !",
]


def solve(nodes: list, links: set) -> dict:
    """Rank by a dense linear system."""
    n, place = len(nodes), {u: i for i, u in enumerate(nodes)}
    spread = np.zeros((n, n))
    for p, q in links:
        spread[place[q], place[p]] = 1
    out = spread.sum(axis=0)
    spread = np.where(out > 0, spread / np.maximum(out, 1), 1 / n)
    return dict(zip(nodes, np.linalg.solve(np.eye(n) - 0.85 * spread, np.full(n, 0.15 / n)), strict=True))


def test_rank_is_near_the_dense_solution(spark, tmp_path):
    rng = np.random.default_rng(2)
    sites, rows = defaultdict(set), []
    for name, n in (("ring", 12), ("random", 40), ("alone", 1), ("dead", 5)):
        links = {(i, (i + 1) % n) for i in range(n)} if name == "ring" else {tuple(x) for x in rng.integers(0, n, (3 * n, 2)).tolist()} if name == "random" else set()
        sites[name] = {(p, q) for p, q in links if p != q}
        for i in range(n):
            targets = [str(q) for p, q in sites[name] if p == i]
            rows.append((name, str(i), targets or None, sum(q == i for _, q in sites[name]), n))
    graph = spark.createDataFrame(rows, "site string, url string, targets array<string>, inlinks long, n long")
    got = {(r["site"], r["url"]): r["rank"] for r in rank.link_rank(graph, str(tmp_path)).collect()}
    for name, links in sites.items():
        n = sum(r[0] == name for r in rows)
        for node, value in solve(list(range(n)), links).items():
            assert got[name, str(node)] == pytest.approx(value, rel=1e-3)
        assert sum(v for k, v in got.items() if k[0] == name) == pytest.approx(1)


def test_page_graph_joins_redirects_and_fragments(site, tmp_path):
    g = CrawlGraph(*site)
    got = {r["url"]: (set(r["targets"] or ()), r["inlinks"], r["n"]) for r in rank.page_graph(g.pages, g.scoped, g.inventory).collect()}
    upper = "http://A.TEST/upper"
    assert got == {
        HOME_URL: ({A + "/p1", A + "/p2", upper}, 1, 4),
        A + "/p1": ({HOME_URL, A + "/p2"}, 1, 4),
        A + "/p2": (set(), 2, 4),
        upper: (set(), 1, 4),
    }
