"""Rule effects, section costs, page blocks, link checks, file audits and catalog publishing."""

from __future__ import annotations

from conftest import at, rows_of
from sitelens.operators.analytics import section_copy_cost
from sitelens.operators.catalog import modules_to_publish
from sitelens.operators.links import ignore_rule_effects, scoped_edges

EDGES = "site string, page_url string, url string, variants long"
INVENTORY = "site string, url string, content_type string, content_length long, real_url string"


def test_rule_effects_equal_dropping_each_rule(spark, table):
    urls = ["http://s/a", "http://s/ab", "http://s/b", "http://off/a", "http://s/c", "mailto:x"]
    edges = spark.createDataFrame([(s, f"http://{s}/{p}", u, 1 + i) for s in ("s", "z") for p in (1, 2) for i, u in enumerate(urls)], EDGES)
    hosts = table("crawl_hosts", [("s", "s", at(0)), ("z", "s", at(0)), ("z", "off", at(0))])
    rules = [
        (1, "s", "regex", "http://s/a"), (2, None, "exact", "http://s/ab"), (3, "z", "regex", ".*/(a)$"), (4, "s", "exact", "http://s/b"), (5, "s", "exact", "http://s/b"),
        (6, None, "regex", "http://s/c"), (7, "other", "regex", ".*"), (8, "s", "regex", None), (9, None, "regex", "/c"),
    ]
    every = table("ignore_rules", [(*r, at(0)) for r in rules])
    got = {r[0]: r[1:] for r in rows_of(ignore_rule_effects(edges, hosts, every))}
    kept = scoped_edges(edges, hosts, every)
    for rule in rules:
        gained = scoped_edges(edges, hosts, table("ignore_rules", [(*r, at(0)) for r in rules if r != rule])).exceptAll(kept)
        assert got[rule[0]][1:] == (gained.select("site", "url").distinct().count(), sum(r["variants"] for r in gained.collect())), rule
    assert {k: v[0] for k, v in got.items()} == {1: 2, 2: 2, 3: 2, 4: 1, 5: 1, 6: 2, 7: 0, 8: 0, 9: 0}


def test_files_of_several_sections_belong_to_none(spark, table):
    pages = [(1, "s", "http://s/en/1", at(0), 200, "éé"), (2, "s", "http://s//en/2", at(0), 200, "a"), (3, "s", "http://s/es/1#x", at(0), 200, "b"), (4, "s", "http://s/es/1#x", at(1), 200, "later"), (5, "s", "http://s", at(0), 200, "")]
    scoped = [("s", "http://s/en/1", "u1", 1), ("s", "http://s//en/2", "u2", 1), ("s", "http://s/es/1#x", "u1", 1), ("s", "http://s/en/1", "u3", 1), ("s", "http://s/en/1", "page", 1), ("s", "http://s/en/1", "gone", 1)]
    inventory = [("s", "u1", "image/png", 10, "r1"), ("s", "u2", "image/png", 10, "r1"), ("s", "u3", "video/mp4", 5, "r3"), ("s", "page", "Text/HTML", 7, "page"), ("s", "gone", "broken-link", 0, "gone")]
    got = rows_of(section_copy_cost(table("captures", pages), spark.createDataFrame(scoped, EDGES), spark.createDataFrame(inventory, INVENTORY)))
    assert got == {("s", "en", 2, 5, 2, 15, 1, 5), ("s", "es", 1, 1, 1, 10, 0, 0), ("s", "", 1, 0, 0, 0, 0, 0)}
