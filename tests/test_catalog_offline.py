"""Catalog maintenance, zip expansion and row numbering."""

from __future__ import annotations

import io
import zipfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import at, rows_of
from sitelens.functions.archives import expand_zip
from sitelens.functions.ordering import number_rows
from sitelens.operators import catalog as ct


def _record(entry_id, module_id, minute, title, zip_url="", source_url="", flag="True", category="c", moddir="m"):
    return {
        "entry_id": entry_id,
        "perma_ref": f"{moddir}-{category}",
        "module_id": module_id,
        "moddir": moddir,
        "category": category,
        "title": title,
        "lang": "en",
        "zip_http_url": zip_url,
        "source_url": source_url,
        "requires_update": flag,
        "recorded_at": at(minute),
    }


def test_upsert_newest_record_wins_and_repeats_change_nothing(table):
    records = table(
        "catalog_entries",
        [
            _record(1, "m1", 0, "old"),
            _record(2, "m1", 5, "new", zip_url="http://a.test/m1.zip"),
            _record(3, "m1", 5, "newest id"),
            _record(4, "m2", 1, "only"),
            _record(5, None, 9, "no key"),
        ],
    )
    current = rows_of(ct.catalog_upsert(records), "module_id", "entry_id", "title", "versions")
    assert current == {("m1", 3, "newest id", 3), ("m2", 4, "only", 1)}
    twice = ct.catalog_upsert(records.unionByName(records))
    assert rows_of(twice, "module_id", "entry_id", "title") == {(m, e, t) for m, e, t, _ in current}


def test_migration_is_idempotent(table):
    records = table("catalog_entries", [_record(1, "m1", 0, "t", zip_url="http://a.test/m1.zip")])
    once = ct.catalog_migration(ct.catalog_upsert(records))
    assert rows_of(once, "zip_http_url", "source_url", "requires_update") == {("", "http://a.test/m1.zip", True)}
    again = ct.catalog_migration(once.withColumn("requires_update", F.lit("True")))
    assert rows_of(again, "zip_http_url", "source_url") == rows_of(once, "zip_http_url", "source_url")


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_expand_zip_keeps_failures_as_rows():
    content = _zip({"a/index.html": b"<p>", "../escape.txt": b"x", "/abs.txt": b"y", "dir/": b""})
    rows = {r["member"]: r for r in expand_zip(content, "tree/c/m/")}
    assert rows["a/index.html"]["path"] == "tree/c/m/a/index.html" and rows["a/index.html"]["n_bytes"] == 3
    assert rows["../escape.txt"]["path"] is None and rows["../escape.txt"]["error"]
    assert rows["/abs.txt"]["path"] is None and rows["/abs.txt"]["error"]
    assert "dir/" not in rows
    truncated = expand_zip(content[: len(content) // 2], "tree/c/m/")
    assert len(truncated) == 1 and truncated[0]["member"] is None and truncated[0]["error"]
    html_page = expand_zip(b"<html>error page</html>", "tree/c/m/")
    assert html_page[0]["error"] and html_page[0]["path"] is None
    no_dest = expand_zip(content, None)
    assert all(r["path"] is None and r["error"] for r in no_dest)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 50)), min_size=1, max_size=60, unique=True))
def test_number_rows_equals_row_number(spark, rows):
    df = spark.createDataFrame(rows, "g string, k int").repartition(3)
    got = rows_of(number_rows(df, ["g"], ["k"], "n"), "g", "k", "n")
    want = rows_of(df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("k"))), "g", "k", "n")
    assert got == want


def test_catalog_enrichment_only_from_ok_head_answers(spark, table):
    from sitelens.operators.responses import latest_responses

    modules = spark.createDataFrame(
        [("s", "a-c", "http://s/a.zip"), ("s", "b-c", "http://s/b.zip"), ("s", "c-c", "http://s/c.zip")],
        "site string, perma_ref string, zip_http_url string",
    )

    def head(url, status, length, etag, modified):
        return {"url": url, "site": "s", "method": "HEAD", "status": status, "content_length": length, "etag": etag,
                "last_modified": modified, "fetched_at": at(1), "recorded_at": at(1)}

    responses = table("responses", [
        head("http://s/a.zip", 200, 1234, '"e1"', "Mon, 02 Feb 2026 10:00:00 GMT"),
        head("http://s/b.zip", 404, 10, '"e2"', None),
        head("http://s/c.zip", 200, None, None, None),
    ])
    got = rows_of(ct.catalog_enrichment(modules, latest_responses(responses)), "perma_ref", "zip_size", "zip_last_modified", "zip_etag")
    assert got == {
        ("a-c", "1234", "Mon, 02 Feb 2026 10:00:00 GMT", '"e1"'),
        ("b-c", "", "", ""),
        ("c-c", "", "", ""),
    }


def test_top_path_sections_count_trie_leaves(spark):
    from sitelens.operators import analytics as an

    urls = ["http://s/a", "http://s/a/", "http://s/a/b", "http://s/a/b?x=1", "https://s/c/d", "http://s/"]
    inventory = spark.createDataFrame([("s", u, "text/html", 1, u, 1) for u in urls],
                                      "site string, url string, content_type string, content_length long, real_url string, count long")
    got = rows_of(an.top_path_sections(inventory, 10), "section", "leaves", "rank")
    assert got == {("a", 2, 1), ("", 1, 2), ("c", 1, 3)}


def test_case_variants_ignore_lowercase_urls(spark):
    from sitelens.operators import analytics as an

    rows = [("http://s/ab", 5), ("http://s/Ab", 5), ("http://s/AB", 5), ("http://s/Cd", 7), ("http://s/cd", 8)]
    inventory = spark.createDataFrame([("s", u, "text/html", n, u, 1) for u, n in rows],
                                      "site string, url string, content_type string, content_length long, real_url string, count long")
    got = rows_of(an.case_variant_audit(inventory), "url", "url_lc", "variants", "length_differs")
    assert got == {
        ("http://s/Ab", "http://s/ab", 2, False),
        ("http://s/AB", "http://s/ab", 2, False),
        ("http://s/Cd", "http://s/cd", 1, True),
    }
