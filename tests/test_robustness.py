"""Hostile pages, broken archives, large numberings and odd time zones."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from sitelens.functions.archives import expand_zip
from sitelens.functions.html import extract_links, extract_text, parse_tree, serialize
from sitelens.functions.ordering import number_rows
from sitelens.operators.analytics import orphan_pages
from sitelens.streaming.jobs import merge_broken_rows, merge_daily

PAGE = "https://a.test/x"


def test_numbering_keeps_every_row_of_a_wide_table(spark):
    rows = spark.range(60_000).select((F.col("id") % 3).alias("g"), "id", F.sha2(F.col("id").cast("string"), 512).alias("wide"))
    numbered = number_rows(rows.repartition(16), ["g"], ["id"], "n")
    got = numbered.groupBy("g").agg(F.count("*"), F.min("n"), F.max("n"), F.count_distinct("n"), F.count_if(F.col("n") != F.floor(F.col("id") / 3) + 1))
    assert {tuple(r)[1:] for r in got.collect()} == {(20_000, 1, 20_000, 20_000, 0)}


@pytest.mark.parametrize(
    "value, url",
    [("/s?a=1&region=2", "/s?a=1&region=2"), ("/s?a=1&amp;b=2", "/s?a=1&b=2"), ("/s?x&copy", "/s?x©"), ("/s?a&section=3&param=4", "/s?a&section=3&param=4")],
)
def test_references_in_attributes(value, url):
    assert extract_links(PAGE, f'<a class=c href="{value}">x</a>')[0][3] == url


def test_marked_sections_are_comments():
    # A made-up broken page.
    page = '<![foo[ bar ]]><p><![CDATA[x]]><a href="/y">y</a>'
    assert [x[3] for x in extract_links(PAGE, page)] == ["/y"]
    assert extract_text(page)[1] == "y"


def test_text_only_elements_keep_tags_as_text():
    assert extract_text("<title>a <b>c</b> &amp; d</title><body><textarea><i>x</i></textarea> y") == ("a <b>c</b> & d", "<i>x</i> y")


def test_end_tags_close_only_what_is_in_scope():
    items = parse_tree("<ul><li><b>one<ul><li>two</b> three</li></ul></li><li>four</li></ul>")
    assert [x.text() for x in items.find_all("li")] == ["onetwo three", "two three", "four"]
    outer = parse_tree("<ul><li>a<ul></li><li>b</li></ul> c</li></ul>")
    assert [x.text() for x in outer.find_all("li")] == ["ab c", "b"]


def test_deep_pages_and_doctypes_are_written_back():
    page = "<!DOCTYPE html>" + "<div>" * 5000 + "x" + "</div>" * 5000
    assert serialize(parse_tree(page)) == page


def test_damaged_and_encrypted_members_become_error_rows():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("good.txt", "fine")
        archive.writestr("bad.txt", "0123456789" * 50)
    data = bytearray(buffer.getvalue())
    at = data.find(b"bad.txt") + len("bad.txt")
    data[at : at + 6] = b"\xff" * 6  # deliberately corrupted
    rows = {r["member"]: r for r in expand_zip(bytes(data), "d/")}
    assert rows["good.txt"]["data"] == b"fine" and rows["bad.txt"]["error"] and rows["bad.txt"]["path"] is None
    locked = bytearray(buffer.getvalue())
    locked[6] |= 1
    locked[locked.find(b"PK\x01\x02") + 8] |= 1
    assert "encrypted" in {r["member"]: r for r in expand_zip(bytes(locked), "d/")}["good.txt"]["error"]


def test_days_are_utc_in_any_session_zone(spark, table):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = spark.sql("select 's' site, 'u' url, timestamp_micros(1767229200000000) fetched_at, 'h' html")
        assert str(merge_daily(None, rows).first()["day"]) == "2026-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_answers_microseconds_apart_are_distinct(spark):
    rows = spark.sql("select 'u' url, 'HEAD' method, 404 status, timestamp_micros(1767229200000000 + id * 10) fetched_at from range(2)")
    assert merge_broken_rows(None, rows).count() == 2


def test_self_links_of_pages_stored_with_a_fragment_do_not_count(spark):
    pages = spark.createDataFrame([("s", "https://s/a#main", 1), ("s", "https://s/b", 1)], "site string, url string, n_captures long")
    edges = spark.createDataFrame([("s", "https://s/a#main", "https://s/a"), ("s", "https://s/a#main", "https://s/b")], "site string, page_url string, url string")
    assert [r["url"] for r in orphan_pages(pages, edges).collect()] == ["https://s/a#main"]
