"""Per-document HTML helpers and URL Column helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitelens.functions.html import extract_links, extract_text
from sitelens.functions.urls import authority, canonical_url, first_section, size_label, url_path


def test_links_hrefs_first_then_srcs_in_document_order():
    html = (
        '<html><head><link rel="stylesheet" href="/s.css"><script src="/a.js"></script></head>'
        '<body><img src="i.png"><a href="/x">x</a><p>text<a href="y?q=1#f">y</a>'
        '<video src="v.mp4"></video><a name="no-href">n</a></body></html>'
    )
    got = extract_links("http://h.test/dir/page", html)
    assert [(p, t, a, r) for p, t, a, r, _ in got] == [
        (1, "link", "href", "/s.css"),
        (2, "a", "href", "/x"),
        (3, "a", "href", "y?q=1#f"),
        (4, "script", "src", "/a.js"),
        (5, "img", "src", "i.png"),
        (6, "video", "src", "v.mp4"),
    ]
    assert got[2][4] == "http://h.test/dir/y?q=1#f"
    assert got[4][4] == "http://h.test/dir/i.png"


def test_links_skip_comments_script_text_base_and_srcset():
    html = (
        '<base href="http://other.test/"><!-- <a href="/commented"> -->'
        '<script>document.write("</p><a href=\\"/in-script\\">")</script>'
        '<p>unclosed <b>bold <a href="/real">r</a><img srcset="a.png 1x"></p>'
    )
    got = extract_links("http://h.test/", html)
    assert [(r, u) for _, _, _, r, u in got] == [("/real", "http://h.test/real")]


def test_links_decode_entities_keep_whitespace_and_tolerate_bad_urls():
    html = '<a href=" /a?x=1&amp;y=2 ">a</a><a href="http://[bad">b</a><a href="">self</a>'
    got = extract_links("http://h.test/p", html)
    assert got[0][3] == " /a?x=1&y=2 "
    assert got[1][3] == "http://[bad" and got[1][4] is None
    assert got[2][3] == "" and got[2][4] == "http://h.test/p"


def test_text_title_from_head_and_body_text_with_script():
    html = (
        "<html><head><title>  A \u00e9t\u00e9 title </title></head>"
        "<body>\r\nHello <b>world</b>\n<script>var x = 1;</script>  end  </body></html>"
    )
    title, text = extract_text(html)
    assert title == "A \u00e9t\u00e9 title"
    assert text == "Hello world var x = 1;  end"


def test_text_without_title_or_body():
    assert extract_text("") == ("", "")
    title, text = extract_text("<title>t</title>")
    assert title == "t" and text == ""


@pytest.mark.parametrize(
    "url, canon",
    [
        ("http://h.test//a///b?x=//y#frag", "http://h.test/a//b?x=//y"),
        ("HTTP://H.test:8080/A/#x", "HTTP://H.test:8080/A/"),
        ("mailto:someone@h.test", "mailto:someone@h.test"),
        ("javascript:void(0)#x", "javascript:void(0)"),
        ("http://h.test", "http://h.test"),
        ("http://h.test/%7Ea", "http://h.test/%7Ea"),
    ],
)
def test_canonical_url(spark, url, canon):
    assert spark.range(1).select(canonical_url(F.lit(url))).first()[0] == canon


@pytest.mark.parametrize(
    "url, auth, path, section",
    [
        ("http://Www.H.test:81/a/b?q#f", "Www.H.test:81", "/a/b", "a"),
        ("//cdn.h.test/x.png", None, None, ""),
        ("http://h.test?q=1", "h.test", "", ""),
        ("mailto:a@b", None, None, ""),
    ],
)
def test_url_parts(spark, url, auth, path, section):
    row = spark.range(1).select(authority(F.lit(url)), url_path(F.lit(url)), first_section(F.lit(url))).first()
    assert tuple(row) == (auth, path, section)


@pytest.mark.parametrize(
    "n, label",
    [(0, "0.00"), (999, "999"), (1000, "0.98K"), (1152, "1.12K"), (1048576, "1.00M"), (9, "9.00"), (99, "99.0"),
     (10239, "10.00K"), (1024 ** 5 * 2000, "2000P")],
)
def test_size_label(spark, n, label):
    assert spark.range(1).select(size_label(F.lit(n).cast("bigint"))).first()[0] == label


def test_links_inside_text_content_elements_are_text():
    html = (
        '<textarea><a href="/no1"></a></textarea><iframe src="/frame"><a href="/no2">x</a></iframe>'
        '<title>t <a href="/no3"></title><a href="/yes">y</a>'
    )
    got = extract_links("http://h.test/", html)
    assert [(t, r) for _, t, _, r, _ in got] == [("a", "/yes"), ("iframe", "/frame")]


def test_text_of_a_selected_element_skips_comments():
    from sitelens.functions.html import extract_text_in

    html = "<title>T</title><div class='nav'>menu</div><div class='main'>Body <!-- hidden -->\r\ntext</div>"
    assert extract_text_in(html, "div", "main") == ("T", "Body  text")
    assert extract_text_in(html, "article") == ("T", "")


def test_page_text_with_a_selector(spark):
    from conftest import at
    from sitelens.operators.links import page_text
    from sitelens.sources.tables import CAPTURES

    captures = spark.createDataFrame(
        [(1, "s", "http://s/", at(0), 200, "<title>x</title><body><p>all</p><main>only this</main></body>")], CAPTURES
    )
    assert page_text(captures).first().text == "allonly this"
    assert page_text(captures, ("main", None)).first().text == "only this"
