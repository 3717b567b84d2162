"""Catalogs scraped from invented index pages."""

from __future__ import annotations

import pytest

from conftest import at, rows_of
from sitelens.operators import catalog as ct

S = "cat.test"
B = "http://cat.test"

ARTICLES_OLD = '<ul><li><a href="/articles/article-7/">Seven</a></li><li><a href="/x">no marker</a></li></ul>'
ARTICLES_NEW = (
    "<ul><li><a href='/articles/article-7/'> Seven again </a>"
    "<ul><li><a href='article-8article-9'>Eight</a></li></ul></li></ul>"
    "<p><a href='/articles/article-10/'>not in a list item</a></p>"
)
ALPHA = '<ul class="alpha-block-list"><li><a href="/list/a">A</a></li><li><a href="/list/zz">none</a></li></ul>'
LETTER_A = (
    '<ul class="listing-diseases"><li><a href="/d/acne">  Acne </a></li><li>no link</li>'
    '<li><a href="http://cat.test/d/asthma">Asthma</a><a href="/d/other">second</a></li></ul>'
)
TOPICS = (
    '<div id="content"><ul><li class="supercollection"><a href="#">Word</a>'
    '<ul><li><a href="http://cat.test/zip/word.zip">Word basics</a></li>'
    '<li><a href="http://cat.test/zip/tr_es-word.zip">Word en español</a></li><li><a>no href</a></li></ul>'
    '<ul><li><a href="http://cat.test/zip/ignored.zip">second list</a></li></ul></li></ul></div>'
)


@pytest.fixture(scope="module")
def captures(table):
    return table(
        "captures",
        [
            (1, S, B + "/index-old", at(0), 200, ARTICLES_OLD),
            (2, S, B + "/index-new", at(1), 200, ARTICLES_NEW),
            (3, S, B + "/alpha", at(2), 200, ALPHA),
            (4, S, B + "/list/a", at(3), 200, LETTER_A),
            (5, S, B + "/topics", at(4), 200, TOPICS),
        ],
    )


def test_article_catalog_last_sighting_wins(captures):
    got = rows_of(ct.article_catalog(captures), "article_id", "url", "title", "index_url")
    assert got == {
        ("7", "/articles/article-7/", " Seven again ", B + "/index-new"),
        ("8", "article-8article-9", "Eight", B + "/index-new"),
    }


def test_pending_captures_layouts(captures, table):
    articles = ct.article_catalog(captures)
    saved = table("saved_files", [("raw/article-8.html", 10, at(0))])
    assert rows_of(ct.pending_captures(articles, saved), "article_id", "url", "path") == {
        ("7", B + "/articles/article-7/", "raw/article-7.html")
    }
    host = rows_of(ct.pending_captures(articles, saved, "host"), "article_id", "path")
    assert ("7", "cat.test/articles/article-7.html") in host
    dotted = rows_of(ct.pending_captures(articles, saved, "dotted"), "article_id", "path")
    assert ("7", "raw/html/articles.article-7..html") in dotted


def test_listing_catalog_two_levels(captures):
    assert rows_of(ct.listing_catalog(captures), "url", "title") == {
        (B + "/d/acne", "Acne"),
        (B + "/d/asthma", "Asthma"),
    }


def test_module_catalog_records(captures):
    got = rows_of(ct.module_catalog(captures), "perma_ref", "moddir", "category", "title", "lang", "zip_http_url", "type")
    assert got == {
        ("en-word-Word", "en-word", "Word", "Word basics", "en", B + "/zip/word.zip", "html"),
        ("es-word-Word", "es-word", "Word", "Word en español", "es", B + "/zip/tr_es-word.zip", "html"),
    }
    ids = rows_of(ct.module_catalog(captures), "module_id")
    assert len(ids) == 2
