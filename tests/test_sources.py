"""Keyed JSON files, file trees, HTML folders and catalog files."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T

from conftest import rows_of
from sitelens.sources.keyed_json import read_keyed_json, write_keyed_json
from sitelens.sources.snapshot import import_crawl_snapshot


def test_keyed_json_round_trip_keeps_case_unicode_and_empty_files(spark, tmp_path):
    entries = spark.createDataFrame(
        [
            ("s_urls.json", "http://a.test/A", '{"n": 1}'),
            ("s_urls.json", "http://a.test/a", '{"n": 2}'),
            ("s_urls.json", "http://a.test/été", '{"n": 3}'),
            ("empty_urls.json", None, None),
        ],
        "file string, key string, value string",
    )
    manifest = rows_of(write_keyed_json(entries, str(tmp_path)), "file", "entries", "error")
    assert manifest == {("s_urls.json", 3, None), ("empty_urls.json", 0, None)}
    text = (tmp_path / "s_urls.json").read_text(encoding="utf-8")
    assert "été" in text and text.startswith('{\n  "http://a.test/A": {\n    "n": 1\n  }')
    assert json.loads((tmp_path / "empty_urls.json").read_text()) == {}
    back = read_keyed_json(spark, str(tmp_path / "*.json"), T.StructType([T.StructField("n", T.LongType())]))
    assert rows_of(back.filter("key is not null"), "file", "key", "value") == {
        ("s_urls.json", "http://a.test/A", (1,)),
        ("s_urls.json", "http://a.test/a", (2,)),
        ("s_urls.json", "http://a.test/été", (3,)),
    }


def test_keyed_json_rejects_a_malformed_file(spark, tmp_path):
    (tmp_path / "x_redirects.json").write_text('{"a": "b",')
    with pytest.raises(Exception):
        import_crawl_snapshot(spark, str(tmp_path))["redirects"].collect()


def test_snapshot_reader_keeps_relations_apart(spark, tmp_path):
    (tmp_path / "s_urls.json").write_text(
        json.dumps({"http://s/x": {"content-type": "text/html", "content-length": 5, "real-url": "http://s/x", "count": 2}})
    )
    (tmp_path / "s_error_urls.json").write_text(json.dumps({"http://s/bad": "???"}))
    (tmp_path / "s_ignored_urls.json").write_text(json.dumps({"mailto:x": "http://s/x"}))
    (tmp_path / "s_pages.json").write_text(json.dumps({"http://s/x": {"count": 1, "children": []}}))
    (tmp_path / "s_redirects.json").write_text("{}")
    rel = import_crawl_snapshot(spark, str(tmp_path))
    assert rows_of(rel["urls"]) == {("s", "http://s/x", "text/html", 5, "http://s/x", 2)}
    assert rows_of(rel["errors"]) == {("s", "http://s/bad", None)}
    assert rows_of(rel["ignored"]) == {("s", "mailto:x", "http://s/x")}
    assert rows_of(rel["adjacency"]) == {("s", "http://s/x", 1, ())}
    assert rel["redirects"].count() == 0
