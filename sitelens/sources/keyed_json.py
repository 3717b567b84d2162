"""Keyed JSON files: one JSON object per file, keys sorted, indent 2.

This is the exchange format of crawl snapshots and catalogs: for example one
``<site>_urls.json`` object per site, mapping each URL to its record.

Writing: rows ``(file, key, value)`` are hash-partitioned by file and sorted by
key, and each task streams its files out one entry at a time, so no file is
ever held whole in memory.  Files are written under a temporary name and
renamed into place.  Reading: each file is one whole-text row parsed with an
explicit map type in FAILFAST mode, so a malformed file fails the job instead
of silently becoming NULL.
"""

from __future__ import annotations

import json
import os
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.files import mounted_root, safe_target

MANIFEST = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("entries", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


class _FileStream:
    def __init__(self, folder: str, rel: str):
        self.rel = rel
        self.target = safe_target(folder, rel)
        self.entries = 0
        self.fh = None
        if self.target is not None:
            os.makedirs(os.path.dirname(self.target), exist_ok=True)
            self.tmp = f"{self.target}.part-{uuid.uuid4().hex}"
            self.fh = open(self.tmp, "w", encoding="utf-8")
            self.fh.write("{")

    def add(self, key: str, value_text: str) -> None:
        if self.fh is None:
            return
        self.fh.write(",\n  " if self.entries else "\n  ")
        self.fh.write(json.dumps(key, ensure_ascii=False))
        self.fh.write(": ")
        self.fh.write(value_text.replace("\n", "\n  "))
        self.entries += 1

    def close(self) -> dict:
        if self.fh is None:
            return {"file": self.rel, "entries": 0, "error": "file name escapes the output folder"}
        self.fh.write("\n}" if self.entries else "}")
        self.fh.close()
        os.replace(self.tmp, self.target)
        return {"file": self.rel, "entries": self.entries, "error": None}


def _pretty(value: str | None, value_is_json: bool) -> str:
    obj = json.loads(value) if (value_is_json and value is not None) else value
    return json.dumps(obj, indent=2, sort_keys=True, ensure_ascii=False)


def write_keyed_json(entries: DataFrame, folder: str, value_is_json: bool = True) -> DataFrame:
    """Write rows ``file, key, value`` as keyed JSON object files.

    ``value`` is JSON text (``to_json`` of a struct) or, with
    ``value_is_json=False``, a plain string.  A row with a NULL key only makes
    sure its file exists, so empty relations are written as ``{}``.  Returns a
    manifest of ``file, entries, error``; the files are written when it is
    computed.
    """
    folder = mounted_root(folder)
    ordered = entries.select("file", "key", "value").repartition("file").sortWithinPartitions("file", "key")
    out_schema = pa.schema([("file", pa.string()), ("entries", pa.int64()), ("error", pa.string())])

    def run(batches):
        current: _FileStream | None = None
        done = []
        for batch in batches:
            for rel, key, value in zip(
                batch.column("file").to_pylist(), batch.column("key").to_pylist(), batch.column("value").to_pylist()
            ):
                if current is None or current.rel != rel:
                    if current is not None:
                        done.append(current.close())
                    current = _FileStream(folder, rel)
                if key is not None:
                    current.add(key, _pretty(value, value_is_json))
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=out_schema)
                done = []
        if current is not None:
            done.append(current.close())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=out_schema)

    return ordered.mapInArrow(run, MANIFEST)


def read_keyed_json(
    spark: SparkSession, paths: str | list[str], value_type: T.DataType, exclude_suffixes: tuple[str, ...] = ()
) -> DataFrame:
    """Entries of keyed JSON files: ``file`` (base name), ``key``, ``value``.

    Files whose names end with one of ``exclude_suffixes`` are skipped before
    parsing (a glob for ``*_urls.json`` also matches ``*_error_urls.json``).
    A file that is not one JSON object of the expected shape fails the read.
    """
    texts = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("_text")
    )
    for suffix in exclude_suffixes:
        texts = texts.filter(~F.col("file").endswith(suffix))
    parsed = texts.select(
        "file", F.from_json("_text", T.MapType(T.StringType(), value_type), {"mode": "FAILFAST"}).alias("_m")
    )
    return parsed.select("file", F.explode_outer("_m").alias("key", "value"))


def file_name_prefix(file: Column, suffix: str) -> Column:
    """The part of a file name before ``suffix`` (for example the site)."""
    return F.regexp_replace(file, _re_escape(suffix) + "$", "")


def _re_escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)
