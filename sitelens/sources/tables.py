"""Explicit schemas of the input tables and a loader that applies them.

Schemas are never inferred: every job reads its inputs with the types below,
so a column that changes type upstream fails at read time instead of silently
producing other results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("etag", T.StringType()),
        T.StructField("last_modified", T.StringType()),
        T.StructField("final_url", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

CRAWL_HOSTS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("netloc", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

IGNORE_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("site", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Text fields of a module catalog record, in their stored order.
CATALOG_TEXT_FIELDS = [
    "perma_ref",
    "module_id",
    "moddir",
    "category",
    "title",
    "lang",
    "zip_http_url",
    "zip_size",
    "zip_last_modified",
    "zip_etag",
    "age_range",
    "is_hidden",
    "version",
    "ksize",
    "type",
    "file_count",
    "rating",
    "zip_ftp_url",
    "prereq_id",
    "logo_url",
    "description",
    "index_mod_sample_url",
    "source_url",
    "rsync_url",
    "prereq_note",
    "requires_update",
]

CATALOG_ENTRIES = T.StructType(
    [T.StructField("entry_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in CATALOG_TEXT_FIELDS]
    + [T.StructField("recorded_at", T.TimestampType())]
)

SAVED_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

ARCHIVES = T.StructType(
    [
        T.StructField("archive_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SNAPSHOT_URLS = T.StructType(
    [
        T.StructField("site", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("real_url", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)

SCHEMAS = {
    "captures": CAPTURES,
    "responses": RESPONSES,
    "crawl_hosts": CRAWL_HOSTS,
    "ignore_rules": IGNORE_RULES,
    "catalog_entries": CATALOG_ENTRIES,
    "saved_files": SAVED_FILES,
    "archives": ARCHIVES,
    "snapshot_urls": SNAPSHOT_URLS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the input tables of one folder, by attribute name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
