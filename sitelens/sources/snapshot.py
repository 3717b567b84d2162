"""Crawl snapshots: the five crawl relations of many sites as keyed JSON.

Each site gets ``<site>_urls.json``, ``<site>_pages.json``,
``<site>_redirects.json``, ``<site>_error_urls.json`` and
``<site>_ignored_urls.json``.  A failed page's unknown referrer is NULL in
tables and ``???`` in the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.sources.keyed_json import file_name_prefix, read_keyed_json, write_keyed_json

URL_RECORD = T.StructType(
    [
        T.StructField("content-type", T.StringType()),
        T.StructField("content-length", T.LongType()),
        T.StructField("real-url", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)
PAGE_RECORD = T.StructType(
    [T.StructField("count", T.LongType()), T.StructField("children", T.ArrayType(T.StringType()))]
)

# File suffix of each relation and whether its values are records.
RELATIONS = {
    "urls": "_urls.json",
    "adjacency": "_pages.json",
    "redirects": "_redirects.json",
    "errors": "_error_urls.json",
    "ignored": "_ignored_urls.json",
}

UNKNOWN_REFERRER = "???"


def _entries(sites: DataFrame, rows: DataFrame, suffix: str) -> DataFrame:
    """Entries of one relation plus an empty marker per site, so every site
    gets every file."""
    markers = sites.select(
        F.concat("site", F.lit(suffix)).alias("file"), F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")
    )
    return rows.unionByName(markers)


def export_crawl_snapshot(
    sites: DataFrame,
    inventory: DataFrame,
    adjacency: DataFrame,
    redirects: DataFrame,
    errors: DataFrame,
    ignored: DataFrame,
    folder: str,
) -> DataFrame:
    """Write the five relations of every site in ``sites`` under ``folder``.

    Returns the manifest ``relation, file, entries, error``.
    """
    def file(suffix):
        return F.concat("site", F.lit(suffix)).alias("file")

    urls = inventory.select(
        file(RELATIONS["urls"]),
        F.col("url").alias("key"),
        F.to_json(
            F.struct(
                F.col("content_type").alias("content-type"),
                F.col("content_length").alias("content-length"),
                F.col("real_url").alias("real-url"),
                F.col("count"),
            )
        ).alias("value"),
    )
    pages = adjacency.select(
        file(RELATIONS["adjacency"]), F.col("url").alias("key"), F.to_json(F.struct("count", "children")).alias("value")
    )
    plain = {
        "redirects": redirects.select(file(RELATIONS["redirects"]), F.col("url").alias("key"), F.col("target").alias("value")),
        "errors": errors.select(
            file(RELATIONS["errors"]), F.col("url").alias("key"), F.coalesce("referrer", F.lit(UNKNOWN_REFERRER)).alias("value")
        ),
        "ignored": ignored.select(file(RELATIONS["ignored"]), F.col("url").alias("key"), F.col("referrer").alias("value")),
    }
    sites = sites.select("site").distinct()
    manifests = [
        write_keyed_json(_entries(sites, urls, RELATIONS["urls"]), folder).withColumn("relation", F.lit("urls")),
        write_keyed_json(_entries(sites, pages, RELATIONS["adjacency"]), folder).withColumn("relation", F.lit("adjacency")),
    ]
    for name, rows in plain.items():
        manifests.append(
            write_keyed_json(_entries(sites, rows, RELATIONS[name]), folder, value_is_json=False).withColumn(
                "relation", F.lit(name)
            )
        )
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out.select("relation", "file", "entries", "error")


def import_crawl_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five relations of every snapshot under ``folder``.

    A malformed file fails the read when a relation is computed.
    """
    def load(name, value_type):
        suffix = RELATIONS[name]
        longer = tuple(s for s in RELATIONS.values() if s != suffix and s.endswith(suffix))
        entries = read_keyed_json(spark, os.path.join(folder, "*" + suffix), value_type, longer)
        return entries.select(file_name_prefix(F.col("file"), suffix).alias("site"), F.col("key").alias("url"), "value")

    urls = load("urls", URL_RECORD).filter(F.col("url").isNotNull()).select(
        "site",
        "url",
        F.col("value.`content-type`").alias("content_type"),
        F.col("value.`content-length`").alias("content_length"),
        F.col("value.`real-url`").alias("real_url"),
        F.col("value.count").alias("count"),
    )
    adjacency = load("adjacency", PAGE_RECORD).filter(F.col("url").isNotNull()).select(
        "site", "url", F.col("value.count").alias("count"), F.col("value.children").alias("children")
    )
    redirects = load("redirects", T.StringType()).filter(F.col("url").isNotNull()).select(
        "site", "url", F.col("value").alias("target")
    )
    errors = load("errors", T.StringType()).filter(F.col("url").isNotNull()).select(
        "site", "url", F.when(F.col("value") != UNKNOWN_REFERRER, F.col("value")).alias("referrer")
    )
    ignored = load("ignored", T.StringType()).filter(F.col("url").isNotNull()).select(
        "site", "url", F.col("value").alias("referrer")
    )
    return {"urls": urls, "adjacency": adjacency, "redirects": redirects, "errors": errors, "ignored": ignored}
