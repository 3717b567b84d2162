"""Parsed pages: one capture per (site, url), parsed once on executors.

A URL may be captured several times; only its first capture with HTML (least
``fetched_at``, then least ``capture_id``) is parsed into the link graph.
Every capture with HTML goes through the parser where it lies, and only the
small extracted payload is shuffled to pick the first capture per URL.  Raw
HTML, by far the largest column, therefore never crosses the network.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from sitelens.functions.batches import small_batches


def spread(df: DataFrame) -> DataFrame:
    """Spread a small table over all cores before a CPU-heavy Python step.

    Large tables already arrive in many file splits and are left alone.  Meant
    for plain scans: counting the partitions of a joined frame would run its
    shuffles.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _arrow_extractor(extract: Callable, payload_type: T.DataType, passthrough: list[str]):
    arrow_type = to_arrow_type(payload_type)

    def run(batches):
        for batch in small_batches(batches, "html"):
            urls = batch.column("url").to_pylist()
            htmls = batch.column("html").to_pylist()
            payload = pa.array([extract(u, h) for u, h in zip(urls, htmls)], type=arrow_type)
            arrays = [batch.column(name) for name in passthrough] + [payload]
            yield pa.RecordBatch.from_arrays(arrays, names=passthrough + ["payload"])

    return run


def extract_per_capture(
    captures: DataFrame, extract: Callable[[str, str], object], payload_type: T.DataType
) -> DataFrame:
    """Run ``extract(url, html)`` on every capture with HTML.

    Returns ``site, url, capture_id, fetched_at, payload``.
    """
    passthrough = ["site", "url", "capture_id", "fetched_at"]
    source = spread(captures.filter(F.col("html").isNotNull()).select(*passthrough, "html"))
    out = T.StructType(
        [captures.schema[name] for name in passthrough] + [T.StructField("payload", payload_type)]
    )
    return source.mapInArrow(_arrow_extractor(extract, payload_type, passthrough), out)


def first_capture(per_capture: DataFrame) -> DataFrame:
    """Keep the first capture with HTML of each (site, url).

    Returns ``site, url, capture_id, n_captures, payload``; ``n_captures``
    counts the URL's captures with HTML.
    """
    return per_capture.groupBy("site", "url").agg(
        F.min_by(F.struct("capture_id", "payload"), F.struct("fetched_at", "capture_id")).alias("_w"),
        F.count(F.lit(1)).alias("n_captures"),
    ).select("site", "url", F.col("_w.capture_id").alias("capture_id"), "n_captures", F.col("_w.payload").alias("payload"))


def parsed_pages_with(
    captures: DataFrame, extract: Callable[[str, str], object], payload_type: T.DataType
) -> DataFrame:
    """Parsed pages with an extracted payload each."""
    return first_capture(extract_per_capture(captures, extract, payload_type))


def parsed_pages(captures: DataFrame) -> DataFrame:
    """Parsed pages without parsing: ``site, url, capture_id, n_captures``."""
    return (
        captures.filter(F.col("html").isNotNull())
        .groupBy("site", "url")
        .agg(
            F.min_by("capture_id", F.struct("fetched_at", "capture_id")).alias("capture_id"),
            F.count(F.lit(1)).alias("n_captures"),
        )
    )
