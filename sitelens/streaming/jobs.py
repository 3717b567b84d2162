"""Structured Streaming jobs over arriving captures and responses.

Each job reads its source as a stream with an explicit schema, keeps progress
in a checkpoint so a restart resumes where it stopped, and folds every
micro-batch into a versioned state table (see ``state``).  Merges are
associative (counts add, minima and maxima combine, the newest row wins), so
any split of the input into batches gives the same final state.  ``run_*``
functions drive a stream to the end of the available input and return the
final state; a long-running deployment starts the same query with a
processing-time trigger instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators.responses import answer_order
from sitelens.session import is_file, materialize, path_exists
from sitelens.sources.tables import CAPTURES, RESPONSES
from sitelens.streaming.state import VersionedTable, upsert


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet stream over ``source``: a folder whose files all arrive into
    the stream, a single file, or ``folder/pattern`` to take only matching names."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, name = os.path.split(source.rstrip("/"))
    if any(c in name for c in "*?[") or is_file(spark, source):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Crawl state -----------------------------------------------------------------


def _capture_summary(captures: DataFrame) -> DataFrame:
    return captures.groupBy("site", "url").agg(
        F.count(F.lit(1)).alias("captures"),
        F.bool_or(F.col("html").isNotNull()).alias("parsed"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.struct("fetched_at", "capture_id")).alias("_first"),
    )


def merge_crawl_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of captures into per-(site, url) crawl state."""
    part = _capture_summary(batch)
    if state is None:
        return part
    return part.unionByName(state).groupBy("site", "url").agg(
        F.sum("captures").alias("captures"),
        F.bool_or("parsed").alias("parsed"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.min("_first").alias("_first"),
    )


def crawl_state_view(state: DataFrame) -> DataFrame:
    return state.select(
        "site",
        "url",
        F.col("captures").cast("bigint"),
        "parsed",
        "first_fetched_at",
        "last_fetched_at",
        F.col("_first.capture_id").alias("first_capture_id"),
    )


def run_crawl_merge(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Fold captures arriving under ``source`` into the crawl state kept in
    ``folder``; rerunning resumes from the checkpoint."""
    table = VersionedTable(spark, os.path.join(folder, "state"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(table, batch_id, lambda cur: merge_crawl_state(cur, batch))

    _run(read_stream(spark, source, CAPTURES, max_files), handle, os.path.join(folder, "checkpoint"))
    current = table.current()
    if current is None:
        return crawl_state_view(merge_crawl_state(None, spark.createDataFrame([], CAPTURES)))
    return crawl_state_view(current)


# Daily progress --------------------------------------------------------------


def _utc_day(column: str) -> F.Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86400).cast("int"))


def merge_daily(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    part = batch.groupBy("site", _utc_day("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("captures"), F.count_if(F.col("html").isNull()).alias("failed")
    )
    if state is None:
        return part
    return part.unionByName(state).groupBy("site", "day").agg(
        F.sum("captures").alias("captures"), F.sum("failed").alias("failed")
    )


def merge_first_seen(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    part = batch.groupBy("site", "url").agg(F.min(F.struct("fetched_at", "capture_id")).alias("_first"))
    if state is None:
        return part
    return part.unionByName(state).groupBy("site", "url").agg(F.min("_first").alias("_first"))


def daily_progress_view(daily: DataFrame, first_seen: DataFrame) -> DataFrame:
    new = first_seen.groupBy("site", _utc_day("_first.fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_urls")
    )
    return daily.join(new, ["site", "day"], "left").select(
        "site",
        "day",
        F.col("captures").cast("bigint"),
        F.col("failed").cast("bigint"),
        F.coalesce("new_urls", F.lit(0)).cast("bigint").alias("new_urls"),
    )


def run_capture_progress(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Captures, failures and newly seen URLs per site and day.  The
    seen-URL state keeps each URL's earliest capture, so a late-arriving
    earlier capture moves the URL to its true first day."""
    daily = VersionedTable(spark, os.path.join(folder, "daily"))
    seen = VersionedTable(spark, os.path.join(folder, "seen"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("site", "url", "capture_id", "fetched_at", "html")
        upsert(seen, batch_id, lambda cur: merge_first_seen(cur, batch))
        upsert(daily, batch_id, lambda cur: merge_daily(cur, batch))

    _run(read_stream(spark, source, CAPTURES, max_files), handle, os.path.join(folder, "checkpoint"))
    d, s = daily.current(), seen.current()
    if d is None or s is None:
        empty = spark.createDataFrame([], CAPTURES)
        d, s = merge_daily(None, empty), merge_first_seen(None, empty)
    return daily_progress_view(d, s)


# Response windows ------------------------------------------------------------

LATE_ROWS = "21 days"


def status_class(status) -> F.Column:
    return (
        F.when(status.isNull(), "error")
        .when(status.between(200, 299), "2xx")
        .when(status.between(300, 399), "3xx")
        .when(status.between(400, 499), "4xx")
        .when(status.between(500, 599), "5xx")
        .otherwise("other")
    )


def response_windows(responses: DataFrame, watermark: str = LATE_ROWS) -> DataFrame:
    """Hourly response counts and bytes per site and status class, with
    ``fetched_at`` as event time; rows may arrive up to ``watermark`` late."""
    return (
        responses.withWatermark("fetched_at", watermark)
        .groupBy("site", F.window("fetched_at", "1 hour").alias("w"), status_class(F.col("status")).alias("status_class"))
        .agg(F.count(F.lit(1)).alias("responses"), F.sum(F.coalesce("content_length", F.lit(0))).alias("bytes"))
        .select("site", F.col("w.start").alias("window_start"), "status_class", "responses", "bytes")
    )


def finished_windows(windows: DataFrame, watermark: str = LATE_ROWS) -> DataFrame:
    """Windows that ended before the watermark: the latest window start seen,
    less the allowed lateness.  Spark drops rows older than the watermark, so
    their counts no longer change."""
    horizon = windows.agg(F.max("window_start").alias("_h")).select(
        (F.col("_h") - F.expr(f"INTERVAL {watermark}")).alias("_h")
    )
    return windows.join(horizon, F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.col("_h")).drop("_h")


def run_response_windows(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Stream responses into hourly windows.

    Windows are updated while open and written as replace-by-key upserts, so
    a restart neither loses nor double counts rows; every batch also appends
    the windows that have just finished to ``finished/batch=<id>``, each once.
    Returns all windows, open ones included.
    """
    table = VersionedTable(spark, os.path.join(folder, "windows"))
    finished_log = os.path.join(folder, "finished")
    keys = ["site", "window_start", "status_class"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        def merge(cur):
            if cur is None:
                return batch
            return cur.join(batch.select(*keys), keys, "left_anti").unionByName(batch)

        upsert(table, batch_id, merge)
        done = finished_windows(table.current())
        if path_exists(spark, finished_log):
            appended = spark.read.parquet(finished_log).filter(F.col("batch") < batch_id).select(*keys)
            done = done.join(appended, keys, "left_anti")
        done.write.mode("overwrite").parquet(os.path.join(finished_log, f"batch={batch_id}"))

    stream = response_windows(read_stream(spark, source, RESPONSES, max_files))
    _run(stream, handle, os.path.join(folder, "checkpoint"), output_mode="update")
    current = table.current()
    if current is None:
        return response_windows(spark.createDataFrame([], RESPONSES))
    return current.select(*keys, F.col("responses").cast("bigint"), F.col("bytes").cast("bigint"))


# Broken targets --------------------------------------------------------------


def _row_digest(df: DataFrame) -> F.Column:
    """Digest of whole rows; times count in microseconds, which JSON text cuts."""
    fields = [F.unix_micros(f.name).alias(f.name) if f.dataType.typeName() == "timestamp" else F.col(f.name) for f in df.schema]
    return F.sha2(F.to_json(F.struct(*fields)), 256)


def merge_latest_heads(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    heads = batch.filter(F.col("method") == "HEAD")
    part = heads.groupBy("url").agg(F.max_by(answer_order(), answer_order()).alias("_last"))
    if state is None:
        return part
    return part.unionByName(state).groupBy("url").agg(F.max_by("_last", "_last").alias("_last"))


def merge_broken_rows(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    heads = batch.filter((F.col("method") == "HEAD") & (F.col("status").isNull() | (F.col("status") >= 400)))
    part = heads.select("url", _row_digest(heads).alias("digest"), "fetched_at").dropDuplicates(["url", "digest"])
    if state is None:
        return part
    return part.unionByName(state).dropDuplicates(["url", "digest"])


def broken_targets_view(latest: DataFrame, broken: DataFrame) -> DataFrame:
    now_broken = latest.filter(F.col("_last.status").isNull() | (F.col("_last.status") >= 400))
    history = broken.groupBy("url").agg(
        F.min("fetched_at").alias("first_broken_at"), F.count(F.lit(1)).alias("broken_answers")
    )
    return now_broken.join(history, "url").select(
        "url",
        F.col("_last.site").alias("site"),
        "first_broken_at",
        "broken_answers",
        F.col("_last.status").alias("last_status"),
        F.col("_last.error").alias("last_error"),
    )


def merge_alerts(state: DataFrame | None, view: DataFrame, touched: DataFrame) -> DataFrame:
    """Upsert by URL: the alerts of the URLs a batch touched replace theirs
    (a URL whose answer recovered loses its alert); other URLs keep theirs."""
    fresh = view.join(touched, "url", "left_semi")
    if state is None:
        return fresh
    return state.join(touched, "url", "left_anti").unionByName(fresh)


def run_broken_targets(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """URLs whose current HEAD answer is broken, with when they first were.

    Each batch folds its HEAD rows into the latest answers and the broken
    history, then upserts the alerts of the URLs it touched into the alerts
    table, which it returns."""
    latest = VersionedTable(spark, os.path.join(folder, "latest"))
    broken = VersionedTable(spark, os.path.join(folder, "broken"))
    alerts = VersionedTable(spark, os.path.join(folder, "alerts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert(broken, batch_id, lambda cur: merge_broken_rows(cur, batch))
        upsert(latest, batch_id, lambda cur: merge_latest_heads(cur, batch))
        touched = batch.filter(F.col("method") == "HEAD").select("url").distinct()
        view = broken_targets_view(latest.current(), broken.current())
        upsert(alerts, batch_id, lambda cur: merge_alerts(cur, view, touched))

    _run(read_stream(spark, source, RESPONSES, max_files), handle, os.path.join(folder, "checkpoint"))
    current = alerts.current()
    if current is None:
        empty = spark.createDataFrame([], RESPONSES)
        return broken_targets_view(merge_latest_heads(None, empty), merge_broken_rows(None, empty))
    return current


# Current responses -----------------------------------------------------------

RESPONSE_FIELDS = [
    "site",
    "status",
    "content_type",
    "content_length",
    "location",
    "etag",
    "last_modified",
    "final_url",
    "error",
    "fetched_at",
]


def merge_current_answers(state: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Fold new distinct rows into the current answers; ``_r`` holds the
    answer's fields in ``ANSWER_ORDER``, so the struct is its own sort key."""
    part = fresh.groupBy("url", "method").agg(
        F.max(answer_order()).alias("_r"), F.count(F.lit(1)).alias("attempts")
    )
    if state is None:
        return part
    return part.unionByName(state).groupBy("url", "method").agg(
        F.max("_r").alias("_r"), F.sum("attempts").alias("attempts")
    )


def run_latest_responses(spark: SparkSession, source: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Current answer per (url, method) from a response log read as a stream.

    Each distinct row is counted once: a batch keeps only rows whose digest
    (of all columns) no earlier batch wrote.  The new rows of every batch are
    written once under ``fresh/batch=<id>`` and never rewritten; later batches
    read them back as the set of rows already seen.  A late row replaces the
    answer only if it was fetched later.  ``attempts`` counts distinct rows.
    """
    current = VersionedTable(spark, os.path.join(folder, "current"))
    log = os.path.join(folder, "fresh")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if current.done(batch_id):
            return
        fresh = batch.select("*", _row_digest(batch).alias("digest")).dropDuplicates(["url", "method", "digest"])
        if path_exists(spark, log):
            # Streaming runs batches in order, so every earlier batch is complete.
            known = spark.read.parquet(log).filter(F.col("batch") < batch_id).select("url", "method", "digest")
            fresh = fresh.join(known, ["url", "method", "digest"], "left_anti")
        fresh = materialize(fresh, os.path.join(log, f"batch={batch_id}"))
        upsert(current, batch_id, lambda cur: merge_current_answers(cur, fresh))

    _run(read_stream(spark, source, RESPONSES, max_files), handle, os.path.join(folder, "checkpoint"))
    answers = current.current()
    if answers is None:
        empty = spark.createDataFrame([], RESPONSES).withColumn("digest", F.lit(None).cast("string"))
        answers = merge_current_answers(None, empty)
    return answers.select("url", "method", *[F.col(f"_r.{c}") for c in RESPONSE_FIELDS], F.col("attempts").cast("bigint"))
