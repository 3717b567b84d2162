"""Incremental jobs equal their batch forms, across micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import rows_of
from sitelens import jobs
from sitelens.operators.responses import latest_responses
from sitelens.sources.tables import read_table
from sitelens.streaming import jobs as sj


def _split(df, folder: str, key: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files, one per bucket of ``key``."""
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        df.filter(F.abs(F.hash(key)) % parts == i).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(source, f"{os.path.basename(p)}-{name}"))


def test_crawl_merge_equals_batch_after_restart(spark, data_root, tmp_path):
    captures = read_table(spark, os.path.join(data_root, "odd"), "captures")
    parts = _split(captures, str(tmp_path / "parts"), "url", 4)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    _stage(parts[:2], source)
    sj.run_crawl_merge(spark, source, state, max_files=1).count()
    _stage(parts[2:], source)
    got = sj.run_crawl_merge(spark, source, state, max_files=1)
    want = sj.crawl_state_view(sj.merge_crawl_state(None, captures))
    assert rows_of(got) == rows_of(want)


def test_jobs_go_on_from_their_state_folder(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "odd")
    captures = read_table(spark, tables, "captures")
    parts = _split(captures, str(tmp_path / "parts"), "url", 2)
    source, state = str(tmp_path / "captures.parquet"), str(tmp_path / "state")
    _stage(parts[:1], source)
    first = jobs.incremental_crawl_merge(spark, str(tmp_path), state).count()
    _stage(parts[1:], source)
    grown = jobs.incremental_crawl_merge(spark, str(tmp_path), state)
    assert first < grown.count()
    assert rows_of(grown) == rows_of(jobs.incremental_crawl_merge(spark, tables))


def test_latest_responses_stream_equals_batch_with_repeats(spark, data_root, tmp_path):
    responses = read_table(spark, os.path.join(data_root, "odd"), "responses")
    # Every row twice, in different files: repeats must count once.
    parts = _split(responses, str(tmp_path / "a"), "url", 3) + _split(responses, str(tmp_path / "b"), "fetched_at", 2)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    _stage(parts[:3], source)
    sj.run_latest_responses(spark, source, state, max_files=2).count()
    _stage(parts[3:], source)
    got = sj.run_latest_responses(spark, source, state, max_files=1)
    assert rows_of(got) == rows_of(latest_responses(responses).select(*got.columns))


def test_broken_target_alerts_equal_batch_after_restart(spark, data_root, tmp_path):
    responses = read_table(spark, os.path.join(data_root, "odd"), "responses")
    parts = _split(responses, str(tmp_path / "parts"), "fetched_at", 4)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    _stage(parts[:2], source)
    sj.run_broken_targets(spark, source, state, max_files=1).count()
    _stage(parts[2:], source)
    got = sj.run_broken_targets(spark, source, state, max_files=1)
    want = sj.broken_targets_view(sj.merge_latest_heads(None, responses), sj.merge_broken_rows(None, responses))
    assert rows_of(got) == rows_of(want)


def test_response_windows_append_each_finished_window_once(spark, data_root, tmp_path):
    responses = read_table(spark, os.path.join(data_root, "odd"), "responses")
    # The log arrives in fetch order, three consecutive time ranges, so the
    # 21-day watermark drops nothing.
    lo, hi = responses.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    step = (hi - lo) / 3
    parts = []
    for i in range(3):
        start, end = lo + step * i, (lo + step * (i + 1) if i < 2 else hi)
        part = responses.filter((F.col("fetched_at") >= start) & ((F.col("fetched_at") < end) | F.lit(i == 2)))
        path = str(tmp_path / "parts" / f"part-{i}")
        part.coalesce(1).write.parquet(path)
        parts.append(path)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    _stage(parts, source)
    windows = sj.run_response_windows(spark, source, state, max_files=1)
    want = sj.response_windows(responses).groupBy("site", "window_start", "status_class").agg(
        F.sum("responses").alias("responses"), F.sum("bytes").alias("bytes")
    )
    assert rows_of(windows) == rows_of(want.select(*windows.columns))
    finished = spark.read.parquet(str(tmp_path / "state" / "finished"))
    keys = finished.select("site", "window_start", "status_class")
    assert keys.count() == keys.distinct().count() > 0
    assert finished.select("site", "window_start", "status_class", "responses", "bytes").subtract(windows).count() == 0


def test_capture_progress_equals_batch_after_restart(spark, data_root, tmp_path):
    captures = read_table(spark, os.path.join(data_root, "odd"), "captures")
    parts = _split(captures, str(tmp_path / "parts"), "capture_id", 3)
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    _stage(parts[:1], source)
    sj.run_capture_progress(spark, source, state, max_files=1).count()
    _stage(parts[1:], source)
    got = sj.run_capture_progress(spark, source, state, max_files=1)
    want = sj.daily_progress_view(sj.merge_daily(None, captures), sj.merge_first_seen(None, captures))
    assert rows_of(got) == rows_of(want.select(*got.columns))
