"""Queries with reference SQL agree with DuckDB over the same tables.

Each ``.sql`` file of the package states what the query of the same name
returns; DuckDB runs it over the input tables registered as views.  Both
results are compared as multisets, over the two smaller scales and over the table
copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

import compare
from sitelens import jobs
from sitelens.reference_sql import statements

# Query name to the job computing it; the response log is checked both as a
# batch and as a stream.
JOBS = {
    "captures_ingest_validate": [jobs.captures_ingest_validate],
    "latest_responses": [jobs.latest_responses, jobs.latest_responses_incremental],
    "catalog_ingest_validate": [jobs.catalog_ingest_validate],
    "catalog_upsert": [jobs.catalog_upsert],
    "catalog_migration": [jobs.catalog_migration],
    "archive_refresh_plan": [jobs.archive_refresh_plan],
    "catalog_change_log": [jobs.catalog_change_log],
    "crawl_snapshot_diff": [jobs.crawl_snapshot_diff],
    "recapture_changes": [jobs.recapture_changes],
    "stale_archives": [jobs.stale_archives],
    "incremental_crawl_merge": [jobs.incremental_crawl_merge],
    "capture_progress_daily": [jobs.capture_progress_daily],
    "response_status_windows": [jobs.response_status_windows],
    "new_broken_targets": [jobs.new_broken_targets],
}

CASES = [(name, job) for name, fns in JOBS.items() for job in fns]


def test_every_statement_has_a_job():
    assert set(statements()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name, job", CASES, ids=[f"{n}-{j.__name__}" for n, j in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job):
    tables = os.path.join(data_root, folder)
    df = job(spark, tables)
    columns = df.columns
    got = compare.spark_rows(df, columns)
    want = compare.duck_rows(compare.duck(tables), statements()[name], columns)
    assert got, f"{name} is empty"
    assert got == want, compare.diff(got, want)
