"""Shared fixtures: one local Spark session and builders for small input tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from sitelens.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def at(minutes: int) -> dt.datetime:
    """A timestamp ``minutes`` after a fixed start."""
    return T0 + dt.timedelta(minutes=minutes)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sitelens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(work))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """``table(name, rows)``: a DataFrame of an input table from tuples or dicts."""

    def build(name: str, rows: list):
        schema = SCHEMAS[name]
        if rows and isinstance(rows[0], dict):
            rows = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        return spark.createDataFrame(rows, schema)

    return build


def rows_of(df, *columns) -> set:
    cols = columns or tuple(df.columns)
    return {tuple(_plain(r[c]) for c in cols) for r in df.select(*cols).collect()}


def _plain(v):
    return tuple(v) if isinstance(v, list) else v
