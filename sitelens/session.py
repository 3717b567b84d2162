"""Session-level helpers: shipping the package to Python workers, the shared
work folder, and lineage cuts.

Python workers must be able to run the functions this package hands to
``mapInPandas`` and pandas UDFs.  Registering the package with Spark's
cloudpickle serialises those functions by value, so executors need no copy of
the package on their path.

Intermediate tables that several stages read, iterative jobs and streaming
state live under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage.  Only a local-mode session without that setting
gets a fresh private folder, as tests do.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def ship_package() -> None:
    """Serialise functions of this package by value when Spark pickles them."""
    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    try:
        cloudpickle.register_pickle_by_value(package)
    except ValueError:
        pass


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job tables and stream state.

    Read from ``spark.checkpoint.dir``.  A local-mode session without it gets a
    new private folder, recorded back into the session so later calls agree.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder on shared storage; "
                "iterative and streaming jobs keep their state there"
            )
        path = tempfile.mkdtemp(prefix="sitelens-")
        spark.conf.set(_CHECKPOINT_KEY, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A folder owned by one run of one job, under the work folder."""
    return os.path.join(work_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def _located(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    storage, p = _located(spark, path)
    return storage.exists(p)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder."""
    storage, p = _located(spark, path)
    return storage.exists(p) and storage.getFileStatus(p).isFile()


def table_written(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet write to ``path`` completed (its ``_SUCCESS`` marker
    exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a scan of it.

    Cuts lineage so several consumers, retries and lost executors never re-run
    the stages that produced it.  Such tables stay until the run's folder is
    cleared, so they are compressed well.
    """
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def build_session(app_name: str = "sitelens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions (hot sites, navigation URLs).  Arrow batches
    are bounded by rows and by bytes, because one row may hold a page of
    hundreds of kilobytes.  Streaming aggregation state lives in RocksDB on
    executor disk instead of the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
