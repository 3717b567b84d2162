"""Versioned state tables for exactly-once ``foreachBatch`` upserts.

Plain Parquet cannot be updated in place, so each micro-batch writes a whole
new version of the state under ``v=<batch id>`` and then a commit marker.
Readers take the newest committed version.  A batch that Structured Streaming
replays after a restart finds its id already committed and is skipped, so
additive counts are never applied twice, and a crash between the data write
and the marker leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A state table under ``folder`` with one committed version per batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/_commits/{batch_id:020d}"

    def committed(self) -> list[int]:
        root = self._Path(f"{self.folder}/_commits")
        if not self._fs.exists(root):
            return []
        return sorted(int(s.getPath().getName()) for s in self._fs.listStatus(root))

    def last_batch(self) -> int | None:
        ids = self.committed()
        return ids[-1] if ids else None

    def current(self) -> DataFrame | None:
        last = self.last_batch()
        if last is None:
            return None
        return self.spark.read.parquet(f"{self.folder}/v={last:020d}")

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest version committed by an earlier batch than ``batch_id``."""
        ids = [i for i in self.committed() if i < batch_id]
        if not ids:
            return None
        return self.spark.read.parquet(f"{self.folder}/v={ids[-1]:020d}")

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the version of ``batch_id`` and mark it committed."""
        df.write.mode("overwrite").parquet(f"{self.folder}/v={batch_id:020d}")
        self._fs.create(self._Path(self._marker(batch_id)), True).close()

    def done(self, batch_id: int) -> bool:
        last = self.last_batch()
        return last is not None and batch_id <= last


def upsert(table: VersionedTable, batch_id: int, merge) -> None:
    """Apply ``merge(current_or_None) -> DataFrame`` once for ``batch_id``."""
    if table.done(batch_id):
        return
    table.commit(merge(table.current()), batch_id)
