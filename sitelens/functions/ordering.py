"""Row numbering within groups without gathering a group into one task.

``row_number()`` over ``Window.partitionBy(group)`` sorts a whole group in a
single task, which a site holding a third of all rows cannot afford.  Here the
rows are range-partitioned on (group, order), so one group may span many
tasks; each task numbers its rows locally, and a small table of per-task,
per-group counts turns local numbers into global ones.  The partitioned rows are
written once, so that counts and numbers always refer to the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import materialize, run_dir


def number_rows(df: DataFrame, group_cols: list[str], order_cols: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group by
    ``order_cols`` (which must order the rows of a group totally)."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c) for c in group_cols] + order
    placed = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = materialize(placed, run_dir(df.sparkSession, "numbering"))
    spans = ranged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    before = spec.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranged.join(spans.select("_pid", *group_cols, "_first", "_off"), ["_pid", *group_cols])
    return joined.withColumn(name, (F.col("_off") + F.col("_mono") - F.col("_first") + 1).cast("bigint")).drop(
        "_pid", "_mono", "_first", "_off"
    )
