"""Changes between saved URL lists of a site."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_changes(snapshot_urls: DataFrame) -> DataFrame:
    """URLs added, removed or retyped between each snapshot of a site and the one
    before it.

    A snapshot is all rows of one site and ``saved_at``.  Types compare without
    surrounding white space, null as empty.  Every row counts once as part of its
    own snapshot and once as the past of the next one; the two meet by URL, so no
    task holds a whole site.
    """
    by_time = Window.partitionBy("site").orderBy("saved_at")
    times = snapshot_urls.select("site", "saved_at").distinct().select(
        "site", "saved_at", F.lag("saved_at").over(by_time).alias("before"), F.lead("saved_at").over(by_time).alias("after")
    )
    kind = F.regexp_replace(F.coalesce("content_type", F.lit("")), r"^\s+|\s+$", "")
    rows = snapshot_urls.select("site", "saved_at", "url", kind.alias("kind")).join(times, ["site", "saved_at"])
    none = F.lit(None).cast("string")
    new = rows.filter(F.col("before").isNotNull()).select(
        "site", "saved_at", "url", F.col("before").alias("prev_saved_at"), none.alias("old_type"), F.col("kind").alias("new_type")
    )
    old = rows.filter(F.col("after").isNotNull()).select(
        "site", F.col("after").alias("saved_at"), "url", F.col("saved_at").alias("prev_saved_at"), F.col("kind").alias("old_type"), none.alias("new_type")
    )
    both = new.unionByName(old).groupBy("site", "saved_at", "url", "prev_saved_at").agg(
        F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type")
    )
    change = F.when(F.col("old_type").isNull(), "added").when(F.col("new_type").isNull(), "removed").otherwise("retyped")
    return both.filter(~F.col("old_type").eqNullSafe(F.col("new_type"))).select(
        "site", "saved_at", "url", "prev_saved_at", change.alias("change"), "old_type", "new_type"
    )
