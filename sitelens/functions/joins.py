"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that more than one in so many rows has are hot.
HOT = 20_000


def join_counted(
    rows: DataFrame,
    counted: DataFrame,
    key: str | list[str],
    how: str = "inner",
    narrow: Callable[[DataFrame], DataFrame] = lambda cold: cold,
) -> DataFrame:
    """Join ``rows`` with ``counted``, which has one row per key and in ``held`` how
    many rows have that key.  Both should be written tables; they are read twice.

    Fewer than ``HOT`` keys can be hot, so these are broadcast and their rows stay
    where they are; all others are shuffled, and none of their keys can fill a task.
    ``how`` is ``inner`` or ``left``; ``narrow`` may leave out rows that have another
    key and no match.
    """
    keys = [key] if isinstance(key, str) else key
    total = counted.agg(F.sum("held")).first()[0] or 0
    hot = F.broadcast(counted.filter(F.col("held") * HOT > total))
    cold = narrow(rows.join(hot.select(keys), keys, "left_anti"))
    return rows.join(hot, keys).unionByName(cold.join(counted.filter(F.col("held") * HOT <= total), keys, how))
