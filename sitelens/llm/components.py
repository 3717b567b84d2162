"""Connected components of large graphs by star contraction.

Each round links the larger neighbours of every node to its smallest one, and
then every node's smaller neighbours to the smallest.  Paths shrink to stars in
a number of rounds that grows with the logarithm of their length.  Edges are
only ever aggregated and joined, so a node with very many neighbours is never
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import materialize, run_dir


def _star(edges: DataFrame, from_larger: bool) -> DataFrame:
    """Edges (a, b), a > b, after one contraction step."""
    if from_larger:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        return around.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with an edge
    to another one.

    Edges have no direction; loops, repeated edges and edges with a null end add
    nothing.  Every round is written to the work folder, so a lost executor costs
    one round.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")
    ends = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    links = ends.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a > b")
    links = materialize(links.distinct(), f"{folder}/0")
    state, step = _fingerprint(links), 0
    while True:
        step += 1
        links = materialize(_star(_star(links, True), False), f"{folder}/{step}")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
