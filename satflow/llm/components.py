"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satflow.llm.common import written


def with_smallest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the smallest ``b`` of each ``a`` or ``a`` itself.

    The minima are written before they are joined back.  Both sides of the join
    are then shuffled for it alone, which lets adaptive execution split a node
    with very many edges over several tasks.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return edges.join(written(spark, least, "components"), "a")


def _round(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges with ``a > b``."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hung = written(spark, with_smallest(spark, both).where("b > a")
                   .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "components")
    low = with_smallest(spark, hung)
    return (low.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(low.select("a", F.col("m").alias("b"))).distinct())


def _mark(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node that has an edge to another one.

    ``edges`` has columns ``a`` and ``b`` of one type; direction, repeats,
    loops and null ends do not matter.  ``component`` is the smallest node
    reachable.  Large-star and small-star steps alternate until the edges no
    longer change, which takes a number of rounds that grows with the
    logarithm of the component size.  Each round is written to the shared
    folder.  No edges give no rows.
    """
    edges = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = written(spark, edges, "components")
    before = _mark(edges)
    while before[0]:
        edges = written(spark, _round(spark, edges), "components")
        now = _mark(edges)
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
