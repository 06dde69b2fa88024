"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmtally.sources.store import new_run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)`` that is linked
    to another one; the component is its smallest node.

    In turns, each node hands its larger and its smaller neighbours to the
    smallest node it knows, which shortens paths to a star in a number of
    rounds that grows with the logarithm of their length. Every round is
    written, so a lost executor costs one round at most. The smallest
    neighbours are written before they are joined, so that Spark can split
    the rows of a node with very many neighbours."""
    spark = links.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, new_run_dir(spark, name))

    def least_neighbours(edges: DataFrame) -> DataFrame:
        return written(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least-neighbours")

    def hand_over_larger(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select("b", "a"))
        return both.join(least_neighbours(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.col("least").alias("b")).distinct()

    def hand_over_smaller(edges: DataFrame) -> DataFrame:
        ends = F.explode(F.array("a", "b")).alias("a")
        return edges.join(least_neighbours(edges), "a").select(ends, F.col("least").alias("b")).where(
            "a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = written(hand_over_smaller(hand_over_larger(edges)), "links")
        before, now = now, state(edges)
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.toDF("node", "component").union(tops)
