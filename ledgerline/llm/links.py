"""Groups of rows that are linked directly or over others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_spread
from ledgerline.session import materialize

def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, group)``: the smallest node that each linked node can be reached from.

    ``links`` has pairs ``a``, ``b``. Every round points each node's larger neighbours, then
    its smaller ones, at the smallest (large star, small star), until nothing changes;
    chains halve their length in each round. Links stay distributed throughout.
    """
    edges = materialize(links.where("a != b").select("a", "b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _star(both, F.col("b") > F.col("a"))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        edges = materialize(_star(down, F.lit(True)).unionByName(
            down.groupBy("a").agg(F.min("b").alias("b"))).where("a != b").distinct())
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            break
        state = seen
    smallest = edges.select(F.col("b").alias("node"), F.col("b").alias("group")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(smallest)


def _star(edges: DataFrame, chosen: Column) -> DataFrame:
    """Link the chosen neighbours ``b`` of each ``a`` to the smallest of ``a`` and its neighbours."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("smallest"))
    return (join_spread(edges.where(chosen), smallest, "a", "b")
            .select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct())
