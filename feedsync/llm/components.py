"""Connected components of a large graph, with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsync.session import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every node that isn't a root itself.

    `edges` has the columns `a` and `b`; direction, repeats, loops and rows
    with a null don't matter. Each pass links all larger neighbours of a node
    to its smallest one, then does the same among the smaller neighbours, until
    nothing changes. The number of passes grows with the logarithm of the
    longest path.
    """
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a <> b").distinct()
        # Now every edge points from a node to a smaller one.
        smallest = _to_smallest(larger)
        edges = cut(smallest.select(F.col("b").alias("a"), F.col("root").alias("b"))
                    .union(smallest.select("a", "root")).where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of its first node and that node's neighbours as `root`."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return edges.join(smallest, "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
