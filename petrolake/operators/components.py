"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrolake.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``a`` and ``b``) to the smallest node it can reach.

    Returns ``node`` and ``root``.  Links are contracted by turns: each node
    hands its larger neighbours to its smallest neighbour, then its smaller
    ones.  The number of turns grows with the logarithm of the longest path,
    and the table never grows beyond the links it started with.  Each turn is
    written to the shared folder, so plans stay short and lost executors cost
    one turn at most.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = stored(_hand_over(_hand_over(links, both_ways=True), both_ways=False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b")).distinct()
        before = state


def _hand_over(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link a node's neighbours to the smallest of them instead of to the node.

    Links run from the larger node ``a`` to the smaller ``b``.  With
    ``both_ways`` the larger neighbours are handed over, else the smaller ones
    and the node itself.
    """
    seen = links.union(links.select("b", "a")).toDF("a", "b") if both_ways else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
    joined = seen.join(least, F.col("a") == F.col("of"))
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("of", "least"))
    return moved.where("a <> b").distinct()
