"""Connected components of links, as joins and aggregates over tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def _edges(df: DataFrame, high, low) -> DataFrame:
    return df.select(high.alias("high"), low.alias("low")).where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For every number in the links (columns a and b), the smallest number it can reach.

    Each round hangs all neighbours of a node under its smallest neighbour,
    first those above the node and then those below it, until every component
    is a star.  The number of rounds grows with the logarithm of the size, no
    group is ever collected, and each round restarts from files.
    """
    edges = stored(_edges(links, F.greatest("a", "b"), F.least("a", "b")), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # Neighbours above a node move to the smallest of its neighbours and itself.
        smallest = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least"))
        up = stored(_edges(edges.join(smallest, edges["low"] == smallest["node"]),
                           F.col("high"), F.col("least")), "links-up")
        # Neighbours below a node, and the node, move to the smallest of them.
        smallest = up.groupBy("high").agg(F.min("low").alias("least")).withColumnRenamed("high", "node")
        down = up.join(smallest, up["high"] == smallest["node"]).select("high", "low", "least")
        edges = stored(_edges(down.select("low", "least").unionAll(down.select("high", "least")),
                              F.col("low"), F.col("least")), "links-down")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = now
