"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vialtrack.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the lowest id it is connected to) of every node of ``links`` (``a``, ``b``).

    Nodes that are the lowest of their component are left out.  Each round
    links the neighbours of a node to its lowest neighbour, first those above
    the node, then those below, until every node hangs on the lowest of its
    component.  That takes about as many rounds as the longest path has
    doublings.  The lowest neighbours are written before they are joined, so
    that Spark can split a node with very many neighbours among tasks.
    """
    edges = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = staged(both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).select("u", F.least("u", "m").alias("m")), "lowest")
        above = both.where("b > a").join(lowest, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        above = staged(above.where("a <> b").distinct(), "links")
        lowest = staged(above.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")), "lowest")
        below = above.join(lowest, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(below.union(lowest.select("u", "m")).where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now
