"""Connected components by repeated joins, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``, ``b`` but the smallest of each component.

    ``component`` is the smallest node that can be reached.  Each round hangs
    the neighbours of a node from its smallest neighbour, first the larger ones,
    then the smaller ones, until every component is a star around its smallest
    node.  The number of rounds grows with the logarithm of the longest chain.
    Links with a null end and links from a node to itself are ignored.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        larger = both.join(least, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("node").agg(F.min("component").alias("least"))
        smaller = larger.join(least, "node").where("component <> least").select(
            F.col("component").alias("node"), F.col("least").alias("component"))
        edges = written(smaller.union(least.select("node", "least")).distinct(), "links")
