"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: `node`, `root`.

    `edges` has the long columns `a` and `b`. Each pass hangs the neighbours of every node on
    its smallest neighbour, first the larger ones, then the smaller ones, until all edges point
    at roots; the number of edges never grows, and the passes grow with the logarithm of the
    longest path.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        hung = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        hung = hung.unionByName(least.filter("root < a").select("a", F.col("root").alias("b"))).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        down = hung.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(down.unionByName(least.withColumnRenamed("root", "b")).distinct(), "edges")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = after
