"""Connected components of a graph that is given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copurchase.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of an edge.

    ``edges`` has two columns of one type, in either order; loops and repeats are
    fine. Each step ties a node's neighbours to the smallest of them, first the
    larger ones, then the smaller; the number of steps grows with the logarithm of
    the longest path. Only grouped minima and joins are used, so that a node with
    very many neighbours is spread over tasks. The roots themselves are not listed.
    """
    a, b = (F.col(f"`{name}`") for name in edges.columns)
    links = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct(), "links")
    before = None
    while (state := links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()) != before:
        before = state
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("other")).select("node", F.least("node", "other").alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root").distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
        links = stored(smaller.where("node <> root").distinct(), "links")
    return links
