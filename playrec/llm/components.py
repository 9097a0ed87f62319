"""Connected components of a graph of links, as iterated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playrec.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node that has a
    link in ``links`` (bigint columns ``a`` and ``b``).

    Large-star and small-star steps alternate: each node links its larger neighbours, then
    its smaller ones, to the smallest it knows. The number of steps grows with the logarithm
    of the longest path, and a node of many neighbours is reduced before it is shuffled.
    """
    edges = written(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("node"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        large = written(large, "large-star")
        smallest = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        small = large.join(smallest, F.col("a") == F.col("node"))
        small = written(small.select(F.when(F.col("b") == F.col("least"), F.col("a"))
                                     .otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
                        .distinct(), "small-star")
        # Done when every edge leads from a node straight to a root.
        open_ends = small.join(small.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        several = small.groupBy("a").count().where("count > 1")
        edges = small
        if open_ends.isEmpty() and several.isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
