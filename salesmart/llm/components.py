"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node.

    Alternates two steps, each of which links nodes to the smallest one around them: first the larger
    neighbours of every node, then the smaller ones. All links end at the smallest node after a
    number of rounds that grows with the logarithm of the graph. Links of a node to itself are ignored.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .where("node != root").distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("root", "node")).toDF("at", "other")
        least = both.groupBy("at").agg(F.least("at", F.min("other")).alias("root"))
        larger = (both.where("other > at").join(least, "at").where("other != root")
                  .select(F.col("other").alias("node"), "root").distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select("root", "least")
        edges = materialize(smaller.union(least).toDF("node", "root").distinct(), "links")
    return edges.union(edges.select("root", "root").distinct()).toDF("node", "component")
