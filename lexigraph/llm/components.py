"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.scratch import stored


def connected(links: DataFrame) -> DataFrame:
    """The component of every node of the links (a, b): (node, component).

    A component is named by its smallest node.  Large-star and small-star
    steps alternate: the first ties a node's larger neighbours to its smallest
    one, the second its smaller neighbours.  Every step is a grouping and a
    join, and the number of rounds grows with the logarithm of the nodes.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "component-links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .union(least.select("a", F.col("m").alias("b"))).distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
