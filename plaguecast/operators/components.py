"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaguecast.session import write_and_read


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as columns node and root.

    ``links`` has columns low and high, with low < high.  Each round hangs all larger
    neighbours of a node, then all smaller ones, under the smallest; the table never grows
    beyond the number of links, and a node's links are only ever reduced to a minimum, so
    that a node with very many links needs no task of its own.  The rounds end when every
    node hangs directly under its root.
    """
    edges = write_and_read(links.distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
        least = both.groupBy(F.col("low").alias("node")).agg(F.min("high").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        # Larger neighbours of each node hang under the least node around it ...
        large = edges.join(least, F.col("low") == F.col("node")).select(
            F.col("least").alias("low"), "high").distinct()
        # ... then each node and its smaller neighbours under the least of these.
        under = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        small = large.join(under, F.col("high") == F.col("node")).select(
            F.col("least").alias("low"), F.explode(F.array("low", "high")).alias("high"))
        after = write_and_read(small.where("low < high").distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            return after.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = after
