"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.tables import keep


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``node -> parent`` to the end; each step doubles the distance covered."""
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        followed = keep(parents.join(above, "parent").select("node", "parent", "above"), "components")
        parents = followed.select("node", F.col("above").alias("parent"))
        if followed.where("above < parent").isEmpty():
            return parents


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``): the smallest node it reaches.

    Each round hangs every component on its smallest neighbour, which at least
    halves their number, and carries on with the links that remain between
    components. Everything is joins and partial minima, so a node may have any
    number of links; nothing is collected.
    """
    links = keep(links.select("a", "b").where("a <> b"), "components")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    found = keep(nodes.withColumn("component", F.col("node")), "components")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = _roots(keep(parents.select("node", F.least("node", "parent").alias("parent")), "components"))
        found = keep(
            found.join(roots.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")
            ),
            "components",
        )
        left = roots.select(F.col("node").alias("a"), F.col("parent").alias("c"))
        right = roots.select(F.col("node").alias("b"), F.col("parent").alias("d"))
        joined = links.join(left, "a").join(right, "b").where("c <> d")
        links = keep(joined.select(F.col("c").alias("a"), F.col("d").alias("b")).distinct(), "components")
    return found
