"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrank.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every round gives each node the smallest label around it and then that label's own
    label, so chains of links shorten by more than half each time. Labels and links stay
    distributed; only the number of changes comes to the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        around = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        near = labels.join(around, labels.node == around.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("near"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        new = stored(near.join(further, near.near == further.via, "left").select(
            "node", "old", F.least("near", F.coalesce("far", "near")).alias("component")))
        labels = new.select("node", "component")
        if new.filter(F.col("old") != F.col("component")).isEmpty():
            return labels
