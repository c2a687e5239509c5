"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of the graph can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; order,
    repeats and links of a node to itself do not matter.  Returns ``node`` and
    ``component`` for every node that has a link.

    Each round, a node takes the smallest component among its neighbours', its
    present component takes that over too, and chains of components are cut
    short; the number of rounds grows with the logarithm of the longest path.
    Every round is written out, so joins start from plain shuffles, whose
    large partitions adaptive execution splits, and nothing is recomputed.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.where("a IS NOT NULL AND b IS NOT NULL").distinct(), "links")
    labels = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("component")), "components")
    labels = labels.withColumnRenamed("a", "node")
    while True:
        reached = labels.select(F.col("node").alias("b"), F.col("component").alias("reached"))
        nearest = edges.join(reached, "b").groupBy(F.col("a").alias("node")).agg(F.min("reached").alias("reached"))
        hooked = labels.join(nearest, "node").select(
            F.explode(F.array("node", "component")).alias("node"), F.least("component", "reached").alias("component")
        )
        jumped = labels.join(reached.withColumnRenamed("b", "component"), "component").select(
            "node", F.col("reached").alias("component")
        )
        new = hooked.union(jumped).groupBy("node").agg(F.min("component").alias("component"))
        new = stored(new.join(labels.withColumnRenamed("component", "before"), "node"), "components")
        labels = new.select("node", "component")
        if new.where("component != before").isEmpty():
            return labels
