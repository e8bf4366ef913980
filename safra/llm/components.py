"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node`` and ``component``.

    Every node points to its smallest neighbour, pointers are followed to their ends, and the
    links between the ends form the next, smaller graph. At least half of the nodes that still
    have links vanish each time, so a few passes do even for large groups. All steps are joins and
    aggregations that combine before they shuffle; nothing is gathered on the driver but counts.
    """
    edges = stored(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a != b").distinct(), "links")
    labels = None
    while labels is None or not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        parents = ends.groupBy(F.col("e.a").alias("node")).agg(F.min("e.b").alias("next")) \
            .select("node", F.least("node", "next").alias("parent"))
        parents = stored(parents, "parents")
        while True:
            above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("upper"))
            parents = stored(parents.join(above, "parent").select("node", F.col("upper").alias("parent"),
                                                                  (F.col("upper") != F.col("parent")).alias("moved")), "parents")
            if parents.where("moved").isEmpty():
                break
            parents = parents.drop("moved")
        parents = parents.select("node", "parent")
        if labels is None:
            labels = parents.select("node", F.col("parent").alias("component"))
        else:
            up = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(up, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        to = parents
        edges = stored(edges.join(to.select(F.col("node").alias("a"), F.col("parent").alias("pa")), "a")
                       .join(to.select(F.col("node").alias("b"), F.col("parent").alias("pb")), "b")
                       .where("pa != pb").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
    return labels
