"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest vertex reachable from every vertex of ``edges`` (columns a and b, longs).

    Each round takes the smallest label among a vertex and its neighbours, then the label of that label,
    so chains shorten to about half; it ends when nothing changes.  Labels are checkpointed every round.
    Columns: vertex, component.
    """
    edges = edges.where("a <> b AND a IS NOT NULL AND b IS NOT NULL")
    # Both directions come from one reading: a second one may find other edges that connect the same vertices.
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = edges.select(F.inline(both)).distinct().checkpoint()
    labels = links.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("low"))
    labels = labels.select("vertex", F.least("vertex", "low").alias("component")).checkpoint()
    while True:
        near = links.join(labels, links.b == labels.vertex).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.vertex == near.a).select(
            "vertex", F.col("component").alias("old"), F.least("component", "near").alias("component")
        )
        over = labels.select(F.col("vertex").alias("component"), F.col("component").alias("next"))
        after = lower.join(over, "component").select("vertex", "old", F.least("component", "next").alias("component")).checkpoint()
        labels = after.select("vertex", "component")
        if after.where("component <> old").isEmpty():
            return labels
