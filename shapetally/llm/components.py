"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapetally.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (bigint columns ``a``, ``b``) with its component.

    Returns ``node`` and ``component``, the smallest node reachable.  Each step
    takes the smallest label among a node's neighbours and then the label of
    that label, so long chains halve with every step.  No step gathers a
    node's neighbours: minima combine before the shuffle.
    """
    both = materialize(
        edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    )
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        .select("node", F.least("node", "low").alias("component"))
    )
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("low"))
        lowered = materialize(
            labels.join(near, labels.node == near.a)
            .select("node", F.least("component", "low").alias("component"), F.col("component").alias("before"))
        )
        target = lowered.select(F.col("node").alias("target"), F.col("component").alias("beyond"))
        jumped = materialize(
            lowered.join(target, lowered.component == target.target)
            .select("node", F.col("beyond").alias("component"), (F.col("beyond") != F.col("before")).alias("moved"))
        )
        labels = jumped.select("node", "component")
        if jumped.where("moved").isEmpty():
            return labels
