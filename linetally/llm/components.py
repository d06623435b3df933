"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.tables import settled


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for edges of BIGINT ``a`` and ``b``.

    In every round all nodes of a label take over the smallest label next to any of them, so that the number of labels
    in a component at least halves. Groups are only aggregated, never gathered, so a node may have any
    number of edges.
    """
    both = settled(edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).select("node", F.least("node", "label").alias("label"))
    labels = settled(labels)
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        near = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("near"))
        joint = near.groupBy("label").agg(F.min("near").alias("joint"))
        lower = labels.join(joint, "label").select("node", F.col("label").alias("old"), F.col("joint").alias("label"))
        labels = settled(lower)
        if labels.where("old != label").isEmpty():
            return labels.select("node", "label")
