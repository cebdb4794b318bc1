"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedcast.llm.storage import staged


def label_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (node, other); a label is its component's smallest node.

    Each round gives every node the smallest label among its neighbours and then
    that label's own label, so a chain of n links takes about log n rounds.
    """
    edges = links.select("node", "other").union(links.select("other", "node")).distinct()
    edges = staged(edges, "edges")
    labels = staged(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("near"))
        # A node's label is itself a node, whose label may be lower still.
        further = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        stepped = staged(lower.join(further, "near").select(
            "node", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved")),
            "labels")
        labels = stepped.select("node", "label")
        if stepped.where("moved").isEmpty():
            return labels
