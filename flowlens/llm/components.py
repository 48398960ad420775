"""Connected components of a graph kept as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.workspace import write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (a, b): node, component.

    In each round a node takes the smallest label around it, then the label of that label, so distances
    halve.  Every round is written to the checkpoint folder; only a count of changes reaches the driver.
    """
    both = write_table(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = write_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        moved = write_table(nearer.join(jump, "label").select("node", "old", F.least("label", "further").alias("component")))
        labels = moved.select("node", "component")
        if moved.where(F.col("old") != F.col("component")).isEmpty():
            return labels
