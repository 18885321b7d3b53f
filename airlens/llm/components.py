"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.sources.sinks import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of edges (a, b).

    Each round takes the smallest label among the neighbours and then that label's own label, so the way to the
    smallest node halves and long chains take few rounds.  It ends when no label changes.
    """
    pairs = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    both = stored(pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")))
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        next_ = labels.join(seen, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        far = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        moved = stored(next_.join(far, "via").select("node", "old", F.least("via", "further").alias("component")))
        labels = moved.select("node", "component")
        if not moved.where("old != component").take(1):
            return labels
