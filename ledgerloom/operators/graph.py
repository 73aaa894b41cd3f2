"""Connected components by iterative minimum-label propagation.

Every node starts with itself as label; each round a node takes the smallest
label among itself and its neighbours, then jumps to its label's label
(which lies in the same component), so chains shrink geometrically. Each round
is two joins and one grouped min; the labels are checkpointed every round so lineage stays
short. The loop ends when no label changes, so the result is exact: every
node ends with the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """edges(src, dst), undirected -> node, component (smallest node of its component)."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.where(F.col("src") != F.col("dst")).distinct())
    labels = materialize(both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    changed = 1
    while changed:
        offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        fresh = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        hop = fresh.select(F.col("node").alias("label"), F.col("label").alias("_hop"))
        fresh = materialize(
            fresh.join(hop, "label", "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label")
            )
        )
        changed = fresh.join(labels.withColumnRenamed("label", "_old"), "node").where(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = fresh
    return labels.withColumnRenamed("label", "component")
