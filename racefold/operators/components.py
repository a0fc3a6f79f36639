"""Connected components of an edge table by min-label propagation with pointer jumping.

Each round sends every node's label to its neighbours, keeps the least label per
node (a grouped min, combined map-side), then lets every node adopt its label's
label. Labels only decrease and stay inside the component, so the fixed point
labels every node with the least node of its component. Each round's labels are
checkpointed to the shared checkpoint folder, which cuts the lineage and lets a
lost executor recompute one round instead of all of them. Rounds go on until no
label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racefold.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of the edges; component = least node id."""
    checkpoint_dir(edges.sparkSession)
    e = (edges.filter(F.col(src).isNotNull() & F.col(dst).isNotNull())
         .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct())
    both = (e.select(F.col("a").alias("u"), F.col("b").alias("v"))
            .unionByName(e.select(F.col("b").alias("u"), F.col("a").alias("v")))).checkpoint()
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component")) \
        .withColumnRenamed("u", "node").checkpoint()
    while True:
        sent = both.join(labels.withColumnRenamed("node", "u"), "u").select(
            F.col("v").alias("node"), "component")
        lowered = labels.unionByName(sent).groupBy("node").agg(F.min("component").alias("component"))
        parent = lowered.select(F.col("node").alias("component"), F.col("component").alias("grand"))
        jumped = (lowered.join(parent, "component", "left")
                  .select("node", F.least("component", F.coalesce("grand", "component")).alias("component"))
                  ).checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("component", "old"), "node")
                   .filter(F.col("component") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels
