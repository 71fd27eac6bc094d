"""Connected components of a graph held as DataFrames.

Vertices carry a label, initially themselves.  Each round every vertex takes
the smallest label among itself and its neighbours, then jumps to its
label's label (pointer jumping), which shortens long chains quickly.  When no
label changes, each component is labelled by its smallest vertex.  Rounds are
driven from the driver, but all the work is joins and aggregations on the
executors; the labels are checkpointed to the shared checkpoint folder each
round, so lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import shared_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``vertices`` has a column ``v``; ``edges`` has ``src`` and ``dst`` (taken
    as undirected).  Returns ``v, component``.
    """
    shared_dir(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = vertices.select("v").distinct().withColumn("label", F.col("v")).checkpoint()
    while True:
        # smallest label among the vertex and its neighbours
        via_edges = (both.join(labels.withColumnRenamed("v", "dst"), "dst")
                         .groupBy(F.col("src").alias("v")).agg(F.min("label").alias("nb")))
        step = (labels.join(via_edges, "v", "left")
                      .select("v", F.least("label", F.coalesce("nb", "label")).alias("label")))
        # pointer jumping: take the label of my label
        jumped = (step.join(step.select(F.col("v").alias("label"),
                                        F.col("label").alias("hop")), "label", "left")
                      .select("v", F.least("label", F.coalesce("hop", "label")).alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                         .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
