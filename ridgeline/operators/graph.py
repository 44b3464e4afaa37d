"""Connected components over group memberships, by iterative min-label propagation.

Input rows say "node belongs to group".  Nodes sharing a group are linked, and
components are closed transitively.  No pairs are formed inside a group: each
round takes the smallest label per group, then the smallest label per node, so a
group of any size costs one aggregation per round (with map-side combining).
Each round also lets every node take its label's own label (pointer jumping),
which halves label paths, so long chains settle in logarithmically many rounds.
Each round's labels are written to the checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.sources.scratch import fresh_folder


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component) where component is the smallest node id connected to it.

    Every node that appears in ``memberships`` gets a row.  Labels only ever
    fall, so the rounds end.
    """
    spark = memberships.sparkSession
    edges = memberships.select(F.col(node).alias("node"), F.col(group).alias("group")).where(
        F.col("node").isNotNull() & F.col("group").isNotNull()).distinct()
    edges_path = fresh_folder(spark, "components-edges")
    edges.write.parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    labels = edges.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        group_min = edges.join(labels, "node").groupBy("group").agg(F.min("label").alias("glabel"))
        offered = edges.join(group_min, "group").groupBy("node").agg(F.min("glabel").alias("offer"))
        proposed = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("_old"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"))
        parents = proposed.select(F.col("node").alias("label"), F.col("label").alias("_grand"))
        updated = proposed.join(parents, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label"),
            F.col("_old"))
        updated = updated.withColumn("_changed", F.col("label") < F.col("_old")).drop("_old")
        path = fresh_folder(spark, "components-labels")
        updated.write.parquet(path)
        written = spark.read.parquet(path)
        labels = written.select("node", "label")
        if written.where(F.col("_changed")).limit(1).count() == 0:
            return labels.withColumnRenamed("label", "component")
