"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pairforge.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each linked node.

    ``links`` holds ``a`` and ``b`` of any orderable type; nodes without a
    link to another node are absent from the result.  Every round each node
    takes the smallest label among its neighbours, then its label's own label.
    Rounds are written under the checkpoint folder to cut lineage, and go on
    until no label changes: labels only ever fall, so they end.
    """
    spark = links.sparkSession
    work = work_dir(spark, "components")
    links.filter("a != b").select("a", "b").distinct().write.parquet(f"{work}/links")
    one_way = spark.read.parquet(f"{work}/links")
    both = one_way.union(one_way.select("b", "a")).distinct()
    both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")
    ).write.parquet(f"{work}/labels-0")
    labels = spark.read.parquet(f"{work}/labels-0")
    step = 0
    while True:
        step += 1
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        onward = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        moved = lower.join(onward, "via", "left").select(
            "node", F.least("via", F.coalesce("next", "via")).alias("component"), "old"
        )
        changes = Observation()
        moved.observe(changes, F.count(F.when(F.col("component") != F.col("old"), 1)).alias("n")).drop("old").write.parquet(
            f"{work}/labels-{step}"
        )
        labels = spark.read.parquet(f"{work}/labels-{step}")
        if not changes.get["n"]:
            return labels
