"""Connected components of a link table, by joins that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import Stage


def connected_components(links: DataFrame, stage: Stage) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``: the smallest id reachable.

    Each pass gives every id the smallest label among its neighbours and
    then the label of that label, so long chains shorten by doubling.  A hub
    with many links is reduced by partial minima before its shuffle.
    """
    edges = stage.keep(
        links.select(F.col("a").alias("id"), F.col("b").alias("other"))
        .union(links.select(F.col("b"), F.col("a"))).distinct(), "edges")
    labels = stage.keep(
        edges.groupBy("id").agg(F.min("other").alias("low"))
        .select("id", F.least("id", "low").alias("component")), "labels")
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("component").alias("lowest"))
        moved = stage.keep(
            lower.join(jump, "low").select("id", "before", F.least("low", "lowest").alias("component")),
            "labels")
        labels = moved.select("id", "component")
        if moved.filter("before != component").isEmpty():
            return labels
