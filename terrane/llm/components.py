"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from terrane.llm.tables import written


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest reachable node of every node in `links` (columns a, b).

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so the passes grow with the logarithm of a
    component's width.  Labels are written to `folder` after each pass.
    Returns columns node, component; a table without links gives no rows.
    """
    both = written(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), f"{folder}/links"
    )
    labels = written(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
        .select("node", F.least("node", "near").alias("component")),
        f"{folder}/labels-0",
    )
    step = 0
    while True:
        step += 1
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy("a").agg(F.min("component").alias("near"))
        )
        lower = written(
            labels.join(near, F.col("node") == F.col("a"))
            .select("node", F.col("component").alias("before"), F.least("component", "near").alias("via")),
            f"{folder}/lower-{step}",
        )
        jump = lower.select(F.col("node").alias("via_node"), F.col("via").alias("component"))
        labels = written(
            lower.join(jump, F.col("via") == F.col("via_node")).select("node", "component", "before"),
            f"{folder}/labels-{step}",
        )
        if labels.where("component <> before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
