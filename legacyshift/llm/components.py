"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legacyshift.session import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Every round each node takes the smallest component among its neighbours and then the component of
    that node, so long chains close in few rounds. Rounds are written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(
        "a <> b").distinct().checkpoint()
    state = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("component")).checkpoint()
    while True:
        other = state.select(F.col("node").alias("b"), F.col("component").alias("near"))
        best = (edges.join(other, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        step = state.join(best, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        jump = state.select(F.col("node").alias("to"), F.col("component").alias("far"))
        after = step.join(jump, "to").select(
            "node", "old", F.least("to", "far").alias("component")).checkpoint()
        state = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return state
