"""Connected components of a large graph with DataFrames only.

Groups sharing an attribute become *stars* around the group's smallest member (one aggregate),
never all pairs. Components are then found by min-label propagation with pointer jumping: each
round a node takes the smallest label among itself and its neighbours, then the label of its label.
Rounds repeat until no label changes (no round cap: the result is exact). Every round is
checkpointed to the session's checkpoint folder, which keeps lineage short and survives executor
loss. Joins on a node id route hot ids (hubs, giant components) through a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legacyshift.operators.lookup import hot_keys, skew_safe_left_join
from legacyshift.session import checkpoint_root

HOT_NODE_ROWS = 100_000


def star_edges(members: DataFrame, node: str, attribute: Column, hot_rows: int = HOT_NODE_ROWS) -> DataFrame:
    """Edges (node, hub) linking every node holding an attribute value to that value's smallest node.

    ``members`` holds one row per (node, attribute occurrence); NULL attributes link nothing. A value that
    ``hot_rows`` nodes or more hold, such as a large fleet's owner, is spread over many tasks.
    """
    pairs = members.select(F.col(node).alias("node"), attribute.alias("_a")).filter(
        F.col("_a").isNotNull()).distinct()
    hubs = pairs.groupBy(F.col("_a").alias("_hub_of")).agg(F.min("node").alias("hub"))
    return (skew_safe_left_join(pairs, hubs, "_a", "_hub_of", hot_rows, spread="node").select("node", "hub").filter(F.col("node") != F.col("hub"))
            .distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, hot_rows: int = HOT_NODE_ROWS) -> DataFrame:
    """``(node, component)`` where component is the smallest node of the node's component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``node`` and ``hub`` (undirected).
    """
    checkpoint_root(nodes.sparkSession)
    both = (edges.select(F.col("node").alias("src"), F.col("hub").alias("dst"))
            .unionByName(edges.select(F.col("hub").alias("src"), F.col("node").alias("dst")))
            .distinct().checkpoint(eager=True))
    hot_dst = hot_keys(both, "dst", hot_rows)
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:
        # smallest label among the neighbours, aggregated per node with a partial step
        seen = skew_safe_left_join(both, labels.select(F.col("node").alias("_n"), F.col("label").alias("_l")),
                                   "dst", "_n", hot=hot_dst, spread="src")
        best = seen.groupBy("src").agg(F.min("_l").alias("_nb"))
        stepped = (labels.join(best, F.col("node") == F.col("src"), "left")
                   .select("node", F.least("label", F.coalesce("_nb", "label")).alias("label")))
        # pointer jumping: take the label of the label
        hot_labels = hot_keys(stepped, "label", hot_rows)
        jumped = skew_safe_left_join(stepped, stepped.select(F.col("node").alias("_p"),
                                                             F.col("label").alias("_pl")),
                                     "label", "_p", hot=hot_labels, spread="node")
        new = jumped.select("node", F.least("label", F.coalesce("_pl", "label")).alias("label")) \
            .checkpoint(eager=True)
        changed = (new.join(labels.select("node", F.col("label").alias("_old")), "node")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def component_sizes(components: DataFrame, hot_rows: int = HOT_NODE_ROWS) -> DataFrame:
    """Each node with its component and the component's size (sizes pre-aggregated, hot ones broadcast)."""
    sizes = components.groupBy(F.col("component").alias("_c")).agg(F.count(F.lit(1)).alias("size"))
    hot = hot_keys(components, "component", hot_rows)
    return skew_safe_left_join(components, sizes, "component", "_c", hot=hot, spread="node")
