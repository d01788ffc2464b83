"""Reduced-error pruning: cut back splits that don't help on rows a tree hasn't seen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.frames import materialize
from canopy.operators.tree import NODE_COLUMNS, route, tree_depth


def _ancestors(node_id: Column) -> Column:
    """The ids from the root down to ``node_id`` itself."""
    steps = F.split(node_id, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "."))


def prune_tree(
    nodes: DataFrame,
    held: DataFrame,
    attributes: list[str],
    target: str,
    keys: list[str] | tuple = (),
    weight: str = "n",
) -> DataFrame:
    """The node table without the splits that don't help on ``held``.

    ``nodes`` comes from ``fit_tree(..., majority=True)``; ``held`` holds counts of rows
    that didn't train it. From the deepest level up, an inner node becomes a leaf with its
    majority label if that is right for at least as many held rows as its subtree, pruned
    so far, predicts right. So a node that no held row reaches becomes a leaf as well.

    Rows are routed once and then counted at every node of their path, so each level
    only compares numbers of a table with one row for each node.
    """
    keys = list(keys)
    nodes = materialize(nodes)
    depth = tree_depth(nodes)
    ends = route(held, nodes, attributes, keys, depth).groupBy(*keys, "leaf_id", target).agg(F.sum(weight).alias("_n"))
    reached = ends.select(*keys, F.explode(_ancestors(F.col("leaf_id"))).alias("node_id"), F.col(target).alias("_label"), "_n")
    right = reached.join(nodes.select(*keys, "node_id", "majority"), keys + ["node_id"]).groupBy(*keys, "node_id")
    as_leaf = right.agg(F.sum(F.when(F.col("_label") == F.col("majority"), F.col("_n")).otherwise(0)).alias("_as_leaf"))
    judged = materialize(
        nodes.join(as_leaf, keys + ["node_id"], "left").select(
            *keys, "node_id", "parent_id", "depth", "prediction", F.coalesce("_as_leaf", F.lit(0)).alias("_as_leaf")
        )
    )
    below, cut = None, []
    for level in range(depth, -1, -1):
        here = judged.where(F.col("depth") == level)
        if below is None:
            here = here.withColumn("_subtree", F.lit(0).cast("long"))
        else:
            subtree = below.groupBy(*keys, F.col("parent_id").alias("node_id")).agg(F.sum("_right").alias("_subtree"))
            here = here.join(subtree, keys + ["node_id"], "left")
        # A leaf's majority is its prediction, except that an empty leaf is never right.
        inner = F.col("prediction").isNull()
        subtree = F.coalesce("_subtree", F.lit(0))
        below = materialize(
            here.select(
                *keys,
                "node_id",
                "parent_id",
                (inner & (F.col("_as_leaf") >= subtree)).alias("_cut"),
                F.when(inner, F.greatest("_as_leaf", subtree)).otherwise(F.col("_as_leaf")).alias("_right"),
            )
        )
        cut.append(below.where("_cut").select(*keys, "node_id"))
    cut = materialize(reduce(DataFrame.union, cut))
    above = nodes.select(*keys, F.col("node_id").alias("_node"), F.explode(_ancestors(F.col("node_id"))).alias("node_id"))
    gone = above.where("_node <> node_id").join(cut, keys + ["node_id"]).select(*keys, F.col("_node").alias("node_id")).distinct()
    left = nodes.join(gone, keys + ["node_id"], "left_anti").join(cut.withColumn("_cut", F.lit(True)), keys + ["node_id"], "left")
    is_cut = F.col("_cut").isNotNull()
    return left.withColumns(
        {
            "prediction": F.when(is_cut, F.col("majority")).otherwise(F.col("prediction")),
            "split_attribute": F.when(~is_cut, F.col("split_attribute")),
            "gain": F.when(~is_cut, F.col("gain")),
        }
    ).select(*keys, *NODE_COLUMNS)
