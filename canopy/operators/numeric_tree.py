"""Two-way classification trees that find their own cuts of numeric attributes.

All open nodes of a level are split together. Rows are counted per node, attribute and
value; running sums over the sorted values then score every cut in one pass. A level's
splits are a table of at most 2 ** depth rows, which Spark sends to the rows, so rows are
never shuffled to find their node.

The model is a node table: node_id ('r' at the root), parent_id, depth, split_attribute,
cut, gain, prediction and n_rows. Rows below ``cut`` go to the child '.00', others to '.01'.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.columns import UNKNOWN
from canopy.operators.cuts import two_way_gain, value_bucket
from canopy.operators.frames import materialize
from canopy.operators.ranking import running_sums
from canopy.operators.stats import SHANNON
from canopy.operators.tree import ROOT

DECIMALS = 9


def _value(attributes: list[str]) -> Column:
    """The row's value of its node's split attribute."""
    return F.coalesce(*[F.when(F.col("split_attribute") == a, F.col(a).cast("long")) for a in attributes])


def _descend(rows: DataFrame, nodes: DataFrame, attributes: list[str], how: str) -> DataFrame:
    """Rows moved from ``_node`` to its child; ``how`` says whether rows at leaves stay."""
    splits = nodes.where(F.col("split_attribute").isNotNull()).select(F.col("node_id").alias("_node"), "split_attribute", "cut")
    side = F.when(_value(attributes) < F.col("cut"), ".00").when(F.col("cut").isNotNull(), ".01").otherwise("")
    return rows.join(splits, "_node", how).withColumn("_node", F.concat("_node", side)).drop("split_attribute", "cut")


def _best_splits(cells: DataFrame, totals: DataFrame, attributes: list[str]) -> DataFrame:
    """Per node the cut with the highest gain above 0; the earlier attribute, then the smaller cut wins ties."""
    below = running_sums(cells, ["_node", "attribute"], "value", value_bucket("value"), ["n", "positive"])
    gain = two_way_gain(F.col("positive_below"), F.col("n_below"), F.col("all_positive"), F.col("total"), SHANNON)
    order = F.array_position(F.array(*[F.lit(a) for a in attributes]), F.col("attribute"))
    tried = below.where("n_below > 0").join(totals, "_node").withColumn("gain", F.round(gain, DECIMALS)).where("gain > 0")
    best = F.max_by(F.struct("attribute", "value", "gain"), F.struct("gain", -order, -F.col("value")))
    return tried.groupBy("_node").agg(best.alias("_b"))


def fit_numeric_tree(
    rows: DataFrame,
    attributes: list[str],
    target: str,
    labels: tuple[str, str],
    min_rows: int = 500,
    max_depth: int = 6,
    weight: str | None = None,
) -> DataFrame:
    """Train on ``rows`` with whole-number ``attributes`` and one of two ``labels`` in ``target``.

    A node stays a leaf at ``max_depth``, with fewer than ``min_rows`` rows, with one label
    only, or if no cut has a gain above 0. It predicts its most common label, the smaller
    one on a tie. Without rows the tree is one leaf that predicts 'unknown'. ``weight``
    names a column of counts. Rows with a null attribute or label must be left out before.
    """
    first, other = sorted(labels)
    n = F.lit(1) if weight is None else F.col(weight)
    counts = rows.groupBy(*attributes).agg(
        F.sum(n).cast("long").alias("n"), F.sum(F.when(F.col(target) == first, n).otherwise(0)).cast("long").alias("positive")
    )
    level_rows = materialize(counts).withColumn("_node", F.lit(ROOT))
    root = rows.sparkSession.range(1).select(F.lit(ROOT).alias("_node"))
    levels: list[DataFrame] = []
    for depth in range(max_depth + 1):
        values = level_rows.select("_node", "n", "positive", *[F.col(a).cast("long").alias(a) for a in attributes])
        cells = materialize(
            values.unpivot(["_node", "n", "positive"], list(attributes), "attribute", "value")
            .groupBy("_node", "attribute", "value")
            .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
        )
        totals = cells.where(F.col("attribute") == attributes[0]).groupBy("_node").agg(
            F.sum("n").alias("total"), F.sum("positive").alias("all_positive")
        )
        if not depth:
            totals = root.join(totals, "_node", "left").fillna(0)
        open_nodes = totals.where((F.col("total") >= min_rows) & F.col("all_positive").between(1, F.col("total") - 1))
        if depth < max_depth:
            found = totals.join(_best_splits(cells, open_nodes, attributes), "_node", "left")
        else:
            found = totals.withColumn("_b", F.lit(None).cast("struct<attribute:string,value:long,gain:double>"))
        majority = F.when(F.col("total") == 0, UNKNOWN).when(2 * F.col("all_positive") >= F.col("total"), first).otherwise(other)
        level = materialize(
            found.select(
                F.col("_node").alias("node_id"),
                F.when(F.lit(depth > 0), F.regexp_replace("_node", r"\.[0-9]+$", "")).alias("parent_id"),
                F.lit(depth).alias("depth"),
                F.col("_b.attribute").alias("split_attribute"),
                F.col("_b.value").alias("cut"),
                F.col("_b.gain").alias("gain"),
                F.when(F.col("_b").isNull(), majority).alias("prediction"),
                F.col("total").alias("n_rows"),
            )
        )
        levels.append(level)
        if level.where(F.col("split_attribute").isNotNull()).isEmpty():
            break
        level_rows = _descend(level_rows, level, attributes, "inner")
    return reduce(DataFrame.union, levels)


def route_numeric(rows: DataFrame, nodes: DataFrame, attributes: list[str], max_depth: int = 6) -> DataFrame:
    """``rows`` with the ``leaf_id`` each one reaches and its ``prediction``."""
    nodes = materialize(nodes)
    at = rows.withColumn("_node", F.lit(ROOT))
    for depth in range(max_depth):
        at = _descend(at, nodes.where(F.col("depth") == depth), attributes, "left")
    leaves = nodes.select(F.col("node_id").alias("_node"), "prediction")
    return at.join(leaves, "_node", "left").select(*rows.columns, F.col("_node").alias("leaf_id"), "prediction")
