"""Scoring metrics for trained trees: accuracy, confusion counts, per-leaf accuracy.

Metrics that only need counts are computed on pre-aggregated rows: test rows
are first reduced to ``(keys, attributes, label, n)`` and only those few rows
are routed through the tree, so scoring cost no longer grows with the test
set after the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def correct(label: str = "helpful_vote", prediction: str = "prediction"):
    """True exactly when the prediction equals the label ('unknown' never does)."""
    return F.coalesce(F.col(label) == F.col(prediction), F.lit(False))


def pair_predictions(routed: DataFrame, label: str = "helpful_vote", id_col: str = "review_id") -> DataFrame:
    """Each routed row's true label and prediction, side by side on the same row."""
    return routed.select(id_col, label, "prediction", correct(label).alias("correct"))


def accuracy_of(
    routed: DataFrame, keys: list[str] = (), label: str = "helpful_vote", weight: str | None = None
) -> DataFrame:
    """n_test, n_correct and accuracy (null without rows) per key group."""
    w = F.lit(1) if weight is None else F.col(weight)
    g = routed.groupBy(*keys).agg(
        F.coalesce(F.sum(w), F.lit(0)).cast("long").alias("n_test"),
        F.coalesce(F.sum(F.when(correct(label), w).otherwise(0)), F.lit(0)).cast("long").alias("n_correct"),
    )
    return g.withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")))


def prediction_counts(
    routed: DataFrame, label: str = "helpful_vote", weight: str | None = None
) -> DataFrame:
    """Rows per (true label, prediction) that occur."""
    w = F.lit(1) if weight is None else F.col(weight)
    return routed.groupBy(label, "prediction").agg(F.sum(w).cast("long").alias("n_rows"))


def leaf_accuracy(
    nodes: DataFrame, routed: DataFrame, label: str = "helpful_vote", weight: str | None = None
) -> DataFrame:
    """Per leaf: its label, training rows, test rows it receives and correct ones."""
    w = F.lit(1) if weight is None else F.col(weight)
    hits = routed.groupBy("leaf_id").agg(
        F.sum(w).cast("long").alias("n_test"),
        F.sum(F.when(correct(label), w).otherwise(0)).cast("long").alias("n_correct"),
    )
    leaves = nodes.filter(F.col("prediction").isNotNull()).select(
        F.col("node_id").alias("leaf_id"), "prediction", F.col("n_rows").alias("n_train")
    )
    j = leaves.join(hits, "leaf_id", "left")
    return j.select(
        "leaf_id",
        "prediction",
        "n_train",
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test")).alias("accuracy"),
    )

