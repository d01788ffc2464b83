"""Train, score and evaluate helpfulness trees on the review feed.

The jobs cover the whole helpfulness workflow: parse the feed, split it 80/20
by a seeded hash of the review id, grow an ID3 tree on the train side
(threshold 500, four features, target ``helpful_vote``), score the test side
and report the accuracy and the tree.

At scale the whole job reads the feed once: parsed rows are reduced to a
count table ``(keys, is_train, features, label, n)`` with map-side partial
aggregation. Training, scoring and every metric then run on that table (a few
dozen rows per key), so no step after the first scan grows with the data.
Row-level outputs (``tree_predict``, ``pair_predictions``) route the test rows
themselves through the tree with broadcast joins, never a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.columns import category_key, is_train_key
from canopy.operators import evaluation as ev
from canopy.operators import features as feat
from canopy.operators import models as mdl
from canopy.operators.frames import materialize
from canopy.operators.tree import NODE_COLUMNS, fit_tree, level_summary, route, tree_size
from canopy.plans.common import output_path, write_table
from canopy.sources.tables import read_reviews

FEATURES = feat.FEATURES
TARGET = feat.TARGET
THRESHOLD = 500
SWEEP_THRESHOLDS = (100, 500, 2000, 10000)


def labelled(features: DataFrame, key: str = "review_id") -> DataFrame:
    """Features with ``is_train`` from the seeded hash split of ``key``."""
    return features.withColumn("is_train", is_train_key(key))


def split_counts(features: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Count table (keys, is_train, features, label, n) from one scan."""
    cols = list(keys) + ["is_train"] + FEATURES + [TARGET]
    f = labelled(features)
    return f.groupBy(*cols).agg(F.count("*").alias("n"))


def review_counts(spark: SparkSession, data_dir: str, keys: list[str] = ()) -> DataFrame:
    f = feat.parse_reviews(read_reviews(spark, data_dir), ["review_id", "product_category"])
    if "category" in keys:
        f = f.withColumn("category", category_key("product_category"))
    return materialize(split_counts(f, keys))


def fit_counts(
    counts: DataFrame,
    spark: SparkSession,
    criterion: str = "joint",
    threshold: int | str = THRESHOLD,
    keys: list[str] = (),
) -> tuple[DataFrame, int]:
    """Grow the helpfulness tree(s) on the train side of a count table."""
    train = counts.filter(F.col("is_train"))
    return fit_tree(
        train,
        FEATURES,
        TARGET,
        feat.domain_table(spark),
        threshold,
        criterion=criterion,
        keys=keys,
        weight="n",
    )


def score_counts(counts: DataFrame, nodes: DataFrame, levels: int, keys: list[str] = ()) -> DataFrame:
    """Route the test side of a count table; adds leaf_id and prediction."""
    test = counts.filter(~F.col("is_train"))
    return route(test, nodes, FEATURES, keys, max_depth=max(levels - 1, 0))


# --- node tables ------------------------------------------------------------


def _fit_and_store(spark: SparkSession, data_dir: str, name: str, criterion: str) -> DataFrame:
    nodes, _ = fit_counts(review_counts(spark, data_dir), spark, criterion)
    return write_table(nodes, output_path(spark, name, "nodes"))


def id3_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The helpfulness tree's node table (joint gain), written and read back."""
    return _fit_and_store(spark, data_dir, "id3_fit", "joint")


def id3_fit_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``id3_fit`` with splits chosen by textbook information gain."""
    return _fit_and_store(spark, data_dir, "id3_fit_shannon", "shannon")


def id3_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, _ = fit_counts(review_counts(spark, data_dir), spark)
    return level_summary(nodes)


def id3_fit_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One tree per normalised product category, trained in the same passes."""
    keys = ["category"]
    nodes, _ = fit_counts(review_counts(spark, data_dir, keys), spark, keys=keys)
    return write_table(
        nodes.select("category", *NODE_COLUMNS), output_path(spark, "id3_fit_by_category", "nodes")
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: tuple[int, ...] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Tree size and hold-out accuracy per minimum split size.

    The count table is replicated once per threshold (a handful of rows each)
    and all trees grow together, keyed by threshold.
    """
    counts = review_counts(spark, data_dir)
    keyed = counts.withColumn(
        "threshold", F.explode(F.array(*[F.lit(int(t)) for t in thresholds]))
    )
    keys = ["threshold"]
    nodes, levels = fit_counts(keyed, spark, threshold="threshold", keys=keys)
    scored = ev.accuracy_of(score_counts(keyed, nodes, levels, keys), keys, TARGET, weight="n")
    size = tree_size(nodes, keys).select("threshold", "n_nodes", "n_leaves")
    return size.join(scored, keys, "left").select(
        F.col("threshold").cast("int").alias("threshold"),
        "n_nodes",
        "n_leaves",
        F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
        F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
        "accuracy",
    )


# --- scoring the test side --------------------------------------------------


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feat.parse_reviews(read_reviews(spark, data_dir))
    return labelled(f).filter(~F.col("is_train")).drop("is_train")


def tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test row routed through the tree: review_id, label, leaf_id, prediction."""
    nodes, levels = fit_counts(review_counts(spark, data_dir), spark)
    routed = route(_test_rows(spark, data_dir), nodes, FEATURES, max_depth=max(levels - 1, 0))
    return routed.select("review_id", TARGET, "leaf_id", "prediction")


def pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.pair_predictions(tree_predict(spark, data_dir), TARGET)


def _scored(spark: SparkSession, data_dir: str, criterion: str = "joint"):
    counts = review_counts(spark, data_dir)
    nodes, levels = fit_counts(counts, spark, criterion)
    return counts, nodes, score_counts(counts, nodes, levels)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, routed = _scored(spark, data_dir)
    return ev.accuracy_of(routed, label=TARGET, weight="n")


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, routed = _scored(spark, data_dir)
    return ev.prediction_counts(routed, TARGET, weight="n")


def leaf_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    _, nodes, routed = _scored(spark, data_dir)
    return ev.leaf_accuracy(nodes, routed, TARGET, weight="n")


# --- whole jobs -------------------------------------------------------------


def evaluate_counts(
    spark: SparkSession, counts: DataFrame, out_dir: str, criterion: str = "joint", threshold: int = THRESHOLD
) -> DataFrame:
    """Train, store the model and report, score; one summary row.

    Writes ``<out_dir>/nodes`` (the node table) and ``<out_dir>/report`` (the
    results text, replacing an earlier report).
    """
    nodes, levels = fit_counts(counts, spark, criterion, threshold)
    nodes = write_table(nodes, f"{out_dir}/nodes")
    routed = score_counts(counts, nodes, levels)
    acc = materialize(ev.accuracy_of(routed, label=TARGET, weight="n"))
    text = mdl.tree_text(nodes.withColumn("model_id", F.lit("tree")))
    mdl.report_text(acc, text).coalesce(1).write.mode("overwrite").text(f"{out_dir}/report")
    sides = counts.agg(
        F.sum(F.when(F.col("is_train"), F.col("n")).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(~F.col("is_train"), F.col("n")).otherwise(0)).cast("long").alias("n_test"),
    )
    size = tree_size(nodes)
    tree = size.select(F.struct("n_nodes", "n_leaves", "n_unknown_leaves", "root_attribute")).scalar()
    score = acc.select(F.struct("n_correct", "accuracy")).scalar()
    return sides.select(
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        F.coalesce("n_test", F.lit(0)).alias("n_test"),
        tree.alias("_t"),
        score.alias("_s"),
    ).select(
        "n_train", "n_test", "_t.n_nodes", "_t.n_leaves", "_t.n_unknown_leaves", "_t.root_attribute",
        "_s.n_correct", "_s.accuracy",
    )


def quarantine_reviews(reviews: DataFrame, path: str) -> DataFrame:
    """Write the rows that do not parse, with their reason, and read them back."""
    return write_table(feat.validate_reviews(reviews), path)


def _train_evaluate(spark: SparkSession, data_dir: str, name: str, criterion: str) -> DataFrame:
    out = output_path(spark, name)
    reviews = read_reviews(spark, data_dir)
    quarantine_reviews(reviews, f"{out}/quarantine")
    f = feat.parse_reviews(reviews)
    counts = materialize(split_counts(f))
    return evaluate_counts(spark, counts, out, criterion)


def train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job end to end: quarantine, split, train, store, score, report."""
    return _train_evaluate(spark, data_dir, "train_evaluate", "joint")


def train_evaluate_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_evaluate(spark, data_dir, "train_evaluate_shannon", "shannon")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results report of the trained tree and return its text."""
    out = output_path(spark, "write_report")
    counts = review_counts(spark, data_dir)
    evaluate_counts(spark, counts, out).collect()
    return spark.read.text(f"{out}/report", wholetext=True).select(F.col("value").alias("report"))


def train_evaluate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: its own tree, scored on its own test rows."""
    keys = ["category"]
    counts = review_counts(spark, data_dir, keys)
    nodes, levels = fit_counts(counts, spark, keys=keys)
    routed = score_counts(counts, nodes, levels, keys)
    acc = ev.accuracy_of(routed, keys, TARGET, weight="n").select("category", "n_correct")
    sides = counts.groupBy("category").agg(
        F.sum(F.when(F.col("is_train"), F.col("n")).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(~F.col("is_train"), F.col("n")).otherwise(0)).cast("long").alias("n_test"),
    )
    size = tree_size(nodes, keys).select("category", "n_nodes")
    j = sides.join(size, keys, "left").join(acc, keys, "left")
    n_correct = F.coalesce(F.col("n_correct"), F.lit(0)).cast("long")
    return j.select(
        "category",
        "n_train",
        "n_test",
        F.coalesce("n_nodes", F.lit(0)).cast("long").alias("n_nodes"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct.cast("double"), F.col("n_test")).alias("accuracy"),
    )
