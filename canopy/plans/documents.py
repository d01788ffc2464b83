"""The same statistics and trees on a table that is not reviews.

Labelled documents (``documents`` joined with ``labels``) predict their
quality label from language, source and a binned text length. Domains are
inferred from the data (observed values in binary string order), which
exercises multiway splits with more than two children per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.columns import bin_length, is_train_key, utf16_length
from canopy.operators import evaluation as ev
from canopy.operators import models as mdl
from canopy.operators import stats
from canopy.operators.frames import materialize
from canopy.operators.tree import fit_tree, observed_domains, route, tree_size
from canopy.plans.common import output_path, write_table
from canopy.sources.tables import read_table

ATTRIBUTES = ["lang", "source", "length_bin"]
TARGET = "quality"
THRESHOLD = 20
NULL_VALUE = "(null)"


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, lang, source, length_bin, quality as text, is_train)."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.coalesce(F.col("lang"), F.lit(NULL_VALUE)).alias("lang"),
        F.coalesce(F.col("source"), F.lit(NULL_VALUE)).alias("source"),
        bin_length(utf16_length("text")).alias("length_bin"),
    )
    labels = read_table(spark, data_dir, "labels").filter(F.col("quality").isNotNull())
    j = docs.join(labels.select("doc_id", F.col("quality").cast("string").alias(TARGET)), "doc_id")
    return j.withColumn("is_train", is_train_key("doc_id"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = labelled_documents(spark, data_dir)
    return materialize(rows.groupBy("is_train", *ATTRIBUTES, TARGET).agg(F.count("*").alias("n")))


def gain_ranking_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _counts(spark, data_dir)
    combos = counts.groupBy(*ATTRIBUTES, TARGET).agg(F.sum("n").alias("n"))
    gains = stats.gains_of(stats.cell_counts(combos, ATTRIBUTES, TARGET), TARGET)
    n_values = stats.value_counts_of(combos, ATTRIBUTES).groupBy("attribute").agg(
        F.count("*").cast("int").alias("n_values")
    )
    g = stats.attribute_list(spark, ATTRIBUTES).join(gains, "attribute", "left").join(
        n_values, "attribute", "left"
    )
    g = g.select(
        "attribute",
        "position",
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        F.coalesce("gain_joint", F.lit(0.0)).alias("gain_joint"),
        F.coalesce("gain_shannon", F.lit(0.0)).alias("gain_shannon"),
    )
    return g.select(
        "attribute", "n_values", "gain_joint", "gain_shannon",
        stats.rank_by_gain(g, "gain_joint").alias("rank_joint"),
    )


def _fit(spark: SparkSession, counts: DataFrame):
    domains = materialize(observed_domains(counts, ATTRIBUTES))
    train = counts.filter(F.col("is_train"))
    return fit_tree(train, ATTRIBUTES, TARGET, domains, THRESHOLD, weight="n")


def id3_fit_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes, _ = _fit(spark, _counts(spark, data_dir))
    return write_table(nodes, output_path(spark, "id3_fit_documents", "nodes"))


def train_evaluate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the hash-split train side, score the rest; store model and report."""
    out = output_path(spark, "train_evaluate_documents")
    counts = _counts(spark, data_dir)
    nodes, levels = _fit(spark, counts)
    nodes = write_table(nodes, f"{out}/nodes")
    test = counts.filter(~F.col("is_train"))
    routed = route(test, nodes, ATTRIBUTES, max_depth=max(levels - 1, 0))
    acc = materialize(ev.accuracy_of(routed, label=TARGET, weight="n"))
    text = mdl.tree_text(nodes.withColumn("model_id", F.lit("documents")))
    mdl.report_text(acc, text).coalesce(1).write.mode("overwrite").text(f"{out}/report")
    size = tree_size(nodes)
    sides = counts.agg(
        F.sum(F.when(F.col("is_train"), F.col("n")).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(~F.col("is_train"), F.col("n")).otherwise(0)).cast("long").alias("n_test"),
    )
    tree = size.select(F.struct("n_nodes", "n_leaves")).scalar()
    score = acc.select(F.struct("n_correct", "accuracy")).scalar()
    return sides.select(
        F.coalesce("n_train", F.lit(0)).alias("n_train"),
        F.coalesce("n_test", F.lit(0)).alias("n_test"),
        tree.alias("_t"),
        score.alias("_s"),
    ).select("n_train", "n_test", "_t.n_nodes", "_t.n_leaves", "_s.n_correct", "_s.accuracy")
