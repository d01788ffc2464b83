"""How far a helpfulness tree can be trusted, and which one serves.

Cross-validation, backtests over time and pruning all work on one count table of the
feed, with a column that tells which trees a row trains and which it tests. All trees of
a job grow together, keyed by that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.columns import category_key, fold_of, is_train_key
from canopy.operators import evaluation as ev
from canopy.operators import features as feat
from canopy.operators import models as mdl
from canopy.operators.frames import materialize
from canopy.operators.pruning import prune_tree as pruned
from canopy.operators.stats import combo_counts
from canopy.operators.tree import NODE_COLUMNS, fit_tree, route, tree_size
from canopy.plans.common import current_table, merge_versions, output_path, source_key, write_table
from canopy.plans.stored import MODEL_ATTRIBUTES, stored_models
from canopy.plans.training import FEATURES, TARGET, THRESHOLD, fit_counts, review_counts
from canopy.sources.tables import read_reviews

FOLDS = 5
TRAIN_FOLDS, PRUNE_FOLD, TEST_FOLD = (0, 1, 2), 3, 4
RETRAINED = "retrained"


def _fold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = feat.parse_reviews(read_reviews(spark, data_dir)).withColumn("fold", fold_of("review_id", FOLDS))
    return materialize(rows.groupBy("fold", *FEATURES, TARGET).agg(F.count("*").alias("n")))


def _evaluated(train: DataFrame, test: DataFrame, key: str) -> DataFrame:
    """One tree per value of ``key``, trained and scored on count tables.

    Returns the key, n_train, n_test, n_leaves, root_attribute, n_correct and accuracy.
    Every key of ``test`` or ``train`` has a row; without training rows, a lone leaf
    predicts 'unknown'.
    """
    spark = train.sparkSession
    nodes, levels = fit_tree(train, FEATURES, TARGET, feat.domain_table(spark), THRESHOLD, keys=[key], weight="n")
    nodes = materialize(nodes)
    scored = ev.accuracy_of(route(test, nodes, FEATURES, [key], levels - 1), [key], TARGET, weight="n")
    size = tree_size(nodes, [key]).select(key, "n_leaves", "root_attribute")
    trained = train.groupBy(key).agg(F.sum("n").alias("n_train"))
    number = lambda c, none=0: F.coalesce(c, F.lit(none)).cast("long").alias(c)
    return (
        trained.join(size, key, "left")
        .join(scored, key, "full")
        .select(key, number("n_train"), number("n_test"), number("n_leaves", 1), "root_attribute", number("n_correct"), "accuracy")
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and accuracy of the tree for each of five folds held out in turn.

    The last fold is the test side of the usual split, so its row agrees with
    ``train_evaluate``; the others show how far that result depends on the split.
    """
    counts = _fold_counts(spark, data_dir)
    held = F.explode(F.array(*[F.lit(k) for k in range(FOLDS)])).alias("held")
    train = counts.select("*", held).where("held <> fold").drop("fold")
    found = _evaluated(train, counts.withColumnRenamed("fold", "held"), "held")
    none = {"n_train": 0, "n_test": 0, "n_leaves": 1, "n_correct": 0}
    folds = spark.range(FOLDS).select(F.col("id").cast("int").alias("fold"))
    return folds.join(found.withColumnRenamed("held", "fold"), "fold", "left").fillna(none)


def prune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The helpfulness tree without the splits that don't help on unseen reviews.

    It grows on three of five folds and is pruned with the fourth. The node table is
    written for scoring; the report beside it compares size and accuracy on the last
    fold before and after.
    """
    out = output_path(spark, "prune_tree")
    counts = _fold_counts(spark, data_dir)
    train = counts.where(F.col("fold").isin(*TRAIN_FOLDS))
    domains = feat.domain_table(spark)
    grown, _ = fit_tree(train, FEATURES, TARGET, domains, THRESHOLD, weight="n", majority=True)
    grown = materialize(grown)
    held = counts.where(F.col("fold") == PRUNE_FOLD).drop("fold")
    nodes = write_table(pruned(grown, held, FEATURES, TARGET), f"{out}/nodes")
    both = materialize(
        grown.select(F.lit("grown").alias("tree"), *NODE_COLUMNS).union(nodes.select(F.lit("pruned"), *NODE_COLUMNS))
    )
    trees = F.explode(F.array(F.lit("grown"), F.lit("pruned"))).alias("tree")
    test = counts.where(F.col("fold") == TEST_FOLD).drop("fold").select("*", trees)
    scored = ev.accuracy_of(route(test, both, FEATURES, ["tree"]), ["tree"], TARGET, weight="n")
    write_table(tree_size(both, ["tree"]).join(scored, "tree", "left"), f"{out}/report")
    return nodes


def backtest_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quarter, a tree trained on all earlier reviews and tested on the new ones.

    A review that arrived before the quarter has been learned from, so its later versions
    don't test. Rows are counted per review, quarter and features first, which leaves a few
    rows of even the most repeated review to find its first quarter from.
    """
    rows = feat.parse_reviews(read_reviews(spark, data_dir), ["review_id", "received_at"])
    quarter = F.to_date(F.date_trunc("quarter", F.to_utc_timestamp("received_at", F.current_timezone())))
    per_review = rows.groupBy("review_id", quarter.alias("quarter"), *FEATURES, TARGET).agg(F.count("*").alias("n"))
    is_new = F.col("quarter") == F.min("quarter").over(Window.partitionBy("review_id"))
    counts = materialize(
        per_review.withColumn("_new", is_new)
        .groupBy("quarter", *FEATURES, TARGET)
        .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("_new"), F.col("n")).otherwise(0)).alias("n_new"))
    )
    # A few counts train every later quarter's tree; the list of quarters grows with time, not with the feed.
    quarters = counts.agg(F.sort_array(F.collect_set("quarter"))).scalar()
    known = counts.withColumn("_quarters", quarters)
    later = F.explode(F.filter("_quarters", lambda q: q > F.col("quarter"))).alias("quarter_start")
    train = known.select(later, *FEATURES, TARGET, "n")
    first = F.col("_quarters")[0]
    test = known.where(F.col("quarter") > first).select(F.col("quarter").alias("quarter_start"), *FEATURES, TARGET, F.col("n_new").alias("n"))
    found = _evaluated(materialize(train), test, "quarter_start")
    return found.select("quarter_start", "n_train", "n_test", "root_attribute", "n_correct", "accuracy")


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's reviews differ from all earlier ones, per attribute.

    ``drift`` is the Jensen-Shannon divergence in bits of the value shares: 0 for equal
    shares, 1 for no value in common. A value that the month lacks adds half its earlier
    share, so only values that occur in a month are looked at, not all values of all months.
    """
    month = F.to_date(F.date_trunc("month", F.to_utc_timestamp("received_at", F.current_timezone())))
    attributes = [*feat.ATTRIBUTES, "product_category"]
    rows = feat.parse_reviews(read_reviews(spark, data_dir), ["received_at", "product_category"])
    rows = rows.select(month.alias("month"), category_key("product_category").alias("product_category"), *feat.ATTRIBUTES)
    counts = materialize(
        combo_counts(rows, attributes, ["month"])
        .unpivot(["month", "n"], attributes, "attribute", "value")
        .groupBy("month", "attribute", "value")
        .agg(F.sum("n").alias("n"))
    )
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("month", "attribute").agg(F.sum("n").alias("n_rows"))
    sizes = sizes.withColumn("n_before", F.sum("n_rows").over(earlier("attribute"))).where("n_before > 0")
    seen = counts.withColumn("_before", F.coalesce(F.sum("n").over(earlier("attribute", "value")), F.lit(0)))
    p, q = F.col("n") / F.col("n_rows"), F.col("_before") / F.col("n_before")
    bits = lambda share: F.when(share > 0, -share * F.log2(share)).otherwise(0.0)
    shared = F.sum(bits((p + q) / 2) - (bits(p) + bits(q)) / 2)
    missing = (F.col("n_before") - F.sum("_before")) / F.col("n_before") / 2
    drift = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.round(shared + missing, 9)))
    return (
        seen.join(sizes, ["month", "attribute"])
        .groupBy("month", "attribute", "n_rows", "n_before")
        .agg(drift.alias("drift"))
    )


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a newly trained tree with the sound stored models and put the best into service.

    All candidates score the same held-out reviews. The best one's node table becomes the
    next version of the table that ``model_in_service`` reads, in a single step. A stored
    model keeps its place if the new tree is no better.
    """
    new, _ = fit_counts(review_counts(spark, data_dir), spark)
    stored = stored_models(spark, data_dir)
    faulty = mdl.check_models(stored, mdl.model_domains(spark)).select("model_id").distinct()
    candidate = F.concat_ws(":", F.col("is_new").cast("string"), "model_id").alias("candidate")
    columns = ["is_new", "model_id", *NODE_COLUMNS]
    nodes = stored.join(faulty, "model_id", "left_anti").withColumn("is_new", F.lit(False)).select(*columns)
    nodes = nodes.union(new.withColumns({"is_new": F.lit(True), "model_id": F.lit(RETRAINED)}).select(*columns))
    nodes = materialize(nodes.select(candidate, *columns))

    rows = feat.parse_reviews(read_reviews(spark, data_dir), ["review_id", "product_category"])
    test = materialize(
        rows.where(~is_train_key("review_id")).groupBy(*MODEL_ATTRIBUTES, TARGET).agg(F.count("*").alias("n"))
    )
    scored = mdl.score_with_models(test, nodes.drop("is_new", "model_id"), MODEL_ATTRIBUTES, ["candidate"])
    accuracy = ev.accuracy_of(scored, ["candidate"], TARGET, weight="n")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    compared = nodes.select("candidate", "is_new", "model_id").distinct().join(accuracy, "candidate", "left")
    order = Window.orderBy(F.desc("n_correct"), "is_new", "model_id")  # one row for each model
    ranked = materialize(
        compared.select("candidate", "is_new", "model_id", number("n_test"), number("n_correct"), "accuracy")
        .withColumn("in_service", F.row_number().over(order) == 1)
    )
    best = nodes.join(ranked.where("in_service").select("candidate"), "candidate", "left_semi").drop("candidate")
    merge_versions(spark, _service_path(spark, data_dir), lambda _: best)
    return ranked.drop("candidate")


def _service_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "promote_model", source_key(data_dir), "in_service")


def model_in_service(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The node table that ``promote_model`` chose last, or None before its first run."""
    return current_table(spark, _service_path(spark, data_dir))
