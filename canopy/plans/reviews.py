"""Profiling queries over the review feed, one function per query.

Each function takes a SparkSession and the folder holding the ``reviews``
table and returns a lazy DataFrame. Statistics are built from one count table
per query, so the feed is scanned once and only a few dozen rows per
partition reach a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopy.functions.columns import HELPFUL, NOT_HELPFUL, UNKNOWN, category_key, is_train_key
from canopy.operators import features as feat
from canopy.operators import stats
from canopy.operators.frames import materialize
from canopy.sources.tables import read_reviews

FEATURES = feat.FEATURES
TARGET = feat.TARGET
ATTRIBUTES = feat.ATTRIBUTES


def features(spark: SparkSession, data_dir: str, keep=("review_id",)) -> DataFrame:
    return feat.parse_reviews(read_reviews(spark, data_dir), keep)


def _combos(spark: SparkSession, data_dir: str, keys: list[str] = (), train_only=False) -> DataFrame:
    keep = ["review_id", "product_category"]
    f = features(spark, data_dir, keep)
    if train_only:
        f = f.filter(is_train_key("review_id"))
    if "category" in keys:
        f = f.withColumn("category", category_key("product_category"))
    return stats.combo_counts(f, ATTRIBUTES, list(keys))


def _cells(combos: DataFrame, keys: list[str] = ()) -> DataFrame:
    return stats.cell_counts(combos, FEATURES, TARGET, list(keys))


def _with_all(spark: SparkSession, df: DataFrame, attributes: list[str]) -> DataFrame:
    """Left-join onto the attribute list so every attribute has a row."""
    return stats.attribute_list(spark, attributes).join(df, "attribute", "left")


# --- features -------------------------------------------------------------


def parse_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir)


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.validate_reviews(read_reviews(spark, data_dir))


def bin_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.bin_star_rating(read_reviews(spark, data_dir))


def bin_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.bin_review_length(read_reviews(spark, data_dir))


def yn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.yn_flags(read_reviews(spark, data_dir))


def label_helpful(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.label_helpful(read_reviews(spark, data_dir))


def select_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.select_attribute(features(spark, data_dir))


def attribute_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.attribute_domains(features(spark, data_dir), feat.domain_table(spark))


def branch_filter(spark: SparkSession, data_dir: str, attribute: str = "review_length") -> DataFrame:
    return feat.branch_filter(features(spark, data_dir), attribute, feat.domain_table(spark))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.drop_null_rows(features(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """First ``n`` parsed rows by review id, then features (false before true)."""
    order = [F.col("review_id").asc()] + [F.col(a).asc() for a in ATTRIBUTES]
    top = features(spark, data_dir).orderBy(*order).limit(n)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(pos.alias("pos"), *feat.FEATURE_COLUMNS)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    status = feat.with_parse_status(read_reviews(spark, data_dir))
    return status.agg(
        F.count_if(F.col("_reason").isNull()).alias("n_rows"),
        F.count_if(F.col("_reason").isNotNull()).alias("n_bad"),
    )


# --- counts and entropy ---------------------------------------------------


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.value_counts_of(_combos(spark, data_dir), ATTRIBUTES)


def contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cells(_combos(spark, data_dir)).select(
        "attribute", "value", TARGET, F.col("n").alias("n_rows")
    )


def marginal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = _cells(_combos(spark, data_dir))
    return cells.groupBy("attribute", "value").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col(TARGET) == HELPFUL, F.col("n")).otherwise(0)).alias("n_helpful"),
        F.sum(F.when(F.col(TARGET) == NOT_HELPFUL, F.col("n")).otherwise(0)).alias("n_not_helpful"),
    )


def entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = stats.value_counts_of(_combos(spark, data_dir), ATTRIBUTES)
    ent = stats.entropy_of(vals)
    return _with_all(spark, ent, ATTRIBUTES).select(
        "attribute",
        F.coalesce("entropy", F.lit(0.0)).alias("entropy"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
    )


def group_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    ge = stats.group_entropy_of(_cells(_combos(spark, data_dir)), TARGET)
    return ge.select("attribute", "value", "n_rows", "group_entropy")


def join_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entropy joined with the value's row count and its weighted share."""
    cells = _cells(_combos(spark, data_dir))
    ge = stats.group_entropy_of(cells, TARGET).select("attribute", "value", "group_entropy", "n_total")
    counts = cells.groupBy("attribute", "value").agg(F.sum("n").alias("n_rows"))
    j = ge.join(counts, ["attribute", "value"], "inner")
    return j.select(
        "attribute",
        "value",
        "group_entropy",
        "n_rows",
        (F.col("group_entropy") * F.col("n_rows") / F.col("n_total")).alias("weighted_entropy"),
    )


def _gains(spark: SparkSession, data_dir: str) -> DataFrame:
    g = stats.gains_of(_cells(_combos(spark, data_dir)), TARGET)
    zero = F.lit(0.0)
    return _with_all(spark, g, FEATURES).select(
        "attribute",
        "position",
        *[
            F.coalesce(c, zero).alias(c)
            for c in ("label_entropy", "split_joint", "split_shannon", "gain_joint", "gain_shannon")
        ],
    )


def split_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gains(spark, data_dir).select("attribute", F.col("split_joint").alias("split_entropy"))


def information_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gains(spark, data_dir).select(
        "attribute", F.col("gain_joint").alias("gain"), "label_entropy"
    )


def information_gain_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gains(spark, data_dir).select(
        "attribute", F.col("gain_shannon").alias("gain"), "label_entropy"
    )


def most_common_value(spark: SparkSession, data_dir: str) -> DataFrame:
    vals = stats.value_counts_of(_combos(spark, data_dir), ATTRIBUTES)
    modes = stats.mode_of(vals)
    return _with_all(spark, modes, ATTRIBUTES).select(
        "attribute",
        F.coalesce("mode", F.lit(UNKNOWN)).alias("mode"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def gain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    g = _gains(spark, data_dir)
    return g.select(
        "attribute",
        "gain_joint",
        "gain_shannon",
        stats.rank_by_gain(g, "gain_joint").alias("rank_joint"),
        stats.rank_by_gain(g, "gain_shannon").alias("rank_shannon"),
    )


def sampled_gain_ranking(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 12345
) -> DataFrame:
    """Gain ranking estimated from a Bernoulli sample of the parsed reviews.

    Columns: attribute, gain_joint, rank_joint, n_sample (rows in the sample).
    """
    sample = features(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    combos = stats.combo_counts(sample, ATTRIBUTES)
    g = _with_all(spark, stats.gains_of(_cells(combos), TARGET), FEATURES)
    g = g.select(
        "attribute",
        "position",
        F.coalesce("gain_joint", F.lit(0.0)).alias("gain_joint"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_sample"),
    )
    return g.select(
        "attribute", "gain_joint", stats.rank_by_gain(g, "gain_joint").alias("rank_joint"), "n_sample"
    )


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, entropy of review_length and of the label, gain of review_length, star mode."""
    return profile_of(spark, features(spark, data_dir))


def profile_of(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """The load profile of a feature table, as one row."""
    combos = stats.combo_counts(parsed, ATTRIBUTES)
    vals = stats.value_counts_of(combos, ATTRIBUTES)
    per_attr = _with_all(spark, stats.entropy_of(vals), ATTRIBUTES).join(
        stats.mode_of(vals).select("attribute", "mode"), "attribute", "left"
    )
    gains = stats.gains_of(_cells(combos), TARGET).select("attribute", "gain_joint")
    totals = vals.groupBy("attribute").agg(F.sum("n_rows").alias("total"))
    per_attr = per_attr.join(gains, "attribute", "left").join(totals, "attribute", "left")

    def pick(attr: str, c: str):
        return F.max(F.when(F.col("attribute") == attr, F.col(c)))

    return per_attr.agg(
        F.coalesce(pick(TARGET, "total"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(pick("review_length", "entropy"), F.lit(0.0)).alias("length_entropy"),
        F.coalesce(pick(TARGET, "entropy"), F.lit(0.0)).alias("label_entropy"),
        F.coalesce(pick("review_length", "gain_joint"), F.lit(0.0)).alias("length_gain"),
        F.coalesce(pick("star_rating", "mode"), F.lit(UNKNOWN)).alias("star_mode"),
    )


# --- split and per-category views ------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features(spark, data_dir).select("review_id", is_train_key("review_id").alias("is_train"))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    f = features(spark, data_dir, ("review_id", "product_category"))
    side = F.when(is_train_key("review_id"), F.lit("train")).otherwise(F.lit("test"))
    g = f.groupBy(category_key("product_category").alias("category"), side.alias("side")).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(TARGET) == HELPFUL).alias("n_helpful")
    )
    return g.withColumn("helpful_share", F.col("n_helpful") / F.col("n_rows"))


def _label_summary(combos: DataFrame, keys: list[str]) -> DataFrame:
    labels = combos.groupBy(*keys, TARGET).agg(F.sum("n").alias("n_rows"))
    w = Window.partitionBy(*keys)
    p = F.col("n_rows") / F.sum("n_rows").over(w)
    return labels.withColumn("_p", p).groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.col(TARGET) == HELPFUL, F.col("n_rows")).otherwise(0)).alias("n_helpful"),
        F.count("*").cast("int").alias("n_labels"),
        (F.sum(-F.col("_p") * F.log2("_p")) + F.lit(0.0)).alias("label_entropy"),
        F.min_by(F.col(TARGET), F.struct(-F.col("n_rows"), F.col(TARGET))).alias("majority"),
    )


def entropy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _label_summary(_combos(spark, data_dir, ["category"]), ["category"])
    return s.select("category", "n_rows", "n_helpful", "label_entropy", "majority")


def leaf_decision(spark: SparkSession, data_dir: str, threshold: int = 500) -> DataFrame:
    s = _label_summary(_combos(spark, data_dir, ["category"], train_only=True), ["category"])
    is_leaf = (F.col("n_rows") < threshold) | (F.col("n_labels") <= 1)
    return s.select("category", "n_rows", "n_labels", "majority", is_leaf.alias("is_leaf"))


def gain_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["category"]
    combos = materialize(_combos(spark, data_dir, keys))  # gains use the counts several times
    g = stats.gains_of(_cells(combos, keys), TARGET, keys)
    return g.select("category", "attribute", "n_rows", "gain_joint", "gain_shannon")


def best_split(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["category"]
    combos = materialize(_combos(spark, data_dir, keys, train_only=True))  # gains use the counts several times
    g = stats.gains_of(_cells(combos, keys), TARGET, keys)
    g = g.join(F.broadcast(stats.attribute_list(spark, FEATURES)), "attribute")
    best = stats.best_attribute(g, "gain_joint", keys)
    n = g.groupBy("category").agg(F.first("n_rows").alias("n_rows"))
    return best.join(n, "category").select("category", "best_attribute", "gain", "n_rows")


def mode_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common star bin and label per product, from conditional sums."""
    f = features(spark, data_dir, ("product_id",))
    g = f.groupBy("product_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("star_rating") == "low").alias("_low"),
        F.count_if(F.col(TARGET) == HELPFUL).alias("n_helpful"),
    )
    high = F.col("n_rows") - F.col("_low")
    star_mode = F.when(high >= F.col("_low"), F.lit("high")).otherwise(F.lit("low"))
    not_helpful = F.col("n_rows") - F.col("n_helpful")
    helpful_mode = F.when(F.col("n_helpful") >= not_helpful, F.lit(HELPFUL)).otherwise(
        F.lit(NOT_HELPFUL)
    )
    return g.select(
        "product_id", "n_rows", star_mode.alias("star_mode"), helpful_mode.alias("helpful_mode"), "n_helpful"
    )


def feature_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and helpful share per observed combination of the four features.

    This is the count table the trees learn from, one row per (star_rating,
    review_length, vine, verified_purchase) that occurs.
    """
    f = features(spark, data_dir)
    g = f.groupBy(*FEATURES).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col(TARGET) == HELPFUL).alias("n_helpful")
    )
    return g.withColumn("helpful_share", F.col("n_helpful") / F.col("n_rows"))


def daily_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed reviews per review day and label (rows without a valid date left out)."""
    f = features(spark, data_dir, ("review_date",))
    day = F.when(
        F.col("review_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_to_date(F.col("review_date"), "yyyy-MM-dd"),
    )
    return (
        f.select(day.alias("review_day"), TARGET)
        .filter(F.col("review_day").isNotNull())
        .groupBy("review_day", TARGET)
        .agg(F.count("*").alias("n_rows"))
    )
