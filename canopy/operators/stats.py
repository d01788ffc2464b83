"""Frequencies, modes, entropy and information gain over categorical columns.

Every statistic is derived from one count table: the input is first reduced
with ``groupBy(keys, attributes, target).count()`` (partial aggregation on the
map side, so a hot key costs one row per partition), then unpivoted into cells
``(keys, attribute, value, target, n)``. The cells are tiny compared with the
input, so the window sums and joins that follow never touch raw rows.

Two gain formulas are offered:

    joint   H(T) - sum_a (n_a/N) * sum_t -(n_ta/N)   * log2(n_ta/N)
    shannon H(T) - sum_a (n_a/N) * sum_t -(n_ta/n_a) * log2(n_ta/n_a)

``joint`` is the default and the one the review jobs use (it divides the inner
proportions by all rows, can be negative, and scores a perfect balanced
predictor 0.5); ``shannon`` is the textbook definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

JOINT, SHANNON = "joint", "shannon"
CRITERIA = (JOINT, SHANNON)
GAIN_DECIMALS = 12


def _neg_plogp(p: Column) -> Column:
    return -p * F.log2(p)


def attribute_list(spark: SparkSession, attributes: list[str]) -> DataFrame:
    """(attribute, position) for each attribute, in the given order."""
    return spark.createDataFrame(
        [(a, i) for i, a in enumerate(attributes)], "attribute string, position int"
    )


def combo_counts(
    df: DataFrame, columns: list[str], keys: list[str] = (), weight: str | None = None
) -> DataFrame:
    """Rows per combination of ``keys`` and ``columns`` (values as text), as ``n``."""
    w = F.count("*") if weight is None else F.sum(F.col(weight).cast("long"))
    cols = [F.col(k) for k in keys] + [F.col(c).cast("string").alias(c) for c in columns]
    return df.groupBy(*cols).agg(w.alias("n"))


def cell_counts(
    combos: DataFrame, attributes: list[str], target: str, keys: list[str] = ()
) -> DataFrame:
    """Unpivot combination counts into (keys, attribute, value, target, n)."""
    ids = list(keys) + [target, "n"]
    return (
        combos.unpivot(ids, list(attributes), "attribute", "value")
        .groupBy(*keys, "attribute", "value", target)
        .agg(F.sum("n").alias("n"))
    )


def value_counts_of(
    combos: DataFrame, attributes: list[str], keys: list[str] = ()
) -> DataFrame:
    """(keys, attribute, value, n_rows) for each observed value."""
    return (
        combos.unpivot(list(keys) + ["n"], list(attributes), "attribute", "value")
        .groupBy(*keys, "attribute", "value")
        .agg(F.sum("n").alias("n_rows"))
    )


def entropy_of(values: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Entropy in bits and number of observed values per (keys, attribute).

    ``values`` holds (keys, attribute, value, n_rows); proportions are taken of
    all rows of the group, so a single value or no rows gives 0.
    """
    total = F.sum("n_rows").over(Window.partitionBy(*keys, "attribute"))
    return (
        values.withColumn("_p", F.col("n_rows") / total)
        .groupBy(*keys, "attribute")
        .agg(
            (F.sum(_neg_plogp(F.col("_p"))) + F.lit(0.0)).alias("entropy"),
            F.count("*").cast("int").alias("n_values"),
        )
    )


def mode_of(values: DataFrame, keys: list[str] = ()) -> DataFrame:
    """Most common value per (keys, attribute); the smallest value wins ties."""
    return values.groupBy(*keys, "attribute").agg(
        F.min_by(F.struct(F.col("value"), F.col("n_rows")), F.struct(-F.col("n_rows"), F.col("value"))).alias("_m")
    ).select(*keys, "attribute", F.col("_m.value").alias("mode"), F.col("_m.n_rows").alias("n_rows"))


def cell_terms(cells: DataFrame, target: str, keys: list[str] = ()) -> DataFrame:
    """Cells with n_total (group rows), n_a (rows with the value) and both inner terms."""
    by_attr = Window.partitionBy(*keys, "attribute")
    by_value = Window.partitionBy(*keys, "attribute", "value")
    return (
        cells.withColumn("n_total", F.sum("n").over(by_attr))
        .withColumn("n_a", F.sum("n").over(by_value))
        .withColumn("_joint", _neg_plogp(F.col("n") / F.col("n_total")))
        .withColumn("_shannon", _neg_plogp(F.col("n") / F.col("n_a")))
    )


def group_entropy_of(cells: DataFrame, target: str, keys: list[str] = ()) -> DataFrame:
    """Per (keys, attribute, value): n_rows, N and both inner label entropies.

    ``group_entropy`` is the joint term sum_t -(n_ta/N) log2(n_ta/N);
    ``value_entropy`` is the textbook term with n_ta/n_a.
    """
    return (
        cell_terms(cells, target, keys)
        .groupBy(*keys, "attribute", "value")
        .agg(
            F.first("n_a").alias("n_rows"),
            F.first("n_total").alias("n_total"),
            (F.sum("_joint") + F.lit(0.0)).alias("group_entropy"),
            (F.sum("_shannon") + F.lit(0.0)).alias("value_entropy"),
        )
    )


def label_entropy_of(cells: DataFrame, target: str, keys: list[str] = ()) -> DataFrame:
    """Label entropy per (keys, attribute); equal for every attribute of a group."""
    labels = cells.groupBy(*keys, "attribute", target).agg(F.sum("n").alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy(*keys, "attribute"))
    return (
        labels.withColumn("_p", F.col("n_rows") / total)
        .groupBy(*keys, "attribute")
        .agg((F.sum(_neg_plogp(F.col("_p"))) + F.lit(0.0)).alias("label_entropy"))
    )


def gains_of(cells: DataFrame, target: str, keys: list[str] = ()) -> DataFrame:
    """Split entropies and gains per (keys, attribute) under both criteria.

    Columns: keys, attribute, n_rows, label_entropy, split_joint,
    split_shannon, gain_joint, gain_shannon.
    """
    per_value = group_entropy_of(cells, target, keys)
    share = F.col("n_rows") / F.col("n_total")
    split = per_value.groupBy(*keys, "attribute").agg(
        F.first("n_total").alias("n_rows"),
        (F.sum(share * F.col("group_entropy")) + F.lit(0.0)).alias("split_joint"),
        (F.sum(share * F.col("value_entropy")) + F.lit(0.0)).alias("split_shannon"),
    )
    h = label_entropy_of(cells, target, keys)
    return split.join(h, list(keys) + ["attribute"]).select(
        *keys,
        "attribute",
        "n_rows",
        "label_entropy",
        "split_joint",
        "split_shannon",
        (F.col("label_entropy") - F.col("split_joint") + F.lit(0.0)).alias("gain_joint"),
        (F.col("label_entropy") - F.col("split_shannon") + F.lit(0.0)).alias("gain_shannon"),
    )


def gain_column(criterion: str) -> str:
    if criterion not in CRITERIA:
        raise ValueError(f"criterion must be one of {CRITERIA}, not {criterion!r}")
    return "gain_joint" if criterion == JOINT else "gain_shannon"


def rank_by_gain(gains: DataFrame, gain_col: str, keys: list[str] = ()) -> Column:
    """Rank 1 for the highest gain rounded to 12 decimals; earlier attribute first."""
    w = Window.partitionBy(*keys).orderBy(
        F.round(F.col(gain_col), GAIN_DECIMALS).desc(), F.col("position").asc()
    )
    return F.row_number().over(w).cast("int")


def best_attribute(gains: DataFrame, gain_col: str, keys: list[str] = ()) -> DataFrame:
    """The attribute with the highest rounded gain per group; earlier wins ties.

    ``gains`` needs a ``position`` column giving the candidate order.
    """
    order = F.struct(F.round(F.col(gain_col), GAIN_DECIMALS), -F.col("position"))
    best = F.max_by(F.struct(F.col("attribute"), F.col(gain_col).alias("gain")), order)
    return gains.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, F.col("_b.attribute").alias("best_attribute"), F.col("_b.gain").alias("gain")
    )
