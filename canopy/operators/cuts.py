"""Cut points of numeric attributes, and gains of yes/no attributes, from label counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.ranking import running_sums
from canopy.operators.stats import GAIN_DECIMALS, JOINT

BUCKET_BITS = 12  # values that lie this close are summed up in one place


def _terms(part: Column, whole: Column) -> Column:
    """-p log2 p for p = part / whole, and 0 where there is no part."""
    p = part / whole
    return F.when(part > 0, -p * F.log2(p)).otherwise(0.0)


def _entropy(positive: Column, n: Column, whole: Column) -> Column:
    return _terms(positive, whole) + _terms(n - positive, whole)


def two_way_gain(positive: Column, n: Column, all_positive: Column, total: Column, criterion: str) -> Column:
    """The gain from telling ``n`` rows, ``positive`` of them positive, from all others.

    ``criterion`` is the formula of ``canopy.operators.stats``: joint or shannon.
    """
    split = F.lit(0.0)
    for p, k in ((positive, n), (all_positive - positive, total - n)):
        inner = _entropy(p, k, total if criterion == JOINT else k)
        split = split + F.when(k > 0, k / total * inner).otherwise(0.0)
    return _entropy(all_positive, total, total) - split


def value_bucket(value: str) -> Column:
    return F.shiftright(value, BUCKET_BITS)


def best_cuts(values: DataFrame, fixed: dict[str, int], criteria: dict[str, str]) -> DataFrame:
    """Per attribute and formula, the cut with the highest gain beside a fixed one.

    ``values`` counts rows per (attribute, value): n, and how many are positive. A cut c
    parts the values below c from the rest; every value but the smallest is tried, all in
    one pass over the running sums. Gains equal to 12 decimals go to the smaller cut.
    ``fixed`` names each attribute's fixed cut, ``criteria`` the formula behind each name.
    """
    cut = F.lit(None).cast("int")
    for attribute, value in fixed.items():
        cut = F.when(F.col("attribute") == attribute, value).otherwise(cut)
    below = F.col("value") < F.col("fixed_cut")
    totals = values.withColumn("fixed_cut", cut).groupBy("attribute", "fixed_cut").agg(
        F.sum("n").alias("total"),
        F.sum("positive").alias("all_positive"),
        F.coalesce(F.sum(F.when(below, F.col("n"))), F.lit(0)).alias("fixed_n"),
        F.coalesce(F.sum(F.when(below, F.col("positive"))), F.lit(0)).alias("fixed_positive"),
    )
    below = running_sums(values, ["attribute"], "value", value_bucket("value"), ["n", "positive"])
    tried = below.where("n_below > 0").join(F.broadcast(totals), "attribute")  # one row an attribute
    columns = ["total", "all_positive"]
    both = lambda p, n: {
        name: two_way_gain(F.col(p), F.col(n), F.col("all_positive"), F.col("total"), c) for name, c in criteria.items()
    }
    best = tried.groupBy("attribute").agg(
        *[
            F.max_by(F.struct("value", g.alias("gain")), F.struct(F.round(g, GAIN_DECIMALS), -F.col("value"))).alias(name)
            for name, g in both("positive_below", "n_below").items()
        ]
    )
    rows = [
        F.struct(F.lit(name).alias("formula"), F.col(name).alias("best"), g.alias("fixed_gain"))
        for name, g in both("fixed_positive", "fixed_n").items()
    ]
    return (
        totals.join(best, "attribute", "left")
        .select("attribute", "fixed_cut", *columns, F.explode(F.array(*rows)).alias("r"))
        .select("attribute", "r.formula", F.col("r.best.value").alias("best_cut"), F.col("r.best.gain").alias("best_gain"), "fixed_cut", "r.fixed_gain")
    )
