"""Approximate profiles in one pass: distinct reviewers, heavy products, quantiles.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts,
Greenwald-Khanna summaries for quantiles), which combine partial results per
task, so a category holding a third of all rows costs no single task more than
its own share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.functions.columns import category_key, utf16_length

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by(df: DataFrame, group: Column, value: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(group, n_rows, est_distinct) with an HLL++ estimate of distinct ``value``."""
    return df.groupBy(group.alias("group")).agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct(value, rsd).cast("double").alias("est_distinct"),
    )


def approx_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per normalised product category."""
    g = approx_distinct_by(reviews, category_key("product_category"), "customer_id")
    return g.select(F.col("group").alias("category"), "n_rows", F.col("est_distinct").alias("est_reviewers"))


def approx_review_length_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of body length per category."""
    n = utf16_length("review_body")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    g = reviews.groupBy(category_key("product_category").alias("category")).agg(
        F.count("*").alias("n_rows"), q.alias("_q")
    )
    return g.select(
        "category",
        "n_rows",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def heavy_products(reviews: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all rows: (product_id, est_rows, share).

    Per-product counts are combined on the map side, so the hot product costs
    one partial row per task; the total comes from the same aggregate through
    a scalar subquery. The counts are exact, which is within any error bound.
    """
    counts = reviews.groupBy("product_id").agg(F.count("*").alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= F.lit(min_share) * total).select(
        "product_id",
        F.col("_n").cast("double").alias("est_rows"),
        (F.col("_n") / total).alias("share"),
    )
