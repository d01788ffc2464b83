"""Repeated deliveries of reviews: duplicates, current versions, distinct counts.

A review can arrive several times: as an exact copy, or as a later version
with grown vote counts and a later ``received_at``. The feed guarantees that
two rows with the same ``review_id`` and ``received_at`` are identical, so a
version is identified by that pair and the long text columns never need to
take part in a shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "review_id"
VERSION = "received_at"


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Review ids delivered more than once, with rows, versions and exact copies.

    n_copies = n_rows - distinct rows; since equal (review_id, received_at)
    means equal rows, distinct rows are the distinct received_at values.
    """
    g = reviews.groupBy(KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(VERSION).alias("n_versions"),
        F.count_if(F.col(VERSION).isNull()).alias("_nulls"),
        F.min(VERSION).alias("first_received"),
        F.max(VERSION).alias("last_received"),
    )
    distinct_rows = F.col("n_versions") + F.when(F.col("_nulls") > 0, 1).otherwise(0)
    return g.filter(F.col("n_rows") > 1).select(
        KEY,
        "n_rows",
        "n_versions",
        (F.col("n_rows") - distinct_rows).alias("n_copies"),
        "first_received",
        "last_received",
    )


def latest_versions(rows: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per key: the row with the latest ``version`` (all columns kept).

    A ``max`` over a struct led by the version column, so each map task keeps
    only its latest row per key before the shuffle (partial aggregation).
    """
    others = [c for c in rows.columns if c not in (key, version)]
    latest = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_r")
    return rows.groupBy(key).agg(latest).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in [version] + others]
    ).select(*rows.columns)


def merge_latest(current: DataFrame, batch: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """Merge a batch into a current-version table.

    A new key is inserted; an existing one is replaced only by a row with a
    later version.
    """
    return latest_versions(current.unionByName(batch), key, version)


def replace_delivered(current: DataFrame, delivered: DataFrame, order: list[str], key: str = KEY) -> DataFrame:
    """Merge delivered rows into a table with one row per key; a delivered row replaces a stored one whole.

    Of several delivered rows with one key the last by the columns ``order`` wins. It is
    found with map-side combining, so a key that is delivered very often stays cheap.
    Merging the same rows again changes nothing.
    """
    others = [c for c in delivered.columns if c != key]
    last = F.max_by(F.struct(*others), F.struct(*order)).alias("_r")
    winners = delivered.groupBy(key).agg(last).select(key, *[F.col(f"_r.{c}").alias(c) for c in others])
    return current.join(winners.select(key), key, "left_anti").unionByName(winners).select(*current.columns)


def distinct_reviews_per_product(reviews: DataFrame) -> DataFrame:
    """(product_id, n_reviews): distinct review ids per product.

    Deduplicated on (product_id, review_id) first, with map-side partial
    aggregation, so a product holding a large share of rows is counted by
    many tasks before its final sum.
    """
    pairs = reviews.select("product_id", KEY).distinct()
    return pairs.groupBy("product_id").agg(F.count("*").alias("n_reviews"))


def top_by_count(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with most distinct reviews; ties by product_id."""
    counts = distinct_reviews_per_product(reviews)
    order = [F.col("n_reviews").desc(), F.col("product_id").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "n_reviews"
    )
