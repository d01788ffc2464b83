"""Running sums and places within groups of any size.

A plain window puts a whole group into one task. Here neighbours are dealt into buckets,
each bucket is worked on by itself, and the buckets' own sums are added. A bucket is a
column that never falls as the order goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sum_before(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long"))


def running_sums(values: DataFrame, keys: list[str], order: str, bucket: Column, sums: list[str]) -> DataFrame:
    """``values`` with ``<name>_below`` for each of ``sums``: its sum over smaller values of ``order``.

    There must be one row per ``keys`` and ``order``; keys must not be null.
    """
    bucketed = values.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order)
    before = Window.partitionBy(*keys).orderBy("_bucket")
    totals = bucketed.groupBy(*keys, "_bucket").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    offsets = totals.select(*keys, "_bucket", *[_sum_before(f"_{c}", before).alias(f"_{c}") for c in sums])
    return (
        bucketed.withColumns({f"{c}_below": _sum_before(c, inside) for c in sums})
        .join(offsets, [*keys, "_bucket"])
        .withColumns({f"{c}_below": F.col(f"{c}_below") + F.col(f"_{c}") for c in sums})
        .drop("_bucket", *[f"_{c}" for c in sums])
    )


def places(rows: DataFrame, key: str, bucket: Column, order: list[Column]) -> DataFrame:
    """``rows`` with ``place``, from 1 on within each ``key``: by ``bucket``, then by ``order``.

    ``key`` and ``bucket`` must not be null. ``rows`` is read twice, so store it first if it is costly.
    """
    bucketed = rows.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.select(key, "_bucket", _sum_before("_n", Window.partitionBy(key).orderBy("_bucket")).alias("_n"))
    inside = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order))
    return (
        bucketed.withColumn("_inside", inside)
        .join(offsets, [key, "_bucket"])
        .withColumn("place", F.col("_n") + F.col("_inside"))
        .drop("_bucket", "_n", "_inside")
    )
