"""Connected components of a link table, found in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.frames import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest node around it.

    With ``larger_only`` only neighbours above ``a`` move, else those below it and
    ``a`` itself do. Neither step splits or joins components.
    """
    near = materialize(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
    joined = links.join(near, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            near.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as (node, component).

    ``links`` has pairs (a, b) of long node ids; direction, repeats and loops don't
    matter. Nodes without a link are not returned. Each round turns stars around
    local minima into fewer, larger stars; the number of rounds grows with the
    logarithm of the longest chain, and the number of links never grows.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    stars = materialize(links.where("a <> b").select(a.alias("a"), b.alias("b")).distinct())
    known = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        known = state
        both = stars.union(stars.select("b", "a"))
        wide = materialize(_to_smallest(both, larger_only=True))
        stars = materialize(_to_smallest(wide, larger_only=False))
