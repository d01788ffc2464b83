"""Exact search for the highest inner products, with blocks that can't win skipped.

Vectors are ordered so that neighbours look alike and cut into ranges, and ranges
into blocks. A block knows the largest and smallest value of each component among
its vectors. For a query these give a bound that no vector of the block exceeds.
Blocks are scored from the highest bound down until the next bound lies below the
query's k-th best score so far.

Spark pairs every range with every chunk of the queries. Both have a bounded size,
so each pair is one small task-sized piece however large the table is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from canopy.operators.frames import materialize

TOP = 20
RANGE = 1 << 14  # vectors in a range
CHUNK = 1 << 12  # queries in a chunk
BLOCK = 128  # vectors in a block
_NONE = np.iinfo(np.int64).min


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)  # a short vector counts as filled up with zeros
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; floats serve as long as no sum can pass their 53 bits."""
    largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _best(k: int):
    def best(items: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(items) or not len(queries):
            return pd.DataFrame({"row": [], "query_id": [], "id": [], "score": []}, dtype=np.int64)
        items = items.sort_values(["likeness", "id"])
        width = max(items["v"].str.len().max(), queries["v"].str.len().max())
        x, q = _matrix(items["v"], width), _matrix(queries["v"], width)
        ids, own = items["id"].to_numpy(), queries["query_id"].to_numpy()
        cuts = np.arange(0, len(x), BLOCK)
        high, low = np.maximum.reduceat(x, cuts), np.minimum.reduceat(x, cuts)
        bound = _product(np.maximum(q, 0), high) + _product(np.minimum(q, 0), low)
        order = np.argsort(-bound, axis=1, kind="stable")
        scores = np.full((len(q), k), _NONE)
        found = np.full((len(q), k), np.iinfo(np.int64).max)
        for step in range(len(cuts)):
            block = order[:, step]
            open_ = np.flatnonzero(bound[np.arange(len(q)), block] >= scores[:, -1])
            if not len(open_):
                break
            for b in np.unique(block[open_]):
                who = open_[block[open_] == b]
                part = slice(cuts[b], cuts[b] + BLOCK)
                new = _product(q[who], x[part])
                new[own[who][:, None] == ids[part][None, :]] = _NONE
                some = (new >= scores[who, -1:]).any(1)
                who, new = who[some], new[some]
                all_scores = np.concatenate([scores[who], new], axis=1)
                all_ids = np.concatenate([found[who], np.broadcast_to(ids[part], new.shape)], axis=1)
                top = np.lexsort((all_ids, -1 - all_scores), axis=1)[:, :k]
                scores[who] = np.take_along_axis(all_scores, top, 1)
                found[who] = np.take_along_axis(all_ids, top, 1)
        at, place = np.nonzero(scores != _NONE)
        return pd.DataFrame(
            {"row": queries["row"].to_numpy()[at], "query_id": own[at], "id": found[at, place], "score": scores[at, place]}
        )

    return best


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if any is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def search(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The ``k`` best (query_id, rank, id, score) for each query row of ``vectors`` (id, v).

    Every row is a candidate for every query but those with its own id. Ties go to the
    smaller id. Rows with a null id or vector take no part; rows that repeat both count
    once.
    """
    likeness = F.aggregate(F.slice("v", 1, 16), F.lit(0), lambda bits, x: 2 * bits + (x >= 0).cast("int"))
    rows = materialize(vectors.where("id IS NOT NULL AND v IS NOT NULL").distinct().withColumn("likeness", likeness))
    ranges = -(-rows.count() // RANGE) or 1
    items = materialize(rows.repartitionByRange(ranges, "likeness", "id").withColumn("range", F.spark_partition_id()))
    queries = materialize(rows.where(is_query).select(F.monotonically_increasing_id().alias("row"), F.col("id").alias("query_id"), "v"))
    last = items.agg(F.coalesce(F.max("range"), F.lit(0))).first()[0]
    chunks = -(-queries.count() // CHUNK) or 1
    chunk = F.pmod(F.xxhash64("row"), F.lit(chunks))
    left = items.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    right = queries.withColumns({"chunk": chunk, "range": F.explode(F.sequence(F.lit(0), F.lit(last)))})
    best = (
        left.groupBy("range", "chunk")
        .cogroup(right.groupBy("range", "chunk"))
        .applyInPandas(_best(k), "row long, query_id long, id long, score long")
    )
    order = W.partitionBy("row").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
