"""Bounded samples of labelled documents for fitting a classifier on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    target: str,
    usable: Column,
    rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[list[str], list[int], float]:
    """Up to ``rows`` texts of each class, their labels, and the share of class 1.

    ``usable`` is a condition on the id. Ids are picked in hash order from the label
    table, so the texts of at most 2 * ``rows`` documents are read to the driver. An
    id with both labels, or without a text, is left out.
    """
    known = (
        labels.where(usable & F.col(target).isin(0, 1))
        .groupBy(id_col)
        .agg(F.min(target).alias("low"), F.max(target).alias("label"))
        .where("low = label")
        .select(F.col(id_col).alias("id"), "label")
    )
    share = known.agg(F.avg("label")).first()[0]
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(rows)
        picked = part if picked is None else picked.union(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    found = texts.join(F.broadcast(picked), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    taken = found.orderBy(F.xxhash64("id"), "id").select("text", "label").limit(2 * rows).collect()
    return [r[0] for r in taken], [r[1] for r in taken], 0.5 if share is None else float(share)


def fit_logistic(x, y, weight, penalty: float = 1e-2):
    """Weights of a logistic regression on the columns of ``x``, by Newton's method."""
    import numpy as np

    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - penalty * w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
        w += np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return w
