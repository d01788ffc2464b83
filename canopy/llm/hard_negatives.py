"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

For each anchor, its best rows of the same label are its positives. A positive's score
sets a *window*: rows of other labels that score within it are hard, but not so close
that they may be unlabelled positives. The best few of each window are returned.

Both searches are threshold joins after L2AP. A window starts with the threshold that a
sample of the rows fills it at. Every task then reads its rows in blocks:

1. The leading dimensions whose norms can't lift any pair to its threshold are left out
   of the block's index. All others are indexed.
2. Partial scores are accumulated over the indexed dimensions. A pair whose partial score
   and remaining norms stay below the anchor's threshold is dropped.
3. The few pairs that remain are completed, and thresholds rise to what each window holds.

Anchors are sent to the rows in chunks of a fixed size, so no vector is moved or paired up
by Spark. A task returns a few rows for each window, whatever the number of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.frames import materialize

POSITIVES = 5
NEGATIVES = 3
LEAST, MOST = 50, 95  # a negative's score, in hundredths of the positive's
CHUNK = 1 << 13  # anchors that are sent to all tasks at once
SAMPLE = 1 << 13  # rows, about, that set the first thresholds
BLOCK = 1024
_NONE = np.iinfo(np.int64).min


class Wanted(NamedTuple):
    """Anchors and the windows to fill: ``low``, ``high`` and ``floor`` have a row for each anchor."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    floor: np.ndarray  # scores below can't be among the best
    same: bool  # whether rows of the anchor's own label are wanted, or of all others
    k: int


def _matrix(lists: pa.ListArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; a short one counts as filled up with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), max(width, sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _pairs(q: np.ndarray, x: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of all pairs that score ``least``, one for each anchor, or more."""
    if np.abs(q).max(initial=0) * float(np.abs(x).max(initial=0)) * q.shape[1] < 2**53:
        q, x = q.astype(float), x.astype(float)  # exact, and much faster
    norms = [np.sqrt(np.cumsum(m.astype(float) ** 2, axis=1)) for m in (q, x)]
    # Dimensions before ``first`` aren't indexed: alone, they lift no pair to its threshold.
    reach = norms[0] * norms[1].max(0)
    first = int((reach < np.maximum(least, 0)[:, None]).all(0).sum())
    scores = q[:, first:] @ x[:, first:].T
    if not first:
        a, b = np.nonzero(scores >= least[:, None])
        return a, b, scores[a, b].astype(np.int64)
    left = [n[:, first - 1] for n in norms]
    a, b = np.nonzero(scores + left[0][:, None] * left[1] + 1 >= least[:, None])
    total = (scores[a, b] + np.einsum("ij,ij->i", q[a, :first], x[b, :first])).astype(np.int64)
    return a, b, total


def _fill(wanted):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        want: Wanted = wanted.value
        n, slots = want.low.shape
        scores = np.full((n * slots, want.k), _NONE)
        ids = np.full((n * slots, want.k), np.iinfo(np.int64).max)
        floor, high = want.floor.ravel().copy(), want.high.ravel()
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                x = _matrix(part.column("v"), want.vectors.shape[1])
                q = np.pad(want.vectors, ((0, 0), (0, x.shape[1] - want.vectors.shape[1])))
                own, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                a, b, score = _pairs(q, x, floor.reshape(n, slots).min(1))
                fits = ((want.labels[a] == labels[b]) == want.same) & (want.ids[a] != own[b])
                a, b, score = a[fits], b[fits], score[fits]
                window = (a[:, None] * slots + np.arange(slots)).ravel()
                b, score = np.repeat(b, slots), np.repeat(score, slots)
                fits = (score >= floor[window]) & (score <= high[window])
                window, score, found = window[fits], score[fits], own[b[fits]]
                some = np.unique(window)
                if not len(some):
                    continue
                window = np.concatenate([np.repeat(some, want.k), window])
                score = np.concatenate([scores[some].ravel(), score])
                found = np.concatenate([ids[some].ravel(), found])
                order = np.lexsort((found, -1 - score, window))
                window, score, found = window[order], score[order], found[order]
                first = np.searchsorted(window, some)[:, None] + np.arange(want.k)
                scores[some], ids[some] = score[first], found[first]
                floor[some] = np.maximum(floor[some], scores[some, -1])
        window, rank = np.nonzero(scores != _NONE)
        columns = {"anchor": window // slots, "slot": window % slots, "id": ids[window, rank], "score": scores[window, rank]}
        yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})

    return fill


def _best(rows: DataFrame, want: Wanted) -> DataFrame:
    """The best ``k`` rows of each window: (anchor, slot, rank, id, score)."""
    shared = rows.sparkSession.sparkContext.broadcast(want)  # CHUNK anchors at most
    found = rows.mapInArrow(_fill(shared), "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want.k)


def _filled(rows: DataFrame, sample: DataFrame, want: Wanted) -> DataFrame:
    """``_best`` with thresholds at which the sample alone fills the windows."""
    full = _best(sample, want).where(F.col("rank") == want.k).toPandas()
    floor = want.low.copy()
    floor[full["anchor"], full["slot"]] = full["score"]
    return _best(rows, want._replace(floor=floor))


def _mined(rows: DataFrame, sample: DataFrame, anchors: DataFrame) -> DataFrame:
    """Hard negatives of one chunk of anchors."""
    table = anchors.select("id", "label", "v").toArrow().combine_chunks()
    ids, labels = (table[c].to_numpy() for c in ("id", "label"))
    shape = len(ids), 1
    low, high = np.full(shape, _NONE + 1), np.full(shape, np.iinfo(np.int64).max)
    lists = table["v"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int64()))
    want = Wanted(ids, labels, _matrix(lists), low, high, low, True, POSITIVES)
    found = _filled(rows, sample, want).toPandas()  # POSITIVES for each anchor at most
    positive, score = np.zeros((2, len(ids), POSITIVES), np.int64)
    low, high = np.ones_like(score), np.zeros_like(score)  # windows without a positive stay empty
    at = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
    positive[at], score[at] = found["id"], found["score"]
    low[at], high[at] = -(-LEAST * score[at] // 100), MOST * score[at] // 100
    # No score lies in an empty window, so it must not lower its anchor's threshold.
    low = np.where(low <= high, low, np.iinfo(np.int64).max)
    best = _filled(rows, sample, want._replace(low=low, high=high, floor=low, same=False, k=NEGATIVES))
    names = [(int(a), int(s), int(ids[a]), int(positive[a, s]), int(score[a, s])) for a, s in zip(*at)]
    schema = "anchor long, slot long, anchor_id long, positive_id long, positive_score long"
    known = rows.sparkSession.createDataFrame(names, schema)
    return best.join(F.broadcast(known), ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def hard_negatives(vectors: DataFrame, is_anchor: Column, chunk: int = CHUNK, sample: int = SAMPLE) -> DataFrame:
    """For each anchor row of ``vectors`` (id, label, v) and positive, the best rows of its window.

    Scores are inner products of whole numbers; ties go to the smaller id. Rows with a
    null in any of the three take no part; rows that repeat in all three count once. An
    anchor is never compared with rows of its own id. Anchors without positives, and
    windows without rows, give no output.
    """
    rows = vectors.select("id", F.col("label").cast("long").alias("label"), "v").dropna().distinct()
    rows = materialize(rows.withColumn("anchor", is_anchor))
    n, anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    few = materialize(rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(max(1, n // sample))) == 0))
    chunks = 2 * anchors // chunk + 1  # half full on average, so that none holds much more than ``chunk``
    part = F.pmod(F.xxhash64("id", "v"), F.lit(chunks))
    return reduce(DataFrame.union, [_mined(rows, few, rows.where(F.col("anchor") & (part == k))) for k in range(chunks)])
