"""Removal of long passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. Every word covered by
a window whose word sequence also starts in a document with a smaller id goes.

Windows are not compared one by one. Each window is known by its *anchor*, the
run of ``anchor`` words with the smallest hash inside it, so equal windows have
equal anchors and neighbouring windows mostly share one. Windows in a row with
one anchor form a *span*, about one span for every twenty words.

1. The first pass counts anchors, once per document, in a count-min sketch per
   partition. The sketches are merged. They never count too low, so an anchor
   that the merged sketch has seen once lies in one document only.
2. The second pass emits the spans whose anchor may repeat, with their windows'
   hashes. Spark groups them exactly: by whole span first, and window by window
   where documents share an anchor but not the words around it.

The sketch has a fixed size. With far more anchors than cells it lets more spans
through to the exact grouping; the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import words as w
from canopy.llm.columns import free_name, schema_with, without
from canopy.operators.frames import materialize

WINDOW = 50
ANCHOR = 10
SKETCH_ROWS = 2
SKETCH_CELLS = 1 << 25  # in each row; a power of two
_SLICE = 1 << 20  # cells that are merged in one place
_STEP = 1 << 17
_POW, _INV = w.powers(0xC2B2AE3D27D4EB4F, _STEP + 4096)

SPAN_COLUMNS = "id long, version long, anchor long, content long, start int, n int, windows array<long>"


def _spans(words: w.Words, window: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Spans of all rows, in steps of bounded memory.

    Yields the row, anchor, content hash, first window and number of windows of
    each span, and the window hashes with the place of each span's first one.
    """
    h = w.hashes(words)
    row = words.row_of_word()
    for at in range(0, len(h) - window + 1, _STEP):
        part = h[at : at + _STEP + window - 1]
        n = len(part) - window + 1
        total = np.concatenate([[np.uint64(0)], np.cumsum(part * _POW[: len(part)], dtype=np.uint64)])
        low = w.mix((total[anchor:] - total[:-anchor]) * _INV[: len(part) - anchor + 1])
        wide, want = 1, window - anchor + 1
        while 2 * wide <= want:
            low = np.minimum(low[:-wide], low[wide:])
            wide *= 2
        if wide < want:
            low = np.minimum(low[: wide - want], low[want - wide :])
        whole = row[at : at + n] == row[at + window - 1 : at + window - 1 + n]
        new = whole.copy()
        new[1:] &= ~whole[:-1] | (low[1:] != low[:-1])
        last = whole.copy()
        last[:-1] &= ~whole[1:] | (low[1:] != low[:-1])
        a, b = np.flatnonzero(new), np.flatnonzero(last) + 1
        if len(a):
            content = w.mix((total[b + window - 1] - total[a]) * _INV[a] + (b - a).astype(np.uint64))
            each = (total[window:] - total[:-window]) * _INV[:n]
            yield row[at + a], low[a], content, at + a - words.first[row[at + a]], b - a, each, a


def _cells(anchors: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The anchor's cell in each row of the sketch."""
    for k in range(SKETCH_ROWS):
        yield (w.mix(anchors + np.uint64(k + 1)) & np.uint64(cells - 1)).astype(np.int64)


def _sketch(window: int, anchor: int, cells: int):
    """Each partition's sketch: per slice, which cells were met and which were met again."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((SKETCH_ROWS, cells), np.uint8)  # counts stop at two
        for batch in batches:
            for part in w.slices(batch, "text"):
                for row, low, *_ in _spans(w.find(*w.buffers(part.column("text"))), window, anchor):
                    order = np.lexsort((low, row))
                    row, low = row[order], low[order]
                    once = np.ones(len(low), bool)
                    once[1:] = (row[1:] != row[:-1]) | (low[1:] != low[:-1])
                    for counts, cell in zip(seen, _cells(low[once], cells)):
                        cell, times = np.unique(cell, return_counts=True)
                        counts[cell] = np.minimum(counts[cell] + np.minimum(times, 2), 2)
        wide = min(_SLICE, cells)
        for k, counts in enumerate(seen.reshape(-1, wide)):
            if counts.any():
                met, again = np.packbits(counts > 0).tobytes(), np.packbits(counts > 1).tobytes()
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "met": [met], "again": [again]})

    return count


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up sketches slice by slice."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for k, met, again in zip(*(c.to_pylist() for c in batch.columns)):
            met, again = np.frombuffer(met, np.uint8), np.frombuffer(again, np.uint8)
            if k in sums:
                had, repeated = sums[k]
                met, again = had | met, repeated | again | (had & met)
            sums[k] = met, again
    for k, (_, again) in sums.items():
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "again": [again.tobytes()]})


def _repeated_spans(sketch, window: int, anchor: int, cells: int):
    """Spans whose anchor every row of the merged sketch has counted twice."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = min(_SLICE, cells)
        bits = np.zeros((SKETCH_ROWS * cells // wide, wide // 8), np.uint8)
        for k, again in sketch.value:
            bits[k] = np.frombuffer(again, np.uint8)
        bits = bits.reshape(SKETCH_ROWS, -1)
        for batch in batches:
            for part in w.slices(batch, "text"):
                for row, low, content, start, n, each, at in _spans(w.find(*w.buffers(part.column("text"))), window, anchor):
                    maybe = np.ones(len(low), bool)
                    for known, cell in zip(bits, _cells(low, cells)):
                        maybe &= (known[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                    k = np.flatnonzero(maybe)
                    if not len(k):
                        continue
                    ends = np.concatenate([[0], np.cumsum(n[k])])
                    inner = np.arange(ends[-1]) + np.repeat(at[k] - ends[:-1], n[k])
                    rows = pa.array(row[k])
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(rows),
                            part.column("version").take(rows),
                            pa.array(low[k].view(np.int64)),
                            pa.array(content[k].view(np.int64)),
                            pa.array(start[k].astype(np.int32)),
                            pa.array(n[k].astype(np.int32)),
                            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(each[inner].view(np.int64))),
                        ],
                        ["id", "version", "anchor", "content", "start", "n", "windows"],
                    )

    return emit


def repeated_runs(texts: DataFrame, window: int = WINDOW, anchor: int = ANCHOR, cells: int = SKETCH_CELLS) -> DataFrame:
    """Runs of repeated windows in ``texts`` (id, version, text).

    Returns (id, version, runs), where runs lists (start, n): n windows from the
    start-th word on whose words also lie in a document with a smaller id.
    """
    spark = texts.sparkSession
    texts = texts.where("id IS NOT NULL AND text IS NOT NULL")
    parts = texts.select("text").mapInArrow(_sketch(window, anchor, cells), "slice int, met binary, again binary")
    merged = parts.repartition(SKETCH_ROWS * max(1, cells // _SLICE), "slice").mapInArrow(_merge, "slice int, again binary")
    sketch = spark.sparkContext.broadcast([tuple(r) for r in merged.collect()])  # cells / 4 bytes at most

    spans = materialize(texts.mapInArrow(_repeated_spans(sketch, window, anchor, cells), SPAN_COLUMNS))
    span = ["anchor", "content"]
    firsts = materialize(spans.groupBy(*span).agg(F.min("id").alias("owner")))

    # Documents that share an anchor but not the whole span may share some of its windows.
    mixed = firsts.groupBy("anchor").count().where("count > 1").select("anchor")
    windows = materialize(
        spans.join(firsts.join(mixed, "anchor"), span)
        .where("id = owner")
        .select(*span, "owner", F.posexplode("windows").alias("at", "hash"))
    )
    holders = materialize(windows.groupBy("anchor", "hash").agg(F.min("owner").alias("holder")))
    partly = (
        windows.join(holders, ["anchor", "hash"])
        .where("holder < owner")
        .groupBy(*span)
        .agg(F.sort_array(F.collect_set("at")).alias("late"))
    )
    marks = materialize(firsts.join(partly, span, "left"))
    run = F.when(F.col("id") > F.col("owner"), F.array(F.struct("start", "n"))).otherwise(
        F.transform("late", lambda at: F.struct((F.col("start") + at).alias("start"), F.lit(1).alias("n")))
    )
    return (
        spans.drop("windows")
        .join(marks, span)
        .select("id", "version", F.explode(run).alias("run"))
        .groupBy("id", "version")
        .agg(F.collect_set("run").alias("runs"))
    )


def _cut(text: str, runs: str, window: int):
    """Cut the words that the runs cover, each with the white space after it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, text):
                found = w.find(*w.buffers(part.column(text)))
                size, n_words = len(found.start), np.diff(found.first)
                lists = part.column(runs)
                run = lists.flatten()
                owner = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
                start = found.first[owner] + run.field("start").to_numpy()
                edge = np.zeros(size + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + run.field("n").to_numpy() + window - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                lost = np.concatenate([[0], np.cumsum(gone)])
                removed = lost[found.first[1:]] - lost[found.first[:-1]]
                kept = part.column(text)
                if gone.any():
                    follows = np.append(found.start[1:], len(found.data))
                    row_end = found.rows[found.row_of_word() + 1]
                    edge = np.zeros(len(found.data) + 1, np.int8)
                    np.add.at(edge, found.start[gone], 1)
                    np.add.at(edge, np.minimum(follows, row_end)[gone], -1)
                    stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
                    offsets = np.concatenate([[0], np.cumsum(stays)])[found.rows].astype(np.int32)
                    data = pa.py_buffer(found.data[stays].tobytes())
                    new = pa.StringArray.from_buffers(len(part), pa.py_buffer(offsets.tobytes()), data)
                    kept = new if not kept.null_count else pa.array(new.to_pylist(), mask=kept.is_null().to_numpy(False))
                columns = {n: kept if n == text else part.column(n) for n in part.schema.names if n != runs}
                columns |= {"n_words": pa.array(n_words.astype(np.int64)), "n_removed": pa.array(removed.astype(np.int64))}
                yield pa.RecordBatch.from_pydict(columns)

    return cut


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    anchor: int = ANCHOR,
    cells: int = SKETCH_CELLS,
) -> DataFrame:
    """``docs`` with repeated passages cut from the text, and n_words and n_removed.

    n_words counts the words before the cut. White space between the words that
    stay is left as it was. Documents with a null id keep their text and take it
    from nobody. A null text stays null and has no words. Rows that repeat an id
    never cut each other. Own columns named n_words or n_removed are replaced.
    """
    docs = without(docs, ["n_words", "n_removed"])
    version, runs, key = free_name(docs, "version"), free_name(docs, "runs"), free_name(docs, "key")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    found = repeated_runs(texts, window, anchor, cells).toDF(key, version, runs)
    marked = docs.join(
        found.hint("shuffle_hash"),
        (docs[id_col] == found[key]) & (F.xxhash64(docs[text_col]) == found[version]),
        "left",
    ).drop(key, version)
    return marked.mapInArrow(_cut(text_col, runs, window), schema_with(marked, "n_words long, n_removed long", [runs]))
