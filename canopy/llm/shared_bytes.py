"""Removal of byte strings that an earlier document already holds, by suffix arrays.

Every byte goes that is covered by a string of ``window`` bytes which also starts in a
document with a smaller id. Texts are compared as UTF-8, wherever words begin or end.

Suffixes must meet in one array to be compared, so the text is dealt into shards by
content. Each string of ``window`` bytes is known by its *anchor*, the ``GRAM`` bytes
with the smallest hash inside it. Equal strings have equal anchors, and strings that
follow each other mostly share one; they form a *span*.

1. Anchors are counted, once per document, in a sketch of hashed cells. It never counts
   too low, so a span whose anchor it has seen once lies in one document only.
2. The other spans are grouped by their whole content. Of a passage that thousands of
   documents share, one copy with the smallest id goes on.
3. Each shard gets the distinct spans of its anchors, sorts all their suffixes by induced
   sorting, and finds from the common prefixes which strings of ``window`` bytes lie in
   several spans, and the smallest id that has each.

Bytes that many documents share, such as a licence line, would make one anchor hot. A
sample of documents shows them, and they serve as anchors only where a string holds
nothing else. Then the whole span is the same everywhere, and step 2 leaves one of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import suffix_arrays
from canopy.llm import words as w
from canopy.llm.columns import free_name, schema_with, without
from canopy.operators.frames import materialize, release_shuffles

WINDOW = 50
GRAM = 16  # 8 times a power of two
SAMPLE = 250  # documents, about, that show which grams are common
COMMON = 0.03  # share of the sample from which on a gram counts as common
MOST_COMMON = 1 << 20  # grams that are told to all tasks
CELLS = 1 << 29  # of the sketch, at most; each takes a bit in every task
PARTS = 4  # of all anchors, one after the other, so that their spans take less disk at once
SHARD = 4_000_000  # bytes of spans in one suffix array, about
_SLICE = 1 << 23  # cells that are counted in one place
_STEP = 1 << 17  # strings that are hashed together, few enough for a processor's cache
_LAST = np.uint64(1 << 63)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each place on; the top bit stays free."""
    wide = suffix_arrays.eights(data)[:-7].copy()
    size = 8
    while size < GRAM:
        wide = w.mix(wide[:-size] * _ODD + wide[size:])
        size *= 2
    return wide >> np.uint64(1)


def _marked(grams: np.ndarray, common: np.ndarray) -> None:
    """Set the top bit of each gram that is common, so that others have smaller hashes."""
    if not len(common):
        return
    # Few grams pass a look at their last bits; only those are searched for.
    table = np.zeros(1 << max(12, (4 * len(common)).bit_length()), bool)
    last = np.uint64(len(table) - 1)
    table[(common & last).view(np.int64)] = True
    maybe = np.flatnonzero(table[(grams & last).view(np.int64)])
    place = np.minimum(np.searchsorted(common, grams[maybe]), len(common) - 1)
    grams[maybe[common[place] == grams[maybe]]] |= _LAST


def _spans(column: pa.Array, window: int, common: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, anchor, first byte, number of strings and bytes of each span, in steps of bounded memory."""
    data, rows = w.buffers(column)
    for at in range(0, len(data) - window + 1, _STEP):
        part = data[at : at + _STEP + window - 1]
        n = len(part) - window + 1
        low = _grams(part)
        _marked(low, common)
        wide, want = 1, window - GRAM + 1
        while 2 * wide <= want:
            low = np.minimum(low[:-wide], low[wide:])
            wide *= 2
        if wide < want:
            low = np.minimum(low[: wide - want], low[want - wide :])
        # No string starts in the last bytes of a row, so spans never go on into the next one.
        ends = np.repeat(rows[1:], np.diff(np.clip(rows, at, at + n)))
        whole = np.arange(at + window, at + window + n) <= ends
        new, last = whole.copy(), whole.copy()
        edge = low[1:] != low[:-1]
        new[1:] &= ~whole[:-1] | edge
        last[:-1] &= ~whole[1:] | edge
        a, b = np.flatnonzero(new), np.flatnonzero(last) + 1
        if len(a):
            row = np.searchsorted(rows, at + a, "right") - 1
            yield row, low[a], at + a - rows[row], b - a, part, a


def _common(window: int):
    """The grams of each document, once each."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in w.slices(batch, "text", 1):
                data, _ = w.buffers(text.column("text"))
                if len(data) >= window:
                    found = [np.unique(_grams(data[k : k + _STEP + GRAM - 1])) for k in range(0, len(data) - GRAM + 1, _STEP)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)).view(np.int64))], ["gram"])

    return grams


def common_grams(texts: DataFrame, share: float, window: int) -> np.ndarray:
    """Grams that many documents of a sample hold, sorted; ``share`` of all documents are sampled."""
    sample = texts.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    counts = sample.select("text").mapInArrow(_common(window), "gram long").groupBy("gram").count()
    often = counts.where(F.col("count") >= max(3, int(COMMON * SAMPLE))).orderBy(F.desc("count"), "gram").limit(MOST_COMMON)
    return np.sort(np.array([r.gram for r in often.collect()], np.int64).view(np.uint64))


def _cells(anchor: np.ndarray, cells: int) -> np.ndarray:
    return (w.mix(anchor) & np.uint64(cells - 1)).astype(np.int64)


def _met(window: int, common, cells: int):
    """The cells of each partition's anchors, once per document, by slice of the sketch."""

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part in w.slices(batch, "text"):
                for row, anchor, *_ in _spans(part.column("text"), window, common.value):
                    key = np.unique(row.astype(np.int64) << 32 | _cells(anchor, cells))
                    found.append((key & 0xFFFFFFFF).astype(np.uint32))
        every = np.sort(np.concatenate(found or [np.empty(0, np.uint32)]))
        cuts = np.searchsorted(every, np.arange(0, cells + 1, min(_SLICE, cells)))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if b > a:
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "cells": [every[a:b].tobytes()]})

    return met


def _again(cells: int):
    """Which cells of a slice were met more than once, a bit for each, compressed."""
    wide = min(_SLICE, cells)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, met in zip(*(c.to_pylist() for c in batch.columns)):
                counts = seen.setdefault(k, np.zeros(wide, np.uint8))
                cell, times = np.unique(np.frombuffer(met, np.uint32) - np.uint32(k * wide), return_counts=True)
                counts[cell] = np.minimum(counts[cell] + np.minimum(times, 2), 2)
        for k, counts in seen.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "again": [zstandard.compress(np.packbits(counts > 1).tobytes(), 1)]})

    return again


def _repeated(window: int, common, sketch, cells: int):
    """Spans whose anchor the sketch has met in several documents."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = min(_SLICE, cells) // 8
        bits = np.zeros(-(-cells // 8), np.uint8)
        for k, again in sketch.value:
            bits[k * wide : (k + 1) * wide] = np.frombuffer(zstandard.decompress(again), np.uint8)
        for batch in batches:
            for part in w.slices(batch, "text"):
                for row, anchor, start, n, data, at in _spans(part.column("text"), window, common.value):
                    cell = _cells(anchor, cells)
                    k = np.flatnonzero(bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1)
                    if not len(k):
                        continue
                    length = n[k] + window - 1
                    ends = np.concatenate([[0], np.cumsum(length)])
                    content = data[np.arange(ends[-1]) + np.repeat(at[k] - ends[:-1], length)]
                    offsets = pa.py_buffer(ends.astype(np.int32).tobytes())
                    rows = pa.array(row[k])
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(rows),
                            part.column("version").take(rows),
                            pa.array(anchor[k].view(np.int64)),
                            pa.array(start[k].astype(np.int32)),
                            pa.array(n[k].astype(np.int32)),
                            pa.Array.from_buffers(pa.binary(), len(k), [None, offsets, pa.py_buffer(content.tobytes())]),
                        ],
                        ["id", "version", "anchor", "start", "n", "bytes"],
                    )

    return emit


def _late(window: int):
    """Each span with the runs of strings in it that also lie in a span of an earlier document."""

    def late(shard: pd.DataFrame) -> pd.DataFrame:
        out = shard[["anchor", "content", "owner"]].assign(late=None)
        # A span whose anchor has no other content shares its strings with none.
        shard = shard[shard.duplicated("anchor", keep=False)]
        if not len(shard):
            return out
        raw = shard["bytes"].to_numpy()
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        # UTF-8 has no byte over 244, which leaves room for a mark between spans and one at the end.
        text = np.frombuffer(b"".join(b"\xff" + r for r in raw) + b"\xfe", np.uint8) + np.uint8(2)
        first = np.cumsum(length + 1) - length
        suffixes = suffix_arrays.order(text, window)
        same = suffix_arrays.common_prefixes(text, suffixes, window)[suffixes] >= window
        span = np.append(np.repeat(np.arange(len(raw), dtype=np.int32), length + 1), np.int32(len(raw) - 1))[suffixes]
        at = suffixes - first[span]
        fits = (at >= 0) & (at + window <= length[span])
        # Suffixes that share a string of window bytes lie side by side.
        place, group = suffixes[fits], np.cumsum(~same)[fits]
        owner = shard["owner"].to_numpy()[span[fits]]
        cuts = np.flatnonzero(np.diff(group, prepend=-1))
        holder = np.repeat(np.minimum.reduceat(owner, cuts), np.diff(cuts, append=len(owner)))
        place = np.sort(place[holder < owner])  # runs end at the mark between spans
        opens = np.flatnonzero(np.diff(place, prepend=-2) != 1)
        n = np.diff(opens, append=len(place))
        span = np.searchsorted(first, place[opens], "right") - 1
        runs = [{"start": a, "n": b} for a, b in zip((place[opens] - first[span]).tolist(), n.tolist())]
        rows, cuts = np.unique(span, return_index=True)
        found = pd.Series([runs[a:b] for a, b in zip(cuts, [*cuts[1:], len(runs)])], shard.index[rows], object)
        return out.assign(late=found.reindex(out.index).where(lambda x: x.notna(), None))

    return late


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's runs, sorted by their start, with those that touch made one."""
    for batch in batches:
        lists = batch.column("runs")
        run = lists.flatten()
        start, n = (run.field(k).to_numpy().astype(np.int64) for k in ("start", "n"))
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        new = np.ones(len(start), bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + n[:-1])
        first = np.flatnonzero(new)
        offsets = np.append(np.searchsorted(row[first], np.arange(len(lists))), len(first)).astype(np.int32)
        parts = [pa.array(x.astype(np.int32)) for x in (start[first], np.add.reduceat(n, first))]
        joined = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(parts, ["start", "n"]))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("version"), joined], ["id", "version", "runs"])


def shared_runs(texts: DataFrame, window: int = WINDOW, shard: int = SHARD) -> DataFrame:
    """Runs of repeated strings in ``texts`` (id, version, text).

    Returns (id, version, runs), where runs lists (start, n): n strings of ``window``
    bytes, from byte ``start`` on, that also lie in a document with a smaller id.
    """
    if window < GRAM:
        raise ValueError(f"strings of fewer than {GRAM} bytes have no anchor")
    spark = texts.sparkSession
    texts = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= window))
    n, size = texts.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text").cast("long")), F.lit(0))).first()
    # There is about one anchor for every (window - GRAM) / 2 bytes; ten cells each keep chance meetings rare.
    cells = min(CELLS, 1 << max(10, (20 * size // (window - GRAM + 1)).bit_length()))
    common = spark.sparkContext.broadcast(common_grams(texts, min(1.0, SAMPLE / max(n, 1)), window))
    met = texts.select("text").mapInArrow(_met(window, common, cells), "slice int, cells binary")
    merged = met.repartition(max(1, cells // _SLICE), "slice").mapInArrow(_again(cells), "slice int, again binary")
    sketch = spark.sparkContext.broadcast([tuple(r) for r in merged.collect()])  # CELLS / 8 bytes at most

    schema = "id long, version long, anchor long, start int, n int, bytes binary"
    spans = texts.mapInArrow(_repeated(window, common, sketch, cells), schema)
    spans = materialize(spans).withColumn("content", F.xxhash64("bytes"))
    key = ["anchor", "content"]
    total = spans.agg(F.sum(F.col("n").cast("long") + (window - 1))).first()[0] or 0
    run = F.when(F.col("id") > F.col("owner"), F.array(F.struct("start", "n"))).otherwise(
        F.transform("late", lambda r: F.struct((F.col("start") + r["start"]).alias("start"), r["n"].alias("n")))
    )
    parts = []
    for part in range(PARTS):
        own = spans.where(F.pmod(F.shiftright("anchor", 20), F.lit(PARTS)) == part)
        firsts = own.groupBy(*key).agg(F.min("id").alias("owner"), F.min("bytes").alias("bytes"))
        shards = F.pmod(F.xxhash64("anchor"), F.lit(total // (PARTS * shard) + 1)).alias("shard")
        late = "anchor long, content long, owner long, late array<struct<start:int,n:int>>"
        marks = materialize(firsts.groupBy(shards).applyInPandas(_late(window), late))
        release_shuffles(spark)
        parts.append(materialize(own.drop("bytes").join(marks, key).select("id", "version", F.explode(run).alias("run"))))
        release_shuffles(spark)
    runs = reduce(DataFrame.union, parts).groupBy("id", "version").agg(F.sort_array(F.collect_list("run")).alias("runs"))
    # Joined runs take so little room that Spark can often send them to the texts instead of dealing out both.
    found = materialize(runs.mapInArrow(_joined, runs.schema))
    release_shuffles(spark)
    return found


def _cut(text: str, runs: str, window: int):
    """What is left of each text without the bytes that the runs cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.slices(batch, text):
                data, rows = w.buffers(part.column(text))
                lists = part.column(runs)
                run = lists.flatten()
                owner = np.repeat(np.arange(len(part)), lists.value_lengths().fill_null(0).to_numpy())
                start = rows[owner] + run.field("start").to_numpy()
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + run.field("n").to_numpy() + window - 1, -1)
                gone = np.cumsum(edge) > 0
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                opens[rows[:-1]] = gone[rows[:-1]]
                lost, spans = (np.concatenate([[0], np.cumsum(x[:-1])])[rows] for x in (gone, opens))
                kept = (rows - lost).astype(np.int32)
                left = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(kept.tobytes()), pa.py_buffer(data[~gone[:-1]].tobytes())])
                columns = {n: part.column(n) for n in part.schema.names if n != runs}
                counts = {"n_bytes": np.diff(rows), "n_removed": np.diff(lost), "n_spans": np.diff(spans)}
                yield pa.RecordBatch.from_pydict(columns | {n: pa.array(c.astype(np.int64)) for n, c in counts.items()} | {"kept": left})

    return cut


def remove_shared(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with ``kept``, the bytes of each text that no earlier document shares.

    Also adds n_bytes and n_removed, and n_spans, the number of unbroken runs removed.
    ``kept`` is binary, since a cut may fall inside a character. Null texts count as
    empty. Documents with a null id keep all bytes and take none from others. Rows that
    repeat an id never cut each other. Own columns with the names of the results are
    replaced.
    """
    docs = without(docs, ["n_bytes", "n_removed", "n_spans", "kept"])
    version, runs, key = free_name(docs, "version"), free_name(docs, "runs"), free_name(docs, "key")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    found = shared_runs(texts, window).toDF(key, version, runs)
    marked = docs.join(
        found,
        (docs[id_col] == found[key]) & (F.xxhash64(docs[text_col]) == found[version]),
        "left",
    ).drop(key, version)
    return marked.mapInArrow(
        _cut(text_col, runs, window), schema_with(marked, "n_bytes long, n_removed long, n_spans long, kept binary", [runs])
    )
