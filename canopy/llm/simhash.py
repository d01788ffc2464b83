"""Near-duplicate documents by 64-bit SimHash fingerprints.

Equal fingerprints are one class from the start. To find classes a few bits apart,
the fingerprint is cut into ``BANDS`` bands: of two fingerprints with at most
``bits`` differing bits, some band differs in at most ``bits // BANDS``. For each
band a vantage-point tree splits the fingerprints by their Hamming distance to a
vantage point, near ones to one side and far ones to the other, level by level.
By the triangle inequality a fingerprint further from the boundary than the band's
search distance needs one side only; one close to it is looked up on both. All
nodes of a level share one vantage point, so the tree is a short list of points
and radii however large the table is.

Every leaf then holds its own fingerprints and the visitors from over the
boundary. They are compared exactly, in blocks of bounded size, and each block
returns a few links that connect what it found connected, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import words as w
from canopy.llm.columns import free_name, without
from canopy.llm.components import components
from canopy.operators.frames import materialize

SHINGLE = 4
BITS = 4
BANDS = 3
LEAF = 1024  # fingerprints that a leaf should hold
BLOCK = 1 << 14  # most fingerprints of a leaf that one task compares
SAMPLE = 4096  # fingerprints that the radii are chosen from; they shape the tree, not the result
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _fingerprint(shingle: int):
    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            for part in w.slices(batch, "text", 1 << 20):
                data, rows = w.buffers(part.column("text"))
                found = w.find(_LOWER[data], rows)
                n = np.diff(found.first)
                # Words of each row, one space apart.
                after = np.cumsum(found.end - found.start + 1)
                begin = after - (found.end - found.start + 1)
                inside = w.IS_WORD[found.data]
                flat = np.full(after[-1] if len(after) else 0, 32, np.uint8)
                flat[np.arange(inside.sum()) + np.repeat(np.arange(len(begin)), found.end - found.start)] = found.data[inside]
                text = flat.tobytes()
                some = np.flatnonzero(n)
                count = np.maximum(n[some] - shingle + 1, 1)
                first = np.repeat(found.first[some] - (np.cumsum(count) - count), count) + np.arange(count.sum())
                last = first + np.repeat(np.minimum(n[some], shingle), count) - 1
                spans = zip(begin[first].tolist(), (after[last] - 1).tolist())
                h = np.array([digest(text[a:b], 42) for a, b in spans], np.uint64)
                prints = np.zeros(len(part), np.uint64)
                if len(h):
                    bits = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1)
                    ones = np.add.reduceat(bits, np.cumsum(count) - count, axis=0, dtype=np.int32)
                    prints[some] = np.packbits(2 * ones > count[:, None], axis=1).reshape(-1).view(np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(prints.view(np.int64))], ["id", "print"])

    return fingerprint


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, print): the SimHash of each row's lower-cased word shingles, as a long.

    A text with fewer words than a shingle is one shingle; a null text or one
    without words has the fingerprint 0.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_fingerprint(shingle), "id long, print long")


def _grow(sample: np.ndarray, levels: int) -> list[tuple[np.uint64, list[tuple[np.uint64, int]]]]:
    """For each band its bits, and a vantage point and radius for each level."""
    rng = np.random.default_rng(7)
    edges = np.linspace(0, 64, BANDS + 1).astype(int)
    trees = []
    for a, b in zip(edges[:-1], edges[1:]):
        band = np.uint64(((1 << int(b)) - (1 << int(a))))
        levels_of_band = []
        for _ in range(levels):
            point = rng.integers(0, 1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(rng.integers(2))
            levels_of_band.append((point, int(np.median(np.bitwise_count((sample ^ point) & band)))))
        trees.append((band, levels_of_band))
    return trees


def _route(trees, reach: int):
    """Each fingerprint's own leaf in each tree, and the leaves it has to visit."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, len(batch), 4096)):
                prints = part.column("print").to_numpy().view(np.uint64)
                for number, (band, levels) in enumerate(trees):
                    who = np.arange(len(prints))
                    leaf, home = np.zeros(len(who), np.int64), np.ones(len(who), bool)
                    for point, radius in levels:
                        distance = np.bitwise_count((prints[who] ^ point) & band).astype(int)
                        far = distance > radius
                        both = np.flatnonzero(np.where(far, distance - reach <= radius, distance + reach > radius))
                        who = np.concatenate([who, who[both]])
                        leaf = np.concatenate([2 * leaf + far, 2 * leaf[both] + ~far[both]])
                        home = np.concatenate([home, np.zeros(len(both), bool)])
                    rows = pa.array(who)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(leaf * len(trees) + number), pa.array(home), part.column("print").take(rows), part.column("id").take(rows)],
                        ["leaf", "home", "print", "id"],
                    )

    return route


def _link(bits: int):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        """Links that connect the fingerprints of one block as their distances do."""
        ids, at = np.unique(group["id"].to_numpy(), return_inverse=True)
        prints, home = group["print"].to_numpy().view(np.uint64), group["home"].to_numpy()
        owns, own_at = prints[home], at[home]
        root = np.arange(len(ids))
        for i in range(0, len(prints), 256):
            near = np.bitwise_count(prints[i : i + 256, None] ^ owns[None, :]) <= bits
            x, y = np.nonzero(near)
            x, y = root[at[i + x]], root[own_at[y]]
            pairs = np.unique(np.minimum(x, y) * len(ids) + np.maximum(x, y))
            pairs = pairs[pairs // len(ids) != pairs % len(ids)]
            if len(pairs):
                parent: dict[int, int] = {}

                def top(v: int) -> int:
                    while (up := parent.get(v, v)) != v:
                        parent[v] = parent.get(up, up)
                        v = up
                    return v

                for low, high in zip((pairs // len(ids)).tolist(), (pairs % len(ids)).tolist()):
                    low, high = sorted((top(low), top(high)))
                    parent[high] = low
                moves = np.arange(len(ids))
                for v in list(parent):
                    moves[v] = top(v)
                root = moves[root]
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return link


def _links(classes: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect classes as fingerprints at most ``bits`` apart do."""
    n = classes.count()
    levels = max(0, int(np.ceil(np.log2(max(n, 1) / LEAF))))
    sample = classes.where(F.pmod(F.xxhash64("print"), F.lit(max(1, n // SAMPLE))) == 0).select("print").limit(2 * SAMPLE)
    chosen = np.array([r[0] for r in sample.collect()] or [0], np.int64).view(np.uint64)
    leaves = materialize(
        classes.mapInArrow(_route(_grow(chosen, levels), bits // BANDS), "leaf long, home boolean, print long, id long")
    )
    # A leaf with too many rows becomes a grid of blocks: each part of its own rows meets each part of all its rows.
    parts = leaves.groupBy("leaf").agg(
        F.ceil(F.count_if("home") / BLOCK).alias("owns"), F.ceil(F.count("*") / BLOCK).alias("all")
    )
    spread = F.abs(F.xxhash64("print", "leaf") % 1_000_003)
    rows = leaves.join(parts, "leaf").withColumn("spread", spread)
    kept = ["leaf", "print", "id"]
    own = rows.where("home").select(
        *kept, F.lit(True).alias("home"), (F.col("spread") % F.col("owns")).alias("x"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("all") - 1)).alias("y"),
    )
    every = rows.where("owns > 0").select(
        *kept, F.lit(False).alias("home"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("owns") - 1)).alias("x"),
        (F.col("spread") % F.col("all")).alias("y"),
    )
    return own.unionByName(every).groupBy("leaf", "x", "y").applyInPandas(_link(bits), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, bits: int = BITS
) -> DataFrame:
    """(id, print, component) for each row of ``docs``.

    ``component`` is the smallest id that can be reached over fingerprints at most
    ``bits`` apart, the row's own id included. Rows with a null id take part in no
    group and have a null component; repeated ids are one node.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle))
    known = prints.where("id IS NOT NULL")
    classes = materialize(known.groupBy("print").agg(F.min("id").alias("id")))
    # An id that repeats with other texts ties their classes together.
    again = known.groupBy("id").agg(F.min("print").alias("low"), F.max("print").alias("high")).where("low <> high")
    ties = (
        known.join(again.select("id"), "id").join(classes.select("print", F.col("id").alias("b")), "print")
        .select(F.col("id").alias("a"), "b")
    )
    found = components(_links(classes, bits).union(ties))
    groups = materialize(
        classes.join(found, classes["id"] == found["node"], "left").select("print", F.coalesce("component", "id").alias("component"))
    )
    joined = prints.join(groups, "print", "left")
    return joined.select("id", "print", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, bits: int = BITS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest id.

    Of rows alike in id and text one stays. Rows with a null id stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, bits)
    gone = free_name(docs, "gone")
    drop = found.where("id <> component").select(F.col("id").alias(gone)).distinct()
    version = free_name(docs, "version")
    kept = docs.join(drop, docs[id_col] == drop[gone], "left_anti").withColumn(version, F.xxhash64(text_col))
    return without(kept.dropDuplicates([id_col, version]), [version])
