"""Documents in flat token files, found by their end-of-document ids.

A flat token file is nothing but token ids of a fixed width, one document after
another, each with an end id behind it; there is no index. Files of any size are read
in blocks, every block by itself. Within a block all end ids are found at once. What
runs over a block's edge is put together by a prefix scan over the blocks' totals:
first within groups of blocks, then over the groups, so that no task has to see all
blocks of a large file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from canopy.operators.frames import materialize

BLOCK_BYTES = 1 << 23
GROUP = 1024  # blocks that are scanned together


def _ends(dtype: str, end_id: int, block_bytes: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.dtype(dtype).itemsize
        for batch in batches:
            for path, length, block in zip(*(c.to_pylist() for c in batch.columns)):
                uri = path if "://" in path else path.replace(":/", ":///", 1)
                store, name = fs.FileSystem.from_uri(uri)
                at = block * block_bytes
                with store.open_input_file(name) as file:
                    raw = file.read_at(min(block_bytes, length - at), at)
                ids = np.frombuffer(raw, dtype, len(raw) // size)
                ends = np.flatnonzero(ids == end_id) + at // size
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block]), pa.array([length // size]), pa.array([ends], pa.list_(pa.int64()))],
                    ["file", "block", "tokens", "ends"],
                )

    return find


def document_tokens(
    spark: SparkSession, folder: str, end_id: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document: file, document (its place, from 0), start, n_tokens, ended.

    ``start`` counts tokens from the start of the file; ``n_tokens`` leaves the end id
    out. Tokens behind a file's last end id are a document with ``ended`` false. Empty
    files have no documents, and bytes that don't fill a token are ignored.
    ``block_bytes`` must be a multiple of the token's width.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))).alias("block"))
    n = blocks.count()
    found = materialize(
        blocks.repartition(max(1, -(-n // 4))).mapInArrow(
            _ends(dtype, end_id, block_bytes), "file string, block long, tokens long, ends array<long>"
        )
    )
    group = F.floor(F.col("block") / GROUP).alias("group")
    totals = found.select("file", "block", "tokens", group, F.size("ends").cast("long").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    groups = totals.groupBy("file", "group").agg(F.sum("n").alias("n"), F.max("last").alias("last"))

    def before(keys: list[str], order: str):
        return W.partitionBy(*keys).orderBy(order).rowsBetween(W.unboundedPreceding, -1)

    groups = groups.select(
        "file", "group",
        F.coalesce(F.sum("n").over(before(["file"], "group")), F.lit(0)).alias("n_before"),
        F.coalesce(F.max("last").over(before(["file"], "group")), F.lit(-1)).alias("last_before"),
    )
    inside = before(["file", "group"], "block")
    starts = (
        totals.withColumns({"n_inside": F.coalesce(F.sum("n").over(inside), F.lit(0)), "last_inside": F.max("last").over(inside)})
        .join(groups, ["file", "group"])
        .select("file", "block", (F.col("n_inside") + F.col("n_before")).alias("first"), F.coalesce("last_inside", "last_before").alias("previous"))
    )
    ended = (
        found.join(starts, ["file", "block"])
        .select("file", "first", F.array_insert("ends", 1, F.col("previous")).alias("edges"), F.posexplode("ends").alias("i", "end"))
        .withColumn("start", F.get("edges", "i") + 1)
        .select("file", (F.col("first") + F.col("i")).alias("document"), "start", (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended"))
    )
    rest = (
        totals.groupBy("file").agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.max("tokens").alias("tokens"))
        .where("tokens > start")
        .select("file", "document", "start", (F.col("tokens") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    )
    return ended.union(rest)
