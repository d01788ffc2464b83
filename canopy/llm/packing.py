"""Packing documents into training sequences of a fixed length with little padding.

Every document becomes token ids and an end id. Full sequences are cut off its
front; what remains is one shorter piece. Pieces are dealt into random groups, and
each group is packed by itself: longest first, each into the first sequence with
room. A tournament tree over the room left in each sequence finds that place in a
number of steps that grows with the logarithm of the group.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import words as w
from canopy.operators.frames import materialize

LENGTH = 2048
END_ID = 1
GROUP = 10_000
# How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ADDED = {"<|endoftext|>": 50256}  # tokens of the vocabulary that its rank file doesn't list; they are never split
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """An encoding from ``ADDED`` and the lines of a rank file: a base64 token and its id."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens=ADDED)


def _pieces(ranks, length: int, end_id: int, with_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value)
        for batch in batches:
            for part in w.slices(batch, "text"):
                rows = []
                for doc, text in zip(part.column("id").to_pylist(), part.column("text")):
                    ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), end_id).astype("<u4")
                    for at in range(0, len(ids), length):
                        piece = ids[at : at + length].tobytes()
                        rows.append((doc, at, len(piece) // 4, zlib.crc32(piece), len(ids), piece if with_ids else None))
                kinds = [pa.int64()] * 5 + [pa.binary()]
                names = ["id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return cut


def first_fit(lengths: list[int], room: int) -> tuple[list[int], list[int]]:
    """The sequence and offset of each length, given longest first."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    tree = [room] * (2 * leaves)  # a parent has the most room of its two children
    where, offsets = [], []
    for size in lengths:
        at = 1
        while at < leaves:
            at *= 2
            if tree[at] < size:
                at += 1
        where.append(at - leaves)
        offsets.append(room - tree[at])
        tree[at] -= size
        while at > 1:
            at //= 2
            tree[at] = max(tree[2 * at], tree[2 * at + 1])
    return where, offsets


def _pack(length: int):
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "ids_crc32", "id", "start"], ascending=False, ignore_index=True)
        where, offsets = first_fit(group["length"].tolist(), length)
        return group.assign(sequence_id=group["group"] * (1 << 32) + np.array(where, np.int64), offset=offsets).drop(columns="group")

    return pack


def packed(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    end_id: int = END_ID,
    group: int = GROUP,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence.

    ``ranks`` holds a vocabulary's rank file. ``with_ids`` adds the token ids
    themselves, as little-endian 32-bit integers. Null and empty texts are the end id
    alone. Repeated rows and null ids are packed like any other row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = texts.mapInArrow(_pieces(spark.sparkContext.broadcast(ranks), length, end_id, with_ids), PIECES)
    pieces = materialize(pieces if with_ids else pieces.drop("ids"))
    groups = -(-pieces.count() // group) or 1
    # Numbered rows of a stored table: equal rows and hot ids spread evenly over the groups.
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("group").applyInPandas(_pack(length), schema).withColumnRenamed("id", id_col)
