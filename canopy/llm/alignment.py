"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text's bytes in their own places. Where both cut, a *group* ends:
the tokens since the last shared cut spell the same bytes in either vocabulary.

Groups are found by divide and conquer. In an open interval, a token end near the middle
is looked up among the other tokenizer's ends by bisection. If it isn't shared, the
search leaps on from the nearest ends on either side, so it skips what can't match. A
shared cut splits the interval in two, and both halves are searched in the same way. An
interval without a shared cut is a leaf, one group. All open intervals of a batch of
documents take each step together.

The two tokens that end at a shared cut are *linked*. How often a pair is linked over all
documents tells which token of one vocabulary corresponds to which of the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import packing
from canopy.llm import words as w
from canopy.llm.columns import schema_with, without
from canopy.operators.frames import materialize

SLICE_BYTES = 1 << 19  # text that is aligned at once
ROWS = 500  # documents whose links are counted at once
PAIRS = 1 << 22  # linked pairs whose counts are sent to all tasks at once
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_SPACE = "▁"
_BYTE = re.compile("<0x([0-9A-F]{2})>")


class Vocabularies:
    """Both tokenizers, with the bytes and the printed id of every token."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a: tiktoken.Encoding = packing.load_encoding(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        spelled = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace(_SPACE, " ").encode() for p in pieces]
        self.spelled = pa.array(spelled, pa.binary())
        self.b_size = np.array([len(s) for s in spelled])
        n = self.a.n_vocab
        sizes = {i: len(t) for t, i in self.a._mergeable_ranks.items()}
        self.a_size = np.array([sizes.get(i, 0) for i in range(n)])
        # Every id followed by each mark that can come after it.
        self.marked = pa.array([f"{i}{mark}".encode() for size, marks in ((n, ",|"), (len(pieces), ",;")) for mark in marks for i in range(size)])
        self.at = np.array([0, n, 2 * n, 2 * n + len(pieces)])  # a followed by , or |, then b followed by , or ;


@lru_cache(maxsize=1)
def _vocabularies(ranks: bytes, model: bytes) -> Vocabularies:
    """The tokenizers that a worker keeps from task to task."""
    return Vocabularies(ranks, model)


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Places in ``a`` whose value also is in ``b``, between the bounds of each interval.

    ``a`` and ``b`` rise. An interval holds the places from ``low`` up to, but without,
    ``high``; intervals don't overlap.
    """
    found = []
    while True:
        some = low < high
        low, high = low[some], high[some]
        if not len(low):
            return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)
        left = (low + high) // 2  # candidates that leap to the left and to the right of the middle
        right = left.copy()
        cut = np.full(len(low), -1)
        open_ = np.arange(len(low))
        while len(open_):
            i, j = left[open_], right[open_]
            for k, inside, side in ((i, i >= low[open_], "left"), (j, j < high[open_], "right")):
                who, k = open_[inside], k[inside]
                value = a[k]
                at = np.searchsorted(b, value, side="left" if side == "right" else "right")
                at = np.clip(at if side == "right" else at - 1, 0, len(b) - 1)
                near = b[at]
                hit = near == value
                cut[who[hit]] = k[hit]
                who, k, near = who[~hit], k[~hit], near[~hit]
                if side == "right":
                    right[who] = np.maximum(np.searchsorted(a, near), k + 1)
                else:
                    left[who] = np.minimum(np.searchsorted(a, near, "right") - 1, k - 1)
            open_ = open_[(cut[open_] < 0) & ((left[open_] >= low[open_]) | (right[open_] < high[open_]))]
        split = cut >= 0  # the others are leaves
        found.append(cut[split])
        low, high = np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]])


def _align(ranks, model, text_col: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabularies(ranks.value, model.value)
        for batch in batches:
            for part in w.slices(batch, text_col, SLICE_BYTES):
                texts = part.column(text_col).to_pylist()
                b = v.b.encode([t or "" for t in texts], num_threads=1)
                nb = np.fromiter(map(len, b), np.int64, len(b))
                flat = np.fromiter((i for ids in b for i in ids), np.int64, int(nb.sum()))
                edges = np.concatenate([[0], np.cumsum(v.b_size[flat])])[np.concatenate([[0], np.cumsum(nb)])]
                raw = b"".join(c.to_pybytes() for c in v.spelled.take(pa.array(flat)).buffers()[2:] if c)
                # A text whose pieces spell something else has no tokens.
                good = np.array([bool(t) and raw[x:y] == b" " + t.encode() for t, x, y in zip(texts, edges[:-1], edges[1:])], bool)
                flat, nb = flat[np.repeat(good, nb)], np.where(good, nb, 0)
                a = [v.a.encode_to_numpy(" " + t, disallowed_special=()) if g else np.empty(0, np.uint32) for t, g in zip(texts, good)]
                na = np.fromiter(map(len, a), np.int64, len(a))
                a = np.concatenate([*a, np.empty(0, np.uint32)]).astype(np.int64)

                a_end, b_end = np.cumsum(v.a_size[a]), np.cumsum(v.b_size[flat])
                a_row, b_row = np.concatenate([[0], np.cumsum(na)]), np.concatenate([[0], np.cumsum(nb)])
                last = a_row[1:][na > 0] - 1  # both tokenizers cut where a text ends
                inner = shared_cuts(a_end, b_end, a_row[:-1][na > 0], last)
                cut = np.sort(np.concatenate([inner, last]))
                other = np.searchsorted(b_end, a_end[cut])
                groups = np.concatenate([[0], np.cumsum(np.bincount(np.searchsorted(a_row, cut, "right") - 1, minlength=len(texts)))])

                # Print each group's ids of a before those of b.
                before_a = np.concatenate([[0], other + 1])[np.searchsorted(cut, np.arange(len(a)))]
                before_b = np.append(cut + 1, 0)[np.searchsorted(other, np.arange(len(flat)))]
                order = np.empty(len(a) + len(flat), np.int64)
                ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(flat), np.int64)
                ends_a[cut], ends_b[other] = 1, 1
                order[np.arange(len(a)) + before_a] = a + v.at[ends_a]
                order[np.arange(len(flat)) + before_b] = flat + v.at[2 + ends_b]
                printed = v.marked.take(pa.array(order))
                _, offsets, text = printed.buffers()
                place = np.frombuffer(offsets, np.int32)[a_row + b_row] if len(order) else np.zeros(len(texts) + 1, int)
                text = memoryview(text or b"")
                digest = [hashlib.sha256(text[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(place[:-1].tolist(), place[1:].tolist())]

                links = (a[cut] << 32 | flat[other]).astype(np.int64)
                columns = {n: part.column(n) for n in part.schema.names if n != text_col}
                columns |= {n: pa.array(c) for n, c in zip(COUNTS, (na, nb, np.diff(groups), np.diff(groups)))}
                columns["groups_sha256"] = pa.array(digest, pa.string())
                columns["links"] = pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)), pa.array(links))
                yield pa.RecordBatch.from_pydict(columns)

    return align


def aligned(docs: DataFrame, ranks: bytes, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with what its tokens in both vocabularies have in common.

    ``ranks`` is the rank file of a byte-level vocabulary, a; ``model`` a SentencePiece
    model, b, which puts a space before each text, as is done here for a. Adds n_a and
    n_b (tokens), n_groups, n_links, ``links`` (the pairs of ids that end together, a's in
    the upper 32 bits) and ``groups_sha256`` over the ids as "a1,a2|b1;a3|b2,b3". Null
    and empty texts, and texts that the model doesn't spell as they are, have no tokens
    and the digest "". Own columns with the names of the results are replaced.
    """
    docs = without(docs, [*COUNTS, "links", "groups_sha256"])
    context = docs.sparkSession.sparkContext
    schema = schema_with(docs, ", ".join(f"{n} long" for n in COUNTS) + ", groups_sha256 string, links array<long>", [text_col])
    return docs.mapInArrow(_align(context.broadcast(ranks), context.broadcast(model), text_col), schema)


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair is linked in a batch."""
    for batch in _few(batches):
        pair, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(pair), "n": pa.array(n.astype(np.int64))})


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n, best): each linked pair's count, and whether none of its b has a higher one."""
    counts = links.select("links").mapInArrow(_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    b = F.col("pair").bitwiseAND((1 << 32) - 1)
    counts = materialize(counts.withColumn("b", b))
    highest = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(highest, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _rated(table):
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = table.value
        for batch in _few(batches):
            lists = batch.column("links")
            link = lists.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, link), max(len(pair) - 1, 0))
            hit = pair[at] == link if len(pair) else np.zeros(len(link), bool)
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            columns = {c: batch.column(c) for c in batch.schema.names}
            for name, value in (("n_best", best), ("count_sum", n)):
                value = value[at] * hit if len(pair) else np.zeros(len(link), np.int64)
                total = np.diff(np.concatenate([[0], np.cumsum(value.astype(np.int64))])[ends])
                columns[name] = pa.array(columns[name].to_numpy() + total)
            yield pa.RecordBatch.from_pydict(columns)

    return rate


def rated(links: DataFrame, counts: DataFrame, at_once: int = PAIRS) -> DataFrame:
    """``links`` with n_best, its links that are their b's most frequent one, and count_sum.

    The counts are sent out in parts of ``at_once`` pairs at most, one pass over the
    links for each; two vocabularies of common size need one or two.
    """
    links = without(links, ["n_best", "count_sum"]).withColumns({n: F.lit(0).cast("long") for n in ("n_best", "count_sum")})
    counts = materialize(counts)
    parts = -(-counts.count() // max(at_once // 2, 1)) or 1
    for part in range(parts):
        rows = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toPandas().sort_values("pair")
        table = tuple(rows[c].to_numpy() for c in ("pair", "n", "best"))
        links = links.mapInArrow(_rated(links.sparkSession.sparkContext.broadcast(table)), links.schema)
    return links
