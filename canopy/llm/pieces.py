"""SentencePiece encoding and decoding of text columns, through a suffix array.

A batch's distinct words are put behind one another and all their suffixes sorted.
Every piece of the vocabulary then occurs in one range of that order, which a binary
search finds, so the batch is matched against the whole vocabulary at once. The
matches are edges from one place in a word to another. Sorted by where they end, they
are relaxed from left to right in all words side by side.

For a byte-pair vocabulary an edge extends the best encoding of what lies before it
if the two pieces that meet would also stay apart when merged by rank. Exactly one
edge into each place does, so the result is the tokenizer's own, id for id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm import words as w
from canopy.llm.columns import schema_with, without

SPACE = "▁"
SLICE_BYTES = 1 << 22  # text whose distinct words are gathered
DECODE_ROWS = 1000
PART = 1 << 18  # characters of distinct words that are matched at once
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
_NEVER = np.int64(1) << 40
_SLOTS = 4_194_301  # a prime, so that pairs of pieces spread over all slots


def suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """The places of ``codes``, ordered by the ``length`` 16-bit codes (or more) from each on.

    Places are ranked by four codes first. The ranks of two places that follow each
    other then rank twice as many.
    """
    padded = np.append(codes, [0, 0, 0]).astype(np.uint64)
    key = padded[:-3]
    for ahead in (1, 2, 3):
        key = key << np.uint64(16) | padded[ahead : len(padded) - 3 + ahead]
    known = 4
    while True:
        order = np.argsort(key)
        if known >= length:
            return order.astype(np.int32)
        in_order = key[order]
        rank = np.ones(len(key), np.uint64)
        rank[order[1:]] += np.cumsum(in_order[1:] != in_order[:-1]).astype(np.uint64)
        key = rank << np.uint64(32)
        key[:-known] |= rank[known:]
        known *= 2


class Vocabulary:
    """A byte-pair model's pieces, with what the relaxation needs to know of them."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        p, n = self.processor, self.processor.get_piece_size()
        self.unknown = p.unk_id()
        self.bytes = np.array([p.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(n) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))]
        text = {p.id_to_piece(i): i for i in plain}
        self.longest = max(map(len, text))
        if any(SPACE in t.lstrip(SPACE) for t in text):
            raise ValueError("a piece reaches over a space, so words can't be encoded one by one")
        # Merges run from the highest score on; single characters come first.
        score = np.array([p.get_score(i) for i in range(n)])
        self.rank = np.full(n + 1, -1, np.int64)
        self.rank[plain] = np.unique(-score, return_inverse=True)[1][plain]
        merges = {(text[t[:k]], text[t[k:]]): i for t, i in text.items() for k in range(1, len(t)) if t[:k] in text and t[k:] in text}
        # How each piece comes about when its own characters are merged; -1 for characters.
        self.left, self.right = np.full(n + 1, -1), np.full(n + 1, -1)
        whole = {}
        for t in sorted(text, key=len):
            parts = [text.get(c, -2) for c in t]
            last = None
            while len(parts) > 1:
                options = [(self.rank[merges[pair]], k) for k, pair in enumerate(zip(parts, parts[1:])) if pair in merges]
                if not options:
                    break
                k = min(options)[1]
                last = parts[k], parts[k + 1]
                parts[k : k + 2] = [merges[last]]
            if parts == [text[t]]:
                whole[t] = text[t]
                if last:
                    self.left[text[t]], self.right[text[t]] = last
        keys = np.array([a * (n + 1) + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.size = n + 1
        self.pairs, self.merged = keys[order], np.array(list(merges.values()))[order]
        # Answers of ``apart`` for the pairs met last, one for each slot.
        self.met, self.answer = np.full(_SLOTS, -1), np.zeros(_SLOTS, bool)

        characters = sorted({c for t in whole for c in t})
        self.characters = np.array([ord(c) for c in characters], np.int64)
        # Two bytes for each character, neither of them zero: numpy drops zeros at the end of a string.
        k = np.arange(len(characters) + 1)
        self.codes = (k // 254 + 1) * 256 + k % 254 + 1
        code = dict(zip(characters, self.codes.tolist()))
        self.found = np.array([np.array([code[c] for c in t], ">u2").tobytes() for t in whole], f"S{2 * self.longest + 2}")
        self.last = np.array([f + b"\xff\xff" for f in self.found], self.found.dtype)
        self.ids = np.array(list(whole.values()))
        self.lengths = np.array([len(t) for t in whole], np.int32)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces ``a`` and ``b`` side by side stay as they are."""
        key = a * self.size + b
        slot = key % _SLOTS
        stay = self.answer[slot]
        new = np.flatnonzero(self.met[slot] != key)
        stay[new] = self._unmerged(a[new], b[new])
        self.met[slot[new]], self.answer[slot[new]] = key[new], stay[new]
        return stay

    def _unmerged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``apart``, worked out from the merges.

        Their merges are undone from the last on. Whenever the two inner edges could
        merge with each other before either goes on in its own piece, they would.
        """
        stay = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        next_a = np.full(len(a), _NEVER)
        next_b = next_a.copy()
        while len(open_):
            key = a * self.size + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            rank = np.where(self.pairs[at] == key, self.rank[self.merged[at]], _NEVER)
            joined = (rank < next_a) & (rank <= next_b) & (rank < _NEVER)
            stay[open_[joined]] = False
            ra = np.where(self.right[a] >= 0, self.rank[a], -1)
            rb = np.where(self.left[b] >= 0, self.rank[b], -1)
            go = ~joined & ((ra >= 0) | (rb >= 0))
            undo_a = ra > rb
            next_a, next_b = np.where(undo_a, ra, next_a)[go], np.where(undo_a, next_b, rb)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            open_ = open_[go]
        return stay

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and where each word's ids start."""
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4").astype(np.int64)
        at = np.minimum(np.searchsorted(self.characters, text), len(self.characters) - 1)
        other = self.codes[-1]
        codes = np.where(self.characters[at] == text, self.codes[at], other)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(sizes + 1) - sizes - 1
        codes[begin + sizes] = 0

        wide = np.lib.stride_tricks.sliding_window_view(np.append(codes, np.zeros(self.longest, int)).astype(">u2"), self.longest)
        suffixes = np.ascontiguousarray(wide[: len(codes)]).view(f"S{2 * self.longest}").ravel()
        order = suffix_order(codes, self.longest)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.found), np.searchsorted(suffixes, self.last)
        n = high - low
        piece = np.repeat(np.arange(len(n), dtype=np.int32), n)
        start = order[np.arange(n.sum(), dtype=np.int32) + np.repeat((low - (np.cumsum(n) - n)).astype(np.int32), n)]
        other = np.flatnonzero(codes == other).astype(np.int32)
        start = np.concatenate([start, other])
        ids = np.concatenate([self.ids[piece], np.full(len(other), self.size - 1)])
        end = start + np.concatenate([self.lengths[piece], np.ones(len(other), np.int32)])

        # Relax the edges into the first place of every word, then into the second, and so on.
        inside = np.arange(len(codes) + 1, dtype=np.int32) - np.append(np.repeat(begin, sizes + 1), 0).astype(np.int32)
        depth = inside[end]
        # Numpy sorts 16-bit numbers by radix, much faster than others.
        sort = np.argsort(depth.astype(np.uint16) if sizes.max(initial=0) < 1 << 16 else depth, kind="stable")
        start, end, ids = start[sort], end[sort], ids[sort]
        first = inside[start] == 0
        cuts = np.concatenate([[0], np.cumsum(np.bincount(depth, minlength=2)[1:])])
        best, source = np.full(len(codes) + 1, -1), np.zeros(len(codes) + 1, np.int64)
        for a, b in zip(cuts[:-1], cuts[1:]):
            s, e, t, whole = start[a:b], end[a:b], ids[a:b], first[a:b]
            good = whole.copy()
            rest = np.flatnonzero(~whole)
            good[rest] = self.apart(best[s[rest]], t[rest])
            best[e[good]], source[e[good]] = t[good], s[good]

        # Walk back from the ends of all words at once.
        places, owners = begin + sizes, np.arange(len(words))
        steps = []
        while len(places):
            more = places > begin[owners]
            places, owners = places[more], owners[more]
            steps.append((places, owners))
            places = source[places]
        places, owners = (np.concatenate(c) for c in zip(*steps)) if steps else (np.empty(0, int), np.empty(0, int))
        places = np.sort(places)
        found = best[places]
        count = np.ones(len(found), np.int64)
        unknown = np.flatnonzero(found == self.size - 1)
        raw = [chr(c).encode() for c in text[places[unknown] - 1]]
        spelled = self.bytes.min() != self.unknown
        count[unknown] = [len(r) for r in raw] if spelled else 1
        out = np.repeat(found, count)
        where = np.cumsum(count) - count
        for k, r in zip(where[unknown], raw):
            out[k : k + len(r) if spelled else k + 1] = self.bytes[list(r)] if spelled else self.unknown
        per_word = np.bincount(np.searchsorted(begin, places - 1, "right") - 1, count, len(words)).astype(np.int64)
        return out, np.concatenate([[0], np.cumsum(per_word)])


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """The vocabulary that a worker keeps from task to task."""
    return Vocabulary(model)


def _encode_parts(vocabulary: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after another and each word's count, matched PART characters at a time."""
    part = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // PART
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(words)]
    found = [vocabulary.encode(words[a:b]) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate([ids for ids, _ in found]), np.concatenate([np.diff(at) for _, at in found])


def _encode(model, text_col: str, column: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model.value)
        for batch in batches:
            for part in w.slices(batch, text_col, SLICE_BYTES):
                found = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in part.column(text_col).to_pylist()]
                per_row = np.cumsum([0, *map(len, found)])
                code, distinct = pd.factorize(np.array([x for row in found for x in row], object))
                ids, sizes = _encode_parts(vocabulary, list(distinct))
                at, n = np.cumsum(sizes) - sizes, sizes[code]
                ends = np.concatenate([[0], np.cumsum(n)])
                flat = ids[np.arange(ends[-1]) + np.repeat(at[code] - ends[:-1], n)]
                lists = pa.ListArray.from_arrays(pa.array(ends[per_row].astype(np.int32)), pa.array(flat.astype(np.int32)))
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in part.schema.names} | {column: lists})

    return encode


def encoded(docs: DataFrame, model: bytes, text_col: str = "text", column: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text; null and empty texts have none.

    ``model`` is a byte-pair SentencePiece model with the identity normalizer. An own
    column with the name of the result is replaced.
    """
    docs = without(docs, [column])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_encode(shared, text_col, column), schema_with(docs, f"{column} array<int>"))


def _decode(model, ids_col: str, column: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        surface = []
        for i in range(p.get_piece_size()):
            piece = p.id_to_piece(i)
            if p.is_byte(i):
                surface.append(bytes([int(piece[3:5], 16)]))
            else:
                surface.append(b"" if p.is_control(i) else piece.replace(SPACE, " ").encode())
        surface = pa.array(surface, pa.binary())
        for batch in batches:
            for at in range(0, len(batch), DECODE_ROWS):
                part = batch.slice(at, DECODE_ROWS)
                ids = part.column(ids_col)
                first, last = ids.offsets[0].as_py(), ids.offsets[-1].as_py()
                spelled = surface.take(ids.values.slice(first, last - first))
                text = pc.binary_join(pa.ListArray.from_arrays(pc.subtract(ids.offsets, first), spelled), b"")
                try:
                    text = text.cast(pa.string())
                except pa.ArrowInvalid:  # ids that spell no valid text
                    text = pa.array([t.decode(errors="replace") for t in text.to_pylist()], pa.string())
                text = pc.if_else(ids.is_valid(), pc.replace_substring_regex(text, "^ ", ""), None)
                yield pa.RecordBatch.from_pydict({c: part.column(c) for c in part.schema.names} | {column: text})

    return decode


def decoded(docs: DataFrame, model: bytes, ids_col: str = "ids", column: str = "decoded") -> DataFrame:
    """``docs`` with the text that each row's piece ids stand for; null ids stay null."""
    docs = without(docs, [column])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(_decode(shared, ids_col, column), schema_with(docs, f"{column} string"))
