"""Words of whole Arrow text columns, found and hashed without a Python string per word.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All six are single bytes in UTF-8, so words can be cut
from the raw buffer of a column.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_WORD = np.ones(256, bool)
IS_WORD[list(SPACES)] = False

SLICE_BYTES = 1 << 21
_STEP = 1 << 18
_rng = np.random.default_rng(20240)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd ``base`` and of its inverse, modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


_POW, _INV = powers(0x9E3779B97F4A7C15, _STEP + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words(NamedTuple):
    """Words of some rows: where each one lies in ``data`` and which words each row has."""

    data: np.ndarray  # bytes of the rows, one after another
    rows: np.ndarray  # row r has the bytes rows[r] to rows[r + 1]
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # row r has the words first[r] to first[r + 1]

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.first))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; a null row has no bytes."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[rows[0] : rows[-1]], rows - rows[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has about ``size`` bytes of text, or one long row."""
    lengths = np.diff(buffers(batch.column(column))[1])
    part = np.cumsum(lengths + 1) // size
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(part)]):
        if b > a:
            yield batch.slice(a, b - a)


def find(data: np.ndarray, rows: np.ndarray, is_word: np.ndarray = IS_WORD) -> Words:
    """Runs of bytes marked in ``is_word``; no run goes on into the next row."""
    inside = is_word[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = np.flatnonzero(np.diff(rows))
    before[rows[full]] = False
    after[rows[full + 1] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(data, rows, start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, rows))


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, in steps of bounded memory."""
    out = np.empty(len(words.start), np.uint64)
    at = 0
    while at < len(out):
        base = words.start[at]
        to = int(np.searchsorted(words.end, base + _STEP, "right"))
        if to <= at:  # one word longer than a step
            value, length = np.uint64(0), int(words.end[at] - base)
            for cut in range(0, length, _STEP):
                piece = _BYTE_CODE[words.data[base + cut : base + min(cut + _STEP, length)]]
                value = mix(np.array([value + (piece * _POW[: len(piece)]).sum(dtype=np.uint64)]))[0]
            out[at], at = value, at + 1
            continue
        code = _BYTE_CODE[words.data[base : words.end[to - 1]]]
        total = np.concatenate([[np.uint64(0)], np.cumsum(code * _POW[: len(code)], dtype=np.uint64)])
        s, e = words.start[at:to] - base, words.end[at:to] - base
        out[at:to] = mix((total[e] - total[s]) * _INV[s])
        at = to
    return out
