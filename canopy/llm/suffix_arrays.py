"""Suffix arrays by induced sorting, and the prefixes that neighbours have in common.

``order`` sorts the suffixes of a text in four steps:

1. Each suffix is classified as smaller or larger than the one after it. A smaller
   suffix behind a larger one is a *leftmost-smaller* one; there are about four times
   fewer of these than characters.
2. The substrings from one leftmost-smaller place to the next are sorted by inducing,
   and numbered. Equal substrings get the same number.
3. The numbers are a shorter text. It is sorted recursively: each step numbers pairs
   of neighbours, which reach twice as far, until they cover ``reach`` characters.
4. The order of the leftmost-smaller suffixes induces that of all others, in two
   linear passes over the array.

The passes go bucket by bucket (one bucket for each character), and within a bucket in
as many steps as its character repeats in a row, so numpy handles many suffixes at once.
"""

from __future__ import annotations

import numpy as np


def eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, the first byte lowest; zeros follow the end.

    This is a view of a padded copy and takes no more room than the text.
    """
    return np.ndarray(len(text), "<u8", np.append(text, np.zeros(7, np.uint8)), 0, 1)


def _agree(text: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many characters the suffixes at ``a`` and ``b`` share; counts above ``most`` may be too low.

    The text ends with its only byte 0, so two suffixes differ before either ends.
    """
    eight = eights(text)
    shared = np.zeros(len(a), np.int32)
    open_ = np.arange(len(a), dtype=np.int32)
    step = 0
    while len(open_):
        other = eight[a + step] ^ eight[b + step]
        # The lowest bit that differs shows the first byte that does; a power of two is exact as a float.
        bit = np.frexp((other & (~other + np.uint64(1))).astype(np.float64))[1] - 1
        shared[open_] = step + np.where(other == 0, 8, bit >> 3)
        step += 8
        go = (other == 0) & (most[open_] >= step)
        open_, a, b = open_[go], a[go], b[go]
    return shared


def _smaller(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one counts as smaller."""
    change = np.flatnonzero(text[1:] != text[:-1])
    out = np.ones(len(text), bool)
    ends = np.append(change, len(text) - 1)
    value = np.append(text[change] < text[change + 1], True)
    out[:] = np.repeat(value, np.diff(ends, prepend=-1))
    return out


def _places(code: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by bucket, and each one's place in its bucket from ``free`` on."""
    by = np.argsort(code, kind="stable")
    n = np.bincount(code, minlength=len(free))
    first = np.cumsum(n) - n
    return by, np.arange(len(code)) + np.repeat(free - first, n), n


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in the order that the leftmost-smaller ones, ``seeds``, induce."""
    size = np.bincount(text, minlength=256)
    ends = np.cumsum(size)
    starts = ends - size
    out = np.empty(len(text), np.int32)
    by_bucket = seeds[np.argsort(text[seeds], kind="stable")]
    seed_ends = np.cumsum(np.bincount(text[seeds], minlength=256))
    used = np.flatnonzero(size)

    # Larger suffixes, from the first bucket on: each follows from the suffix after it.
    free = starts.copy()

    def larger(block: np.ndarray) -> None:
        before = block[block > 0] - 1
        before = before[~smaller[before]]
        if len(before):
            by, place, n = _places(text[before], free)
            out[place] = before[by]
            free[:] += n

    for c in used:
        at = starts[c]
        while at < free[c]:
            at, block = free[c], out[at : free[c]].copy()
            larger(block)
        larger(by_bucket[seed_ends[c - 1] if c else 0 : seed_ends[c]])

    # Smaller suffixes, from the last bucket back.
    middle, left = free, len(text) - ends

    def lesser(block: np.ndarray) -> None:
        before = block[block > 0] - 1
        before = before[smaller[before]]
        if len(before):
            by, place, n = _places(text[before], left)
            out[len(text) - 1 - place] = before[by]
            left[:] += n

    last = len(text) - 1  # no suffix follows it, so nothing induces it
    out[ends[text[last]] - 1] = last
    left[text[last]] += 1
    for c in used[::-1]:
        at = len(text) - ends[c]
        while at < left[c]:
            at, block = left[c], out[len(text) - left[c] : len(text) - at][::-1].copy()
            lesser(block)
        lesser(out[starts[c] : middle[c]][::-1])
    return out


def _numbered(text: np.ndarray, places: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Numbers of the substrings between ``places``, equal ones alike, given their order."""
    length = np.zeros(len(text), np.int32)
    length[places[:-1]] = np.diff(places)
    a, b = ordered[:-1], ordered[1:]
    differs = length[a] != length[b]
    alike = np.flatnonzero(~differs)
    a, b = a[alike], b[alike]
    differs[alike] = _agree(text, a, b, length[a]) <= length[a]
    number = np.empty(len(text), np.int64)
    number[ordered] = np.concatenate([[0], np.cumsum(differs)])
    return number[places]


def _sorted(numbers: np.ndarray, covered: int, reach: int) -> np.ndarray:
    """The order of all suffixes of ``numbers``, where each number stands for ``covered`` characters or more."""
    ahead = covered // 2
    pair = numbers << 32
    pair[:-ahead] |= numbers[ahead:] + 1
    by = np.argsort(pair)
    pair = pair[by]
    differs = pair[1:] != pair[:-1]
    if 2 * covered >= reach or differs.all():
        return by
    number = np.empty(len(numbers), np.int64)
    number[by] = np.concatenate([[0], np.cumsum(differs)])
    return _sorted(number, 2 * covered, reach)


def order(text: np.ndarray, reach: int) -> np.ndarray:
    """Where the suffixes of ``text`` (bytes) start, sorted by ``reach`` characters at least.

    The text ends with its only byte 0. Suffixes that agree in more than ``reach``
    characters may come in any order.
    """
    smaller = _smaller(text)
    places = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if not len(places):  # nothing before the last byte
        return np.zeros(len(text), np.int32)
    is_place = np.zeros(len(text), bool)
    is_place[places] = True
    rough = _induce(text, smaller, places)
    numbers = _numbered(text, places, rough[is_place[rough]])
    # Two places are two characters apart at least.
    return _induce(text, smaller, places[_sorted(numbers, 2, reach)])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray, most: int) -> np.ndarray:
    """For each place of ``text``, the length that its suffix shares with the one sorted before it.

    Lengths stop at ``most``. In text order (permuted) they fall by one from place to
    place wherever both suffixes move on together past equal characters, so only the first
    place of such a run is compared.
    """
    n = len(text)
    before = np.full(n, -1, np.int32)
    before[suffixes[1:]] = suffixes[:-1]
    starts = np.ones(n, bool)
    starts[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (text[:-1] != text[before[:-1]])
    first = np.flatnonzero(starts).astype(np.int32)
    run = np.diff(first, append=np.int32(n))
    shared = np.zeros(len(first), np.int32)
    follows = np.flatnonzero(before[first] >= 0)
    shared[follows] = _agree(text, first[follows], before[first[follows]], run[follows] + most)
    gone = np.arange(n, dtype=np.int32) - np.repeat(first, run)
    return np.clip(np.repeat(shared, run) - gone, 0, most)
