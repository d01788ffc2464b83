"""Scalar column builders used by every operator.

All of these are built-in Spark expressions, so they stay inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Domain labels of the review features and the helpfulness label.
LOW, HIGH = "low", "high"
SHORT, LONG = "short", "long"
HELPFUL, NOT_HELPFUL = "Helpful", "Not Helpful"
UNKNOWN = "unknown"

# Bins: a rating below 3 stars is low; a body under 200 UTF-16 units is short.
STAR_CUTOFF = 3
LENGTH_CUTOFF = 200

# Hash split: default seed and train weight (80/20, seed 12345).
SPLIT_SEED = 12345
TRAIN_FRACTION = 0.8

_INT_PATTERN = r"\A[+-]?[0-9]+\z"
_WORD_PATTERN = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer after removing surrounding spaces.

    Accepts an optional sign and decimal digits only, so ``' 5'`` and ``'+7'``
    pass while ``'5.0'``, ``'x'``, ``''`` and null give null. Values that do not
    fit 32 bits also give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """As ``parse_int`` with 64 bits."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("bigint"))


def words_of(c: Column | str) -> Column:
    """The words of a text in lower case, in order and with repeats; null has none.

    A word is a letter or decimal digit of any script, with all letters, marks and
    decimal digits that follow it without a gap.
    """
    found = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(_WORD_PATTERN), F.lit(0))
    return F.transform(found, F.lower)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units; null counts as the empty string.

    A character outside the Basic Multilingual Plane (an emoji, say) counts 2,
    as Java's ``String.length`` does; Spark's ``length`` would count it once.
    """
    s = F.coalesce(_col(c), F.lit(""))
    return F.shiftright(F.octet_length(F.encode(s, "UTF-16BE")), 1).cast("int")


def bin_star(rating: Column | str, cutoff: int = STAR_CUTOFF) -> Column:
    """'low' below the cutoff, 'high' at or above it, null for a null rating."""
    r = _col(rating)
    return F.when(r < cutoff, F.lit(LOW)).when(r >= cutoff, F.lit(HIGH))


def bin_length(length: Column | str, cutoff: int = LENGTH_CUTOFF) -> Column:
    """'short' below the cutoff, else 'long'."""
    n = _col(length)
    return F.when(n < cutoff, F.lit(SHORT)).when(n >= cutoff, F.lit(LONG))


def yn_flag(c: Column | str) -> Column:
    """True only for exactly 'Y'; 'y', 'N', empty and null are false."""
    return _col(c).eqNullSafe("Y")


def helpful_label(votes: Column | str) -> Column:
    """'Helpful' with at least one helpful vote, 'Not Helpful' otherwise."""
    v = _col(votes)
    return F.when(v > 0, F.lit(HELPFUL)).when(v <= 0, F.lit(NOT_HELPFUL))


def category_key(c: Column | str) -> Column:
    """Category with surrounding white space removed, in lower case."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def split_cutoff(fraction: float) -> str:
    """Eight lower-case hex digits: fraction * 2**32, rounded up."""
    return format(math.ceil(fraction * 2**32), "08x")


def _digest(key: Column | str, seed: int) -> Column:
    """The first eight hex digits of md5('<seed>:<key>')."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))), 1, 8)


def fold_of(key: Column | str, folds: int = 5, seed: int = SPLIT_SEED) -> Column:
    """A fold from 0 to ``folds`` - 1 of about equal size, from the digest of the hash split.

    With five folds, the last one is the test side of ``is_train_key``.
    """
    return F.shiftright(F.conv(_digest(key, seed), 16, 10).cast("long") * folds, 32).cast("int")


def is_train_key(
    key: Column | str, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION
) -> Column:
    """True when the key falls on the train side of the seeded hash split.

    The first eight hex digits of md5('<seed>:<key>') are compared with the
    cutoff, so a key always lands on the same side, whatever the partitioning
    or row order.
    """
    if fraction >= 1:
        return F.lit(True)
    if fraction <= 0:
        return F.lit(False)
    return _digest(key, seed) < F.lit(split_cutoff(fraction))
