"""Column expressions shared by the operators."""

from canopy.functions.columns import (
    bin_length,
    bin_star,
    category_key,
    helpful_label,
    is_train_key,
    parse_int,
    utf16_length,
    yn_flag,
)

__all__ = [
    "bin_length",
    "bin_star",
    "category_key",
    "helpful_label",
    "is_train_key",
    "parse_int",
    "utf16_length",
    "yn_flag",
]
