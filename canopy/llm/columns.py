"""Column helpers that keep a caller's own columns apart from an operator's."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` without the columns whose names a result is about to use."""
    names = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in names])


def schema_with(df: DataFrame, ddl: str, drop: Iterable[str] = ()) -> T.StructType:
    """The schema of ``df`` without ``drop``, followed by the columns of ``ddl``."""
    drop = set(drop)
    return T.StructType([f for f in df.schema if f.name not in drop] + list(T._parse_datatype_string(ddl)))
