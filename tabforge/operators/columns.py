"""Column selection by type, name and cardinality.

These operators only choose columns; they read the schema, not the data,
except ``select_by_nunique`` which runs one distinct-count job first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabforge.functions.parsing import quote

FLOAT_TYPES = (T.FloatType, T.DoubleType)
TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType)

COMPARATORS = {
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    "=": lambda a, b: a == b,
    ">=": lambda a, b: a >= b,
    ">": lambda a, b: a > b,
}


def _select(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select(*[df[quote(n)] for n in names])


def columns_of_type(df: DataFrame, types: Iterable[type]) -> list[str]:
    types = tuple(types)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]


def exclude_by_dtype(df: DataFrame, types: Iterable[type]) -> DataFrame:
    """Drop every column whose type is one of ``types`` (DataType classes)."""
    types = tuple(types)
    return _select(df, [f.name for f in df.schema.fields if not isinstance(f.dataType, types)])


def select_by_dtype(df: DataFrame, types: Iterable[type] = FLOAT_TYPES) -> DataFrame:
    """Keep the columns whose type is one of ``types``; floats by default."""
    return _select(df, columns_of_type(df, types))


def compare(comparator: str, value: int, threshold: int) -> bool:
    try:
        op = COMPARATORS[comparator]
    except KeyError:
        raise ValueError(
            f"unknown comparator {comparator!r}; expected one of {list(COMPARATORS)}"
        ) from None
    return op(value, threshold)


def select_by_nunique(df: DataFrame, comparator: str, threshold: int) -> DataFrame:
    """Keep the columns whose exact distinct count (null counted) compares true.

    Counts are exact up to well past ``threshold``; a column with far more
    values compares like any count above it, so it is never deduplicated.
    """
    from tabforge.operators.stats import n_unique_up_to

    if comparator not in COMPARATORS:
        compare(comparator, 0, threshold)
    counts = n_unique_up_to(df, df.columns, threshold + 1)
    many = float("inf")
    return _select(df, [
        c for c in df.columns if compare(comparator, many if counts[c] is None else counts[c], threshold)
    ])


def select_by_regex(df: DataFrame, pattern: str) -> DataFrame:
    """Keep the columns whose name contains a match of ``pattern`` (case-sensitive)."""
    rx = re.compile(pattern)
    return _select(df, [c for c in df.columns if rx.search(c)])


def like_to_regex(pattern: str) -> str:
    """Translate a SQL LIKE pattern ('%' any run, '_' any one character)."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def select_by_name_like(df: DataFrame, pattern: str) -> DataFrame:
    """Keep the columns whose whole name matches SQL LIKE ``pattern``."""
    rx = re.compile(like_to_regex(pattern), re.DOTALL)
    return _select(df, [c for c in df.columns if rx.match(c)])


def exclude_by_name(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; a name not in ``df`` raises ``ValueError``."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"cannot exclude unknown columns {missing}; table has {df.columns}")
    drop = set(names)
    return _select(df, [c for c in df.columns if c not in drop])


def check_unique_names(names: Iterable[str]) -> None:
    """Raise when two output names are equal ignoring case (Spark finds them ambiguous)."""
    seen: dict[str, str] = {}
    for n in names:
        k = n.lower()
        if k in seen:
            raise ValueError(f"output columns {seen[k]!r} and {n!r} clash ignoring case")
        seen[k] = n
