"""Typing text columns from a column-to-kind mapping.

A mapping names, for each text column, one of the parse kinds of
``tabforge.functions.parsing`` ('tinyint', 'int', 'double', 'timestamp_ms',
'timestamp_s', ...). All columns not in the mapping pass through unchanged
and keep their position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.parsing import parse, parses, quote


def _check_mapping(df: DataFrame, mapping: Mapping[str, str]) -> None:
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"mapped columns not in table: {missing}")


def all_valid(mapping: Mapping[str, str]) -> Column:
    """True when every mapped column is null or parses."""
    return reduce(lambda a, b: a & b, [parses(c, k) for c, k in mapping.items()], F.lit(True))


def bad_columns(mapping: Mapping[str, str], order: Sequence[str] | None = None) -> Column:
    """Array of the mapped column names whose value does not parse, in ``order``."""
    order = list(order) if order is not None else list(mapping)
    flagged = F.array(*[F.when(~parses(c, mapping[c]), F.lit(c)) for c in order])
    return F.filter(flagged, lambda x: x.isNotNull())


def cast_table(df: DataFrame, mapping: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Replace each mapped text column by its typed value, in place.

    Strict (the default) fails the job on the first value that does not
    parse, naming the column. Lenient turns such values into null.
    """
    _check_mapping(df, mapping)
    out = []
    for name in df.columns:
        if name not in mapping:
            out.append(df[quote(name)])
            continue
        value = parse(name, mapping[name])
        if strict:
            value = F.when(parses(name, mapping[name]), value).otherwise(
                F.raise_error(F.concat(F.lit(f"cannot parse column {name}: "), F.col(quote(name))))
            )
        out.append(value.alias(name))
    return df.select(*out)


def raw_values(columns: Sequence[str]) -> Column:
    """``key=value`` pairs joined by ';', a null written as ``key=``."""
    return F.concat_ws(
        ";", *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(quote(c)), F.lit(""))) for c in columns]
    )
