"""Filling gaps: learnt replacement values, and a record of what was filled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.parsing import quote
from tabforge.operators.quantiles import quantiles


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column's values, the mean of the middle two if their number is even."""
    return {c: found[("linear", 0.5)] for c, found in quantiles(df, columns, linear=[0.5]).items()}


def most_frequent(df: DataFrame, column: str):
    """The most frequent non-null value, the smallest on a tie; None without values."""
    value = F.col(quote(column))
    counts = df.where(value.isNotNull()).groupBy(value.alias("value")).count()
    first = counts.orderBy(F.desc("count"), "value").first()
    return first and first["value"]


def fill(df: DataFrame, values: Mapping[str, Column], name: str = "filled") -> DataFrame:
    """Put ``values`` in the place of their columns and append the names of those that changed.

    A value is an expression over ``df``. Names come in column order; a row that
    needed nothing has an empty list.
    """
    changed = [F.when(~F.col(quote(c)).eqNullSafe(values[c]), F.lit(c)) for c in df.columns if c in values]
    names = F.array_compact(F.array(*changed)) if changed else F.array().cast("array<string>")
    columns = [values[c].alias(c) if c in values else F.col(quote(c)) for c in df.columns]
    return df.select(*columns, names.alias(name))
