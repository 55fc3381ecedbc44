"""Numeric scalers: ``(x - centre) / scale`` with one fit and one projection.

Fitting is one aggregation (or an exact-quantile job) whose result is a
handful of numbers; applying is a projection with those numbers as literals,
so it stays inside whole-stage code generation.

Three policies for a zero scale:

- ``zero="nan"`` (unguarded): the division happens anyway, giving NaN where
  the numerator is 0 and signed infinity elsewhere.
- ``zero="undefined"``: every value becomes NaN. Standard scaling uses it, as
  equal values can differ from their own mean in the last digit.
- ``zero="one"`` (guarded): a zero scale counts as 1.

Nulls and NaN are skipped when fitting and pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.parsing import quote
from tabforge.operators import quantiles as Q
from tabforge.operators.stats import fit_stats


def scaled(column: str, centre: float | None, scale: float | None, zero: str = "nan") -> Column:
    """Expression for ``(column - centre) / scale`` under the zero policy."""
    if zero not in ("nan", "undefined", "one"):
        raise ValueError("zero must be 'nan', 'undefined' or 'one'")
    x = F.col(quote(column)).cast("double")
    if centre is None or scale is None:
        return F.lit(None).cast("double")
    num = x - F.lit(float(centre))
    if scale == 0 and zero == "one":
        scale = 1.0
    if scale != 0:
        return num / F.lit(float(scale))
    return (
        F.when(num.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(num) | (num == 0) | F.lit(zero == "undefined"), F.lit(float("nan")))
        .when(num > 0, F.lit(float("inf")))
        .otherwise(F.lit(float("-inf")))
    )


def _apply(df, params, suffix, zero, in_place):
    if in_place:
        return df.select(*[scaled(c, *params[c], zero=zero).alias(c) for c in params])
    return df.select(
        *[F.col(quote(c)) for c in df.columns],
        *[scaled(c, *params[c], zero=zero).alias(f"{c}{suffix}") for c in params],
    )


def fit_standard(df: DataFrame, columns: Sequence[str], ddof: int = 1) -> dict[str, tuple]:
    s = fit_stats(df, columns)
    key = "std_sample" if ddof == 1 else "std_pop"
    constant = {c: s[c][key] is not None and s[c]["min"] == s[c]["max"] for c in columns}
    return {c: (s[c]["mean"], 0.0 if constant[c] else s[c][key]) for c in columns}


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    s = fit_stats(df, columns)
    return {
        c: (s[c]["min"], None if s[c]["min"] is None else s[c]["max"] - s[c]["min"]) for c in columns
    }


def fit_maxabs(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    s = fit_stats(df, columns)
    return {c: (None if s[c]["max_abs"] is None else 0.0, s[c]["max_abs"]) for c in columns}


def fit_robust(df: DataFrame, columns: Sequence[str], quartiles: str = "nearest") -> dict[str, tuple]:
    """Median (interpolated) and interquartile range under ``quartiles`` rule."""
    if quartiles not in ("nearest", "linear"):
        raise ValueError("quartiles must be 'nearest' or 'linear'")
    qs = (0.25, 0.75)
    res = Q.quantiles(
        df, columns, nearest=qs if quartiles == "nearest" else (), linear=(0.5,) + (qs if quartiles == "linear" else ())
    )
    out = {}
    for c in columns:
        r = res[c]
        if not r["n"]:
            out[c] = (None, None)
            continue
        out[c] = (r[("linear", 0.5)], r[(quartiles, 0.75)] - r[(quartiles, 0.25)])
    return out


def fit_robust_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> dict[str, tuple]:
    """Approximate median and quartiles (rank error at most n / accuracy)."""
    aggs = [
        F.percentile_approx(
            F.when(~F.isnan(F.col(quote(c)).cast("double")), F.col(quote(c)).cast("double")),
            [0.25, 0.5, 0.75], accuracy,
        ).alias(c)
        for c in columns
    ]
    r = df.agg(*aggs).first()
    return {c: (None, None) if r[c] is None else (r[c][1], r[c][2] - r[c][0]) for c in columns}


def scale_standard(df, columns, ddof: int = 1, zero: str = "undefined", suffix: str = "_standard", in_place: bool = False):
    return _apply(df, fit_standard(df, columns, ddof), suffix, zero, in_place)


def scale_minmax(df, columns, zero: str = "nan", suffix: str = "_minmax", in_place: bool = False):
    return _apply(df, fit_minmax(df, columns), suffix, zero, in_place)


def scale_maxabs(df, columns, zero: str = "nan", suffix: str = "_maxabs", in_place: bool = False):
    return _apply(df, fit_maxabs(df, columns), suffix, zero, in_place)


def scale_robust(df, columns, quartiles: str = "nearest", zero: str = "nan", suffix: str = "_robust", in_place: bool = False):
    return _apply(df, fit_robust(df, columns, quartiles), suffix, zero, in_place)


def scale_robust_approx(df, columns, zero: str = "nan", suffix: str = "_robust", accuracy: int = 10000):
    return _apply(df, fit_robust_approx(df, columns, accuracy), suffix, zero, False)


def apply_scaling(df: DataFrame, params: dict[str, tuple], suffix: str, zero: str = "nan") -> DataFrame:
    """Append scaled copies from stored ``{column: (centre, scale)}``."""
    return _apply(df, params, suffix, zero, False)
