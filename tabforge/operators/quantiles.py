"""Exact order statistics without holding or sorting a column.

One aggregation draws a KLL sketch of each column. It says between which two
values each wanted rank lies, with a wide margin. A second aggregation counts
the values between them one by one and only adds up all others, so that a column
of nearly unique values moves about a hundredth of its values, and a hot value
costs one row. Should a rank lie outside after all, all values are counted.

A running count over these histograms gives each value its rank range
``[end - cnt, end)``, and the values at the wanted ranks are picked out with a
join against a tiny table of targets.

Rules (``v`` is the sorted non-null, non-NaN values, ``n`` of them):

- nearest: ``v[floor((n - 1) * q + 0.5)]``
- linear:  ``v[i] + (v[i + 1] - v[i]) * f`` where ``(n - 1) * q = i + f``
- median:  linear at ``q = 0.5``
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.ranking import running_sum
from tabforge.runtime import stored

# Size of the sketches; their rank error stays below 0.2 % of the values with 99 % confidence.
SKETCH_SIZE = 4096

# Share of the values by which a bracket reaches beyond the wanted rank on either side.
MARGIN = 0.005


def long_values(df: DataFrame, columns: Sequence[str], value: str = "value") -> DataFrame:
    """Unpivot ``columns`` to ``(column_name, value)`` as doubles, nulls and NaN removed."""
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias(value))
                for c in columns
            ]
        )
    )
    out = df.select(cells.alias("_c")).select("_c.*")
    return out.where(F.col(value).isNotNull() & ~F.isnan(value))


def outline(value: Column, shares: Sequence[float]) -> Column:
    """Aggregate ``n, limits``: how many values there are, and between which two each quantile lies.

    Nulls and NaN are skipped. The limits are values a little below and above each
    share of ``shares``, in turn.
    """
    known = F.when(~F.isnan(value), value)
    places = [min(max(q + side, 0.0), 1.0) for q in shares for side in (-MARGIN, MARGIN)]
    sketch = F.kll_sketch_agg_double(known, F.lit(SKETCH_SIZE))
    limits = F.when(F.count(known) > 0, F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, places))))
    return F.struct(F.count(known).alias("n"), limits.alias("limits"))


def _brackets(limits: Sequence[float], shares: Sequence[float]) -> list[tuple[float, float]]:
    """The limits of each share as ranges that do not meet, in ascending order."""
    ranges = [(low if q > MARGIN else -math.inf, high if q < 1 - MARGIN else math.inf)
              for q, low, high in zip(shares, limits[::2], limits[1::2])]
    merged: list[tuple[float, float]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            low, high = merged[-1][0], max(high, merged.pop()[1])
        merged.append((low, high))
    return merged


def bracket_histogram(long: DataFrame, brackets: dict[str, list[tuple[float, float]]]) -> DataFrame:
    """``(column_name, part, value, cnt)`` in which only values within a bracket stand alone.

    Parts follow one another in ascending order; odd ones are brackets, and
    ``value`` is null in the others.
    """
    most = max(map(len, brackets.values()), default=0)
    fields = [f"{side}{i} double" for i in range(most) for side in ("low", "high")]
    limits = long.sparkSession.createDataFrame(
        [(c, *(x for r in ranges for x in r), *[None] * (2 * (most - len(ranges)))) for c, ranges in brackets.items()],
        ", ".join(["t_column string", *fields]))
    v = F.col("value").cast("double")
    passed = [F.coalesce(beyond.cast("int"), F.lit(0)) for i in range(most)
              for beyond in (v >= F.col(f"low{i}"), v > F.col(f"high{i}"))]
    part = sum(passed, F.lit(0)).alias("part")
    rows = long.where(v.isNotNull() & ~F.isnan(v)).join(F.broadcast(limits), F.col("column_name") == F.col("t_column"))
    return (
        rows.select("column_name", part, v.alias("value"))
        .withColumn("value", F.when(F.col("part") % 2 == 1, F.col("value")))
        .groupBy("column_name", "part", "value").agg(F.count(F.lit(1)).alias("cnt"))
    )


def nearest_rank(n: int, q: float) -> int:
    return int(math.floor((n - 1) * q + 0.5))


def linear_ranks(n: int, q: float) -> tuple[int, int, float]:
    pos = (n - 1) * q
    i = int(math.floor(pos))
    return i, min(i + 1, n - 1), pos - i


def values_at_ranks(hist: DataFrame, wanted: dict[str, Iterable[int]]) -> dict[tuple[str, int], float]:
    """Values at 0-based ranks ``wanted[column]`` from a histogram."""
    spark = hist.sparkSession
    targets = sorted({(c, int(k)) for c, ks in wanted.items() for k in ks})
    if not targets:
        return {}
    order = [F.col(c) for c in ("part", "value") if c in hist.columns]
    cum = running_sum(hist, "cnt", order, ["column_name"], name="end")
    schema = T.StructType(
        [T.StructField("t_column", T.StringType()), T.StructField("t_rank", T.LongType())]
    )
    tdf = spark.createDataFrame(targets, schema)
    hit = cum.join(
        F.broadcast(tdf),
        (cum["column_name"] == tdf["t_column"])
        & (tdf["t_rank"] >= cum["end"] - cum["cnt"])
        & (tdf["t_rank"] < cum["end"]),
    )
    return {(r["t_column"], r["t_rank"]): r["value"] for r in hit.select("t_column", "t_rank", "value").collect()}


def counts(hist: DataFrame) -> dict[str, int]:
    rows = hist.groupBy("column_name").agg(F.sum("cnt").alias("n")).collect()
    return {r["column_name"]: int(r["n"]) for r in rows}


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    nearest: Sequence[float] = (),
    linear: Sequence[float] = (),
) -> dict[str, dict]:
    """Exact quantiles per column: ``{"n": n, ("nearest", q): v, ("linear", q): v}``.

    Quantiles of an empty column are ``None``. The columns are written once to the
    run's folder, so that ``df`` is computed only once.
    """
    numbers = df.select(*(F.col(f"`{c}`").cast("double").alias(c) for c in columns))
    long = long_values(stored(numbers, "quantiles"), columns)
    shares = sorted({*nearest, *linear})
    rows = long.groupBy("column_name").agg(outline(F.col("value"), shares).alias("o")).collect()
    return quantiles_of_long(long, {r["column_name"]: r["o"] for r in rows}, columns, nearest, linear)


def quantiles_of_long(
    long: DataFrame,
    outlines: dict[str, Row],
    columns: Sequence[str],
    nearest: Sequence[float] = (),
    linear: Sequence[float] = (),
) -> dict[str, dict]:
    """As ``quantiles``, from ``(column_name, value)`` rows and the ``outline`` of each column.

    The outlines must be for all wanted shares, in ascending order.
    """
    shares = sorted({*nearest, *linear})
    n_by = {c: o["n"] for c, o in outlines.items() if o["n"]}
    wanted = _wanted_ranks(n_by, columns, nearest, linear)
    found = values_at_ranks(
        bracket_histogram(long, {c: _brackets(outlines[c]["limits"], shares) for c in wanted}), wanted)
    missed = {c for (c, _), value in found.items() if value is None}
    if missed:
        every = {c: [(-math.inf, math.inf)] for c in missed}
        found |= values_at_ranks(bracket_histogram(long, every), {c: wanted[c] for c in missed})
    return _by_rule(found, n_by, columns, nearest, linear)


def quantiles_of_histogram(
    hist: DataFrame,
    columns: Sequence[str],
    nearest: Sequence[float] = (),
    linear: Sequence[float] = (),
) -> dict[str, dict]:
    """As ``quantiles``, from a ``(column_name, value, cnt)`` histogram.

    A value may have several rows. The histogram is read more than once.
    """
    n_by = counts(hist)
    found = values_at_ranks(hist, _wanted_ranks(n_by, columns, nearest, linear))
    return _by_rule(found, n_by, columns, nearest, linear)


def _wanted_ranks(n_by, columns, nearest, linear) -> dict[str, set[int]]:
    """Ranks that the quantiles of each column with values need."""
    wanted = {}
    for c in columns:
        if n := n_by.get(c, 0):
            wanted[c] = {nearest_rank(n, q) for q in nearest} | {i for q in linear for i in linear_ranks(n, q)[:2]}
    return wanted


def _by_rule(found, n_by, columns, nearest, linear) -> dict[str, dict]:
    """The quantiles of each column from its values at the wanted ranks."""
    out = {}
    for c in columns:
        n = n_by.get(c, 0)
        out[c] = {"n": n}
        for q in nearest:
            out[c][("nearest", q)] = found[(c, nearest_rank(n, q))] if n else None
        for q in linear:
            i, j, f = linear_ranks(n, q) if n else (0, 0, 0.0)
            low, high = found.get((c, i)), found.get((c, j))
            out[c][("linear", q)] = low + (high - low) * f if n else None
    return out
