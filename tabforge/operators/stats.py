"""Whole-column statistics: fit statistics, distinct counts, value counts, profiles.

Each statistic set is one aggregation with map-side partial aggregation, so
the shuffle carries at most one row per task and group, never raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators import quantiles as Q
from tabforge.operators.ranking import consecutive_index
from tabforge.runtime import join_lookup, materialize, stored

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def finite(column: str) -> Column:
    """``column`` as a double with NaN treated as missing."""
    c = F.col(f"`{column}`").cast("double")
    return F.when(~F.isnan(c), c)


def unpivot_cells(df: DataFrame, columns: Sequence[str], value_type: str = "string") -> DataFrame:
    """``(column_name, value)`` for every cell of ``columns``, nulls kept."""
    cells = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast(value_type).alias("value"))
                for c in columns
            ]
        )
    )
    return df.select(cells.alias("_c")).select("_c.*")


# ---------------------------------------------------------------- fit statistics

COLUMN_STATS_SCHEMA = (
    "column_name string, n bigint, mean double, std_sample double, std_pop double, "
    "min double, max double, max_abs double"
)


def column_stats_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding n, mean, both deviations, min, max and max |x| per column."""
    aggs = []
    for c in columns:
        x = finite(c)
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std_sample"),
            F.stddev_pop(x).alias(f"{c}__std_pop"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
            F.max(F.abs(x)).alias(f"{c}__max_abs"),
        ]
    return df.agg(*aggs)


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n, mean, std_sample, std_pop, min, max, max_abs.

    Nulls and NaN are skipped; ``std_sample`` is null below two values.
    """
    row = column_stats_row(df, columns)
    fields = ["n", "mean", "std_sample", "std_pop", "min", "max", "max_abs"]
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{c}__{k}`").alias(k) for k in fields])
            for c in columns
        ]
    )
    return row.select(F.inline(rows))


def fit_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Collected ``column_stats`` keyed by column name (one small job)."""
    r = column_stats_row(df, columns).first()
    keys = ["n", "mean", "std_sample", "std_pop", "min", "max", "max_abs"]
    return {c: {k: r[f"{c}__{k}"] for k in keys} for c in columns}


# ---------------------------------------------------------------- describe

DESCRIBE_STATISTICS = ("count", "null_count", "mean", "std", "min", "25%", "50%", "75%", "max")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


QUARTILES = (0.25, 0.5, 0.75)


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nine statistics per numeric column, one row per statistic.

    count is non-null values, std the sample deviation, and the quartiles take
    the sorted non-null value at index ``floor((n - 1) * q + 0.5)``. Every value
    is a double; statistics of an all-null column are null. The columns are
    unpivoted and aggregated grouped by name, so a wide table still gets a
    narrow, code-generated aggregation.
    """
    spark = df.sparkSession
    columns = list(columns) if columns is not None else numeric_columns(df)
    schema = T.StructType(
        [T.StructField("statistic", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in columns]
    )
    if not columns:
        return spark.createDataFrame([(s,) for s in DESCRIBE_STATISTICS], schema)
    # Both passes below read the numbers only.
    numbers = stored(df.select(*(F.col(f"`{c}`").cast("double").alias(c) for c in columns)), "describe")
    long = unpivot_cells(numbers, columns, "double")
    x = F.when(~F.isnan("value"), F.col("value"))
    moments = {
        r["column_name"]: r
        for r in long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rows"), F.count("value").alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"),
            Q.outline(F.col("value"), QUARTILES).alias("outline"),
        ).collect()
    }
    rows_total = next(iter(moments.values()))["rows"] if moments else df.count()
    outlines = {c: m["outline"] for c, m in moments.items()}
    qs = Q.quantiles_of_long(long, outlines, columns, nearest=QUARTILES)
    table = []
    for stat in DESCRIBE_STATISTICS:
        row = [stat]
        for c in columns:
            m = moments.get(c)
            if stat == "count":
                v = m["count"] if m else 0
            elif stat == "null_count":
                v = rows_total - (m["count"] if m else 0)
            elif stat in ("25%", "50%", "75%"):
                v = qs[c][("nearest", int(stat[:-1]) / 100)]
            else:
                v = m[stat] if m else None
            row.append(None if v is None else float(v))
        table.append(tuple(row))
    return spark.createDataFrame(table, schema)


def _wallclock(column: str, per_second: int) -> Column:
    """Units of ``1 / per_second`` seconds from 1970 to a zone-free timestamp, cut to whole ones."""
    c = F.col(f"`{column}`")
    minutes = (F.unix_date(c.cast("date")).cast("bigint") * 24 + F.hour(c)) * 60 + F.minute(c)
    return minutes * 60 * per_second + (F.date_part(F.lit("SECOND"), c) * per_second).cast("bigint")


def _millis(column: str, kind: T.DataType) -> Column:
    """Whole milliseconds of a timestamp since the start of year 1."""
    since_1970 = F.unix_millis(F.col(f"`{column}`")) if isinstance(kind, T.TimestampType) else _wallclock(column, 1000)
    return since_1970 + F.lit(62_135_596_800_000)


def _moment(millis: float | None) -> str | None:
    if millis is None:
        return None
    return (datetime(1, 1, 1) + timedelta(milliseconds=int(millis))).isoformat(" ", "milliseconds")


def describe_all(df: DataFrame) -> DataFrame:
    """``describe`` for every column, whatever its type.

    Numeric columns hold doubles. Columns of other types hold text: timestamps
    (instants in UTC) have all statistics but std, cut to milliseconds; text has
    counts, min and max by code point.
    """
    times = {f.name: f.dataType for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    numbers = numeric_columns(df)
    texts = [c for c in df.columns if c not in numbers and c not in times]
    measured = df.select(*[F.col(f"`{c}`") for c in numbers], *[_millis(c, k).alias(c) for c, k in times.items()])
    table = {r["statistic"]: r.asDict() for r in describe(measured).collect()}
    more = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(_millis(c, k).cast("decimal(20,0)")).alias(f"{c}__sum") for c, k in times.items()],
        *[f(F.col(f"`{c}`").cast("string")).alias(f"{c}__{f.__name__}") for c in texts for f in (F.count, F.min, F.max)],
    ).first()
    for c in times:
        n = int(table["count"][c])
        for statistic, row in table.items():
            if statistic in ("count", "null_count"):
                row[c] = str(int(row[c]))
            elif statistic == "std":
                row[c] = None
            else:
                row[c] = _moment(int(more[f"{c}__sum"]) // n if n and statistic == "mean" else row[c])
    for c in texts:
        n = more[f"{c}__count"]
        known = {"count": str(n), "null_count": str(more["rows"] - n), "min": more[f"{c}__min"], "max": more[f"{c}__max"]}
        for statistic, row in table.items():
            row[c] = known.get(statistic)
    schema = T.StructType([T.StructField("statistic", T.StringType())] + [
        T.StructField(c, T.DoubleType() if c in numbers else T.StringType()) for c in df.columns])
    rows = [tuple(table[s][f.name] for f in schema.fields) for s in DESCRIBE_STATISTICS]
    return df.sparkSession.createDataFrame(rows, schema)


# ---------------------------------------------------------------- distinct counts

def identities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns as texts that are equal for equal values and for no others.

    Instants count by the microsecond, so that no time zone merges two of them;
    zero and negative zero are one value.
    """
    def text(c: str) -> Column:
        kind, value = df.schema[c].dataType, F.col(f"`{c}`")
        if isinstance(kind, T.TimestampType):
            value = F.unix_micros(value)
        elif isinstance(kind, (T.FloatType, T.DoubleType)):
            value = value + F.lit(0.0).cast(kind)
        return value.cast("string").alias(c)

    return df.select(*map(text, columns))


def n_unique(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_unique)``: exact distinct values, null counted as one.

    Every column is deduplicated by itself, so no task holds the values of
    several columns at once. ``df`` is read once per column, so it should be a
    stored table rather than a parse of text.
    """
    columns = list(columns) if columns is not None else df.columns
    values = identities(df, columns)
    counts = [
        values.select(F.col(f"`{c}`").alias("value")).distinct()
        .groupBy(F.lit(c).alias("column_name")).agg(F.count(F.lit(1)).alias("n_unique"))
        for c in columns
    ]
    return reduce(DataFrame.unionByName, counts)


def n_unique_of_few(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``n_unique`` in one pass, for columns that are known to have few values."""
    cells = unpivot_cells(identities(df, columns), columns)
    return cells.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_unique"))


def n_unique_map(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, int]:
    columns = list(columns) if columns is not None else df.columns
    got = {r["column_name"]: int(r["n_unique"]) for r in n_unique(df, columns).collect()}
    return {c: got.get(c, 0) for c in columns}


def n_unique_up_to(
    df: DataFrame, columns: Sequence[str] | None = None, limit: int = 10, lg_k: int = 14
) -> dict[str, int | None]:
    """Exact distinct counts (null counted) for the columns with few values.

    Only decisions of the form "fewer than / more than ``limit`` values"
    need this, so high-cardinality columns (ids, timestamps) are never
    deduplicated: one narrow HyperLogLog pass estimates every column, and
    only columns estimated below ``2 * limit + 1000`` are counted exactly.
    The rest map to None, meaning more than ``limit`` values. That much is
    certain: the sketch counts up to thousands of values one by one, and
    beyond that its error is a percent or so, not a half.
    """
    columns = list(columns) if columns is not None else df.columns
    if not columns:
        return {}
    est = df.agg(*[approx_distinct(c, lg_k).alias(c) for c in columns]).first()
    small = [c for c in columns if est[c] < 2 * limit + 1000]
    out: dict[str, int | None] = {c: None for c in columns}
    if small:
        found = {r["column_name"]: int(r["n_unique"]) for r in n_unique_of_few(df, small).collect()}
        out.update({c: found.get(c, 0) for c in small})
    return out


def approx_distinct(column: str, lg_k: int = 14) -> Column:
    """HyperLogLog estimate of distinct non-null values (relative error ~0.8%).

    The sketch is a compact binary aggregation buffer, so many columns can be
    estimated in one pass without widening the aggregation row.
    """
    c = F.col(f"`{column}`").cast("string")
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_n_unique(
    df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = 14, exact_below: int = 1000
) -> DataFrame:
    """``(column_name, approx_unique)``: estimated distinct non-null values.

    One HyperLogLog pass estimates every column. Columns estimated below
    ``exact_below`` are then counted exactly in a second, cheap pass (few
    groups per column), so small cardinalities come out exact.
    """
    spark = df.sparkSession
    columns = list(columns) if columns is not None else df.columns
    est = df.agg(*[approx_distinct(c, lg_k).alias(c) for c in columns]).first()
    small = [c for c in columns if est[c] < exact_below]
    exact = {}
    if small:
        cells = unpivot_cells(df, small).where(F.col("value").isNotNull())
        exact = {
            r["column_name"]: r["n"]
            for r in cells.distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
        }
    rows = [(c, int(exact.get(c, 0) if c in small else est[c])) for c in columns]
    return spark.createDataFrame(rows, "column_name string, approx_unique bigint")


# ---------------------------------------------------------------- value counts

def value_counts(
    df: DataFrame, columns: Sequence[str], descending: bool = True, name: str = "rank", start: int = 1
) -> DataFrame:
    """``(column_name, value, rows, rank)`` for each column and value, null included.

    rank numbers values within a column by rows (most frequent first unless
    ``descending`` is false), ties by value ascending with null last.
    """
    counts = (
        unpivot_cells(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = [F.col("rows").desc() if descending else F.col("rows").asc(), F.col("value").asc_nulls_last()]
    ranked = consecutive_index(counts, order, ["column_name"], name=name, start=start)
    return ranked.withColumn(name, F.col(name).cast("int"))


def first_rows(rows: DataFrame, groups: Sequence[str], order_by: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """First order key of each group, and the columns that put the groups in that order.

    Hashing finds each group's least leading key. Only groups that share it
    with another one are read again, for the rest of their key. Rows without a
    leading key come last.
    """
    lead, *rest = order_by
    firsts, _ = materialize(rows.groupBy(*groups).agg(F.min(lead).alias(lead)))
    order = [F.col(lead).asc_nulls_last()]
    shared = firsts.groupBy(lead).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(lead)
    if not rest or shared.isEmpty():
        return firsts, order
    tied = firsts.join(shared, lead, "left_semi").select(*[F.col(c).alias(f"_tf_of_{c}") for c in (*groups, lead)])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_tf_of_{c}")) for c in (*groups, lead)])
    ends = join_lookup(rows, tied, on=same).groupBy(*[f"_tf_of_{c}" for c in groups]).agg(
        F.min(F.struct(*rest)).alias("_tf_rest"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_tf_of_{c}")) for c in groups])
    return firsts.join(ends, same, "left").select(*groups, lead, "_tf_rest"), [*order, F.col("_tf_rest")]


def first_seen(df: DataFrame, columns: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """``(column_name, value, first_seen, first_key)`` by first appearance in ``order_by``.

    ``first_seen`` is the 0-based position of a value among its column's
    distinct values, null being one value; ``first_key`` is the leading order
    column of the first row holding it.
    """
    keys = [f"k{i}" for i in range(len(order_by))]
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"`{c}`").cast("string").alias("value"),
                    *[F.col(f"`{k}`").alias(n) for k, n in zip(order_by, keys)],
                )
                for c in columns
            ]
        )
    )
    firsts, order = first_rows(df.select(cells.alias("_c")).select("_c.*"), ["column_name", "value"], keys)
    ranked = consecutive_index(firsts, [*order, F.col("value").asc_nulls_last()], ["column_name"], name="first_seen")
    return ranked.select("column_name", "value", "first_seen", F.col("k0").alias("first_key"))


# ---------------------------------------------------------------- SQL-style summary

def _ntz_from_micros(m: Column) -> Column:
    return F.timestamp_add("MICROSECOND", m, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def summarize(df: DataFrame, approx_accuracy: int = 10000, lg_k: int = 14) -> DataFrame:
    """One profile row per column of ``df``, from a single aggregation.

    column_name, column_type, min, max (as text), approx_unique (HyperLogLog),
    avg (as text), std (sample), q25, q50, q75 (approximate, as text), count
    (all rows) and null_percentage (0 to 100, two decimals). Strings get no
    avg, std or quartiles; timestamps get avg and quartiles but no std. All
    text is Spark's own rendering of the value.
    """
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("__rows")]
    kinds = {}
    for f in df.schema.fields:
        c, dt = f.name, f.dataType
        col = F.col(f"`{c}`")
        aggs += [
            F.min(col).cast("string").alias(f"{c}__min"),
            F.max(col).cast("string").alias(f"{c}__max"),
            approx_distinct(c, lg_k).alias(f"{c}__approx"),
            F.count(col).alias(f"{c}__count"),
        ]
        quartiles = F.percentile_approx(col, [0.25, 0.5, 0.75], approx_accuracy).cast("array<string>")
        if isinstance(dt, T.TimestampNTZType):
            kinds[c] = "time"
            aggs += [_ntz_from_micros(F.avg(_wallclock(c, 1_000_000)).cast("bigint")).cast("string").alias(f"{c}__avg"),
                     quartiles.alias(f"{c}__q")]
        elif isinstance(dt, T.TimestampType):
            kinds[c] = "time"
            aggs += [F.timestamp_micros(F.avg(F.unix_micros(col)).cast("bigint")).cast("string").alias(f"{c}__avg"),
                     quartiles.alias(f"{c}__q")]
        elif isinstance(dt, NUMERIC_TYPES):
            kinds[c] = "number"
            x = col.cast("double")
            aggs += [F.avg(x).cast("string").alias(f"{c}__avg"), F.stddev_samp(x).alias(f"{c}__std"),
                     quartiles.alias(f"{c}__q")]
        else:
            kinds[c] = "text"
    r = df.agg(*aggs).first()
    rows_total = r["__rows"]
    out = []
    for f in df.schema.fields:
        c, kind = f.name, kinds[f.name]
        nulls = rows_total - r[f"{c}__count"]
        pct = round(100.0 * nulls / rows_total, 2) if rows_total else None
        avg = r[f"{c}__avg"] if kind != "text" else None
        std = r[f"{c}__std"] if kind == "number" else None
        q = list(r[f"{c}__q"]) if kind != "text" and r[f"{c}__q"] is not None else [None, None, None]
        out.append((c, f.dataType.simpleString(), r[f"{c}__min"], r[f"{c}__max"], int(r[f"{c}__approx"]),
                    avg, std, q[0], q[1], q[2], int(rows_total), pct))
    schema = (
        "column_name string, column_type string, min string, max string, approx_unique bigint, "
        "avg string, std double, q25 string, q50 string, q75 string, count bigint, null_percentage double"
    )
    return spark.createDataFrame(out, schema)
