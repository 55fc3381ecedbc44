"""Categorical encoders: ordinal codes and one-hot indicators.

Every encoder has a fit step (a distributed aggregation that yields a small
lookup or a level list) and a lazy apply step (a broadcast join or a single
projection). Level lists for one-hot columns are read by the driver, as each
level becomes an output column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.parsing import quote
from tabforge.operators.columns import check_unique_names
from tabforge.operators.ranking import consecutive_index
from tabforge.operators.stats import first_rows, n_unique_map, n_unique_up_to
from tabforge.runtime import join_lookup

_KEY = "_tf_key"


def _col(name: str) -> Column:
    return F.col(quote(name))


def _apply_codes(df: DataFrame, lookup: DataFrame, column: str, code: str, null_safe: bool) -> DataFrame:
    """Attach ``code`` from ``lookup(_tf_key, code)`` by the value of ``column``.

    An inner equi-join drops rows whose key is null unless ``null_safe``.
    """
    cols = [_col(c) for c in df.columns]
    if null_safe:
        joined = join_lookup(df, lookup, on=_col(column).eqNullSafe(F.col(_KEY)), how="left")
    else:
        joined = join_lookup(df, lookup, on=_col(column) == F.col(_KEY), how="inner")
    return joined.select(*cols, F.col(code))


# ---------------------------------------------------------------- ordinal codes

def fit_frequency_codes(
    df: DataFrame, column: str, descending: bool = True, start: int = 1, name: str | None = None
) -> DataFrame:
    """Lookup ``(_tf_key, name)``: frequency rank of every value, null included.

    Values are ranked by row count (most frequent first unless
    ``descending`` is false), ties by value ascending with null last, and
    coded ``start + rank - 1``.
    """
    name = name or f"{column}_vc_ordinal"
    counts = df.groupBy(_col(column).alias(_KEY)).agg(F.count(F.lit(1)).alias("_tf_rows"))
    order = [F.col("_tf_rows").desc() if descending else F.col("_tf_rows").asc(), F.col(_KEY).asc_nulls_last()]
    return consecutive_index(counts, order, name=name, start=start).select(_KEY, name, "_tf_rows")


def ordinal_by_frequency(
    df: DataFrame, column: str, descending: bool = True, start: int = 1, null_safe: bool = False
) -> DataFrame:
    """Append ``<column>_vc_ordinal``, the frequency rank of the row's value.

    By default rows whose value is null are dropped after fitting, so the
    null's code leaves a gap (``null_safe=True`` keeps them with that code).
    """
    name = f"{column}_vc_ordinal"
    lookup = fit_frequency_codes(df, column, descending, start, name).select(_KEY, name)
    return _apply_codes(df, lookup, column, name, null_safe)


def fit_frequency_codes_within(
    df: DataFrame, column: str, group: str, name: str, descending: bool = True, start: int = 1
) -> DataFrame:
    """Lookup ``(group, _tf_key, name)``: frequency rank of each value within its group.

    Like ``fit_frequency_codes`` but ranked separately inside every value of
    ``group`` (null is a group and a value of its own). The counts are one
    partial aggregation; the ranking runs over one row per (group, value).
    """
    counts = df.groupBy(_col(group).alias(group), _col(column).alias(_KEY)).agg(
        F.count(F.lit(1)).alias("_tf_rows")
    )
    order = [F.col("_tf_rows").desc() if descending else F.col("_tf_rows").asc(), F.col(_KEY).asc_nulls_last()]
    return consecutive_index(counts, order, [group], name=name, start=start).select(group, _KEY, name)


def ordinal_by_frequency_within(
    df: DataFrame, column: str, group: str, descending: bool = True, start: int = 1
) -> DataFrame:
    """Append ``<column>_<group>_code``: frequency rank of the value within its group.

    Every row is kept; a null value or group is coded like any other.
    """
    name = f"{column}_{group}_code"
    lookup = fit_frequency_codes_within(df, column, group, name, descending, start).withColumnRenamed(
        group, "_tf_group"
    )
    cols = [_col(c) for c in df.columns]
    cond = _col(group).eqNullSafe(F.col("_tf_group")) & _col(column).eqNullSafe(F.col(_KEY))
    return join_lookup(df, lookup, on=cond, how="left").select(*cols, F.col(name))


def fit_first_seen_codes(df: DataFrame, column: str, order_by: Sequence[str], name: str) -> DataFrame:
    """Lookup ``(_tf_key, name)``: 0-based position of each value by first appearance."""
    rows = df.select(_col(column).alias(_KEY), *[_col(k).alias(f"_tf_{k}") for k in order_by])
    firsts, order = first_rows(rows, [_KEY], [f"_tf_{k}" for k in order_by])
    return consecutive_index(firsts, [*order, F.col(_KEY).asc_nulls_last()], name=name).select(_KEY, name)


def ordinal_first_seen(
    df: DataFrame, column: str, order_by: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Append ``<column>_ordinal``: code from 0 in order of first appearance.

    Rows with a null value are dropped after fitting unless ``null_safe``.
    """
    name = f"{column}_ordinal"
    lookup = fit_first_seen_codes(df, column, order_by, name)
    return _apply_codes(df, lookup, column, name, null_safe)


def fit_sorted_codes(df: DataFrame, column: str, start: int = 0) -> DataFrame:
    """Lookup ``(_tf_key, _tf_code)``: values sorted ascending, null last."""
    values = df.select(_col(column).alias(_KEY)).distinct()
    return consecutive_index(values, [F.col(_KEY).asc_nulls_last()], name="_tf_code", start=start)


def ordinal_sorted(df: DataFrame, columns: Sequence[str], start: int = 0, keep: Sequence[str] = ()) -> DataFrame:
    """Replace each of ``columns`` by its sorted-order code as a double.

    Null gets the last code and every row is kept. The output holds ``keep``
    followed by the encoded columns under their own names.
    """
    out = df
    for c in columns:
        lookup = fit_sorted_codes(df, c, start)
        out = join_lookup(out, lookup, on=_col(c).eqNullSafe(F.col(_KEY)), how="left")
        out = out.withColumn(c, F.col("_tf_code").cast("double")).drop(_KEY, "_tf_code")
    return out.select(*[_col(k) for k in keep], *[_col(c) for c in columns])


# ---------------------------------------------------------------- one-hot

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _is_instant(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.TimestampType)


def _portable(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The columns under their numbers, instants as microseconds, to be read by the driver."""
    return df.select(*[
        (F.unix_micros(_col(c)) if _is_instant(df, c) else _col(c)).alias(str(i)) for i, c in enumerate(columns)
    ])


def _level(df: DataFrame, column: str, value):
    """A portable value in its own type; instants become datetimes in UTC."""
    return _EPOCH + timedelta(microseconds=value) if value is not None and _is_instant(df, column) else value


def levels_of(df: DataFrame, columns: Sequence[str], max_categories: int | None = None) -> dict[str, list]:
    """Distinct values of several columns, null included, from one hash aggregation.

    Each level becomes an output column, so the driver holds them anyway; more
    than ``max_categories`` in a column, if given, raise ``ValueError``.
    """
    if not columns:
        return {}
    if len(columns) > 60:  # as many as one grouping id can tell apart
        return levels_of(df, columns[:60], max_categories) | levels_of(df, columns[60:], max_categories)
    names = [str(i) for i in range(len(columns))]
    found = _portable(df, columns).groupingSets([[n] for n in names], *names).agg(F.grouping_id().alias("set"))
    if max_categories is not None:
        found = found.limit((max_categories + 1) * len(columns))
    levels: dict[str, list] = {c: [] for c in columns}
    for row in found.collect():
        # The id has a zero bit for the column that the row is about.
        i = next(i for i in range(len(columns)) if not row["set"] >> (len(columns) - 1 - i) & 1)
        levels[columns[i]].append(_level(df, columns[i], row[i]))
    if max_categories is not None and any(len(v) > max_categories for v in levels.values()):
        raise ValueError(f"a column among {list(columns)} has more than {max_categories} categories")
    return levels


def levels_after_first(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], max_categories: int | None = None
) -> dict[str, list]:
    """Levels of each column without that of the first row in ``order_by`` order."""
    found = levels_of(df, columns, max_categories)
    ordered = df.orderBy(*[_col(k) for k in order_by], *[_col(c) for c in columns])
    first = _portable(ordered, columns).first()
    for i, c in enumerate(columns if first else ()):
        found[c].remove(_level(df, c, first[i]))
    return found


def _indicator(column: str, level, dtype: str) -> Column:
    if isinstance(level, datetime) and level.tzinfo is None:
        value = F.lit(str(level)).cast("timestamp_ntz")
    else:
        value = F.lit(level)
    return _col(column).eqNullSafe(value).cast(dtype)


def onehot_first_seen(
    df: DataFrame,
    column: str,
    order_by: Sequence[str],
    drop_first: bool = True,
    max_categories: int | None = None,
) -> DataFrame:
    """Append a tinyint ``<column>_<value>`` per level (null named 'null').

    With ``drop_first`` the level of the first row in ``order_by`` order is
    left out. Indicator columns come in name order; names equal ignoring
    case raise ``ValueError``.
    """
    fitted = levels_after_first(df, [column], order_by, max_categories) if drop_first else levels_of(df, [column], max_categories)
    levels = fitted[column]
    named = sorted(((f"{column}_{'null' if v is None else v}", v) for v in levels), key=lambda x: x[0])
    check_unique_names(list(df.columns) + [n for n, _ in named])
    return df.select(*[_col(c) for c in df.columns], *[_indicator(column, v, "tinyint").alias(n) for n, v in named])


def onehot_named(
    df: DataFrame,
    columns: Sequence[str],
    suffix: str = "_onehot",
    drop_names: Sequence[str] = (),
    max_categories: int | None = None,
    levels: dict[str, list] | None = None,
) -> DataFrame:
    """Indicators ``<value><suffix>`` (int) for each non-null value of ``columns``.

    Rows with a null in any of ``columns`` are dropped first. Indicators come
    column by column in sorted value order; ``drop_names`` are removed
    afterwards, if they exist. Generated names equal ignoring case raise ``ValueError``.
    ``levels`` gives levels fitted elsewhere (e.g. on more rows than ``df``).
    """
    kept = df.where(F.greatest(*[_col(c).isNull() for c in columns], F.lit(False)) == F.lit(False))
    named = []
    found = levels if levels is not None else levels_of(kept, columns, max_categories)
    for c in columns:
        for v in sorted(v for v in found[c] if v is not None):
            named.append((f"{v}{suffix}", c, v))
    check_unique_names([n for n, _, _ in named])
    named = [x for x in named if x[0] not in set(drop_names)]
    check_unique_names(list(df.columns) + [n for n, _, _ in named])
    return kept.select(
        *[_col(c) for c in df.columns],
        *[_indicator(c, v, "int").alias(n) for n, c, v in named],
    )


def _sort_levels(levels: list) -> list:
    present = sorted(v for v in levels if v is not None)
    return present + ([None] if any(v is None for v in levels) else [])


def _level_name(v) -> str:
    return "None" if v is None else str(v)


def onehot_sorted(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = True,
    keep: Sequence[str] = (),
    max_categories: int | None = None,
) -> DataFrame:
    """Replace ``columns`` by double indicators ``<c>_<level>`` in sorted level order.

    Levels sort ascending in their own type (text by code point), null last
    and named 'None'; with ``drop_first`` the first level is left out. The
    output holds ``keep`` followed by the indicators, column by column.
    """
    named = []
    found = levels_of(df, columns, max_categories)
    for c in columns:
        levels = _sort_levels(found[c])
        if drop_first:
            levels = levels[1:]
        named += [(f"{c}_{_level_name(v)}", c, v) for v in levels]
    check_unique_names(list(keep) + [n for n, _, _ in named])
    return df.select(*[_col(k) for k in keep], *[_indicator(c, v, "double").alias(n) for n, c, v in named])


# ---------------------------------------------------------------- choosing an encoder

def encode_by_cardinality(df: DataFrame, threshold: int = 10) -> DataFrame:
    """``(column_name, spark_type, n_unique, encoder)`` for every column.

    'onehot' when the column is not tinyint and has fewer than ``threshold``
    values (null counted); 'ordinal' when it is a string with more; else
    'none', so a column with exactly ``threshold`` values is left alone.
    """
    counts = n_unique_map(df)
    rows = []
    for f in df.schema.fields:
        n = counts[f.name]
        rows.append((f.name, f.dataType.simpleString(), n, _encoder_for(f.dataType, n, threshold)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, spark_type string, n_unique bigint, encoder string"
    )


def _encoder_for(data_type: T.DataType, n: int | None, threshold: int) -> str:
    """None for ``n`` means far more than ``threshold`` values."""
    if not isinstance(data_type, T.ByteType) and n is not None and n < threshold:
        return "onehot"
    if isinstance(data_type, T.StringType) and (n is None or n > threshold):
        return "ordinal"
    return "none"


def columns_for(df: DataFrame, encoder: str, threshold: int = 10) -> list[str]:
    """Columns ``encode_by_cardinality`` sends to ``encoder``, in input order.

    The choice needs exact counts only near ``threshold``, so ids and
    timestamps are ruled out by a sketch instead of being deduplicated.
    """
    counts = n_unique_up_to(df, df.columns, threshold)
    return [f.name for f in df.schema.fields if _encoder_for(f.dataType, counts[f.name], threshold) == encoder]
