"""Profiling and column-selection jobs over the raw and typed trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators import columns as C
from tabforge.operators import encode as E
from tabforge.operators import profile as P
from tabforge.operators import quantiles as Q
from tabforge.operators import stats as S
from tabforge.operators.ranking import row_index as number_rows
from tabforge.plans import trips as TR
from tabforge.plans.typed import typed_projection_of
from tabforge.sources.trips import TEXT_COLUMNS, read_raw_trips


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir)
    return S.value_counts(typed, TR.CATEGORIES).select("column_name", "value", "rows", "rank")


def distinct_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir)
    return S.first_seen(typed, TR.CATEGORIES, TR.ORDER_KEY).select(
        "column_name", "value", "first_seen", F.col("first_key").alias("first_ingest_ts")
    )


def column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.column_stats(TR.typed_trips(spark, base_dir), TR.MEASURES)


def exact_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir)
    res = Q.quantiles(typed, TR.MEASURES, nearest=(0.25, 0.75), linear=(0.25, 0.5, 0.75))
    rows = [
        (c, r["n"], r[("linear", 0.5)], r[("nearest", 0.25)], r[("nearest", 0.75)],
         r[("linear", 0.25)], r[("linear", 0.75)])
        for c, r in res.items()
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, n bigint, median double, q25_nearest double, q75_nearest double, "
        "q25_linear double, q75_linear double",
    )


def row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir).select("trip_id", "file_id", "ingest_ts")
    return number_rows(typed, list(TR.ORDER_KEY), name="row_index")


def describe(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir)
    return S.describe(typed, ["passengers", *TR.MEASURES])


def summarize(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.summarize(typed_projection_of(read_raw_trips(spark, base_dir)))


def n_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.n_unique(read_raw_trips(spark, base_dir))


def approx_n_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.approx_n_unique(read_raw_trips(spark, base_dir))


def text_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.text_profile(read_raw_trips(spark, base_dir), list(TEXT_COLUMNS))


def profile_typed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text profile of every typed column but the identifiers."""
    return P.text_profile(TR.typed_trips(spark, base_dir).drop(*TR.ID_COLUMNS))


def describe_all_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nine statistics of every typed column but the identifiers."""
    return S.describe_all(TR.typed_trips(spark, base_dir).drop(*TR.ID_COLUMNS))


def word_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.word_stats(read_raw_trips(spark, base_dir), ["pickup_zone", "dropoff_zone"])


def length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.length_stats(read_raw_trips(spark, base_dir), list(TEXT_COLUMNS))


def encode_by_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.encode_by_cardinality(TR.staged_typed_trips(spark, base_dir, "encode_by_cardinality"), threshold=10)


def exclude_by_dtype(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir)
    return C.exclude_by_dtype(typed, [T.TimestampType, T.TimestampNTZType, T.StringType])


def select_by_dtype(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.select_by_dtype(TR.typed_trips(spark, base_dir), C.FLOAT_TYPES)


def select_by_nunique(spark: SparkSession, base_dir: str, threshold: int = 10) -> DataFrame:
    """For each comparator, the raw columns whose distinct count passes it."""
    counts = S.n_unique_map(read_raw_trips(spark, base_dir))
    rows = [
        (op, c, n)
        for op in C.COMPARATORS
        for c, n in counts.items()
        if C.compare(op, n, threshold)
    ]
    return spark.createDataFrame(rows, "comparator string, column_name string, n_unique bigint")


def select_by_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.select_by_regex(read_raw_trips(spark, base_dir), "_zone|_borough")


def select_by_name_predicate(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.select_by_name_like(read_raw_trips(spark, base_dir), "%_zone")


def exclude_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.exclude_by_name(
        read_raw_trips(spark, base_dir), ["file_id", "ingest_ts", "pickup_zone", "dropoff_zone"]
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over views named after the tables; each states what the
# job of the same name returns, and the tests compare the two.

_TYPED = f"WITH typed AS ({TR.TYPED_TRIPS_SQL}) "
_CATS = ", ".join(TR.CATEGORIES)

VALUE_COUNTS_SQL = (
    _TYPED
    + f", cells AS (FROM (SELECT {_CATS} FROM typed) "
    f"UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_CATS}))), "
    "counts AS (SELECT column_name, value, count(*) AS rows FROM cells GROUP BY ALL) "
    "SELECT column_name, value, rows, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM counts"
)

COLUMN_STATS_SQL = _TYPED + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS std_sample, "
    f"stddev_pop({c}) AS std_pop, min({c}) AS min, max({c}) AS max, max(abs({c})) AS max_abs FROM typed"
    for c in TR.MEASURES
)


def _nearest_sql(c: str, q: float) -> str:
    return (f"list_sort(list({c}) FILTER (WHERE {c} IS NOT NULL))"
            f"[CAST(floor((count({c}) - 1) * {q} + 0.5) AS BIGINT) + 1]")


EXACT_QUANTILES_SQL = _TYPED + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, quantile_cont({c}, 0.5) AS median, "
    f"{_nearest_sql(c, 0.25)} AS q25_nearest, {_nearest_sql(c, 0.75)} AS q75_nearest, "
    f"quantile_cont({c}, 0.25) AS q25_linear, quantile_cont({c}, 0.75) AS q75_linear FROM typed"
    for c in TR.MEASURES
)

_DESCRIBE_COLS = ("passengers", *TR.MEASURES)
_DESCRIBE_EXPR = {
    "count": "CAST(count({c}) AS DOUBLE)",
    "null_count": "CAST(count(*) - count({c}) AS DOUBLE)",
    "mean": "avg({c})",
    "std": "stddev_samp({c})",
    "min": "CAST(min({c}) AS DOUBLE)",
    "25%": "CAST(" + _nearest_sql("{c}", 0.25) + " AS DOUBLE)",
    "50%": "CAST(" + _nearest_sql("{c}", 0.5) + " AS DOUBLE)",
    "75%": "CAST(" + _nearest_sql("{c}", 0.75) + " AS DOUBLE)",
    "max": "CAST(max({c}) AS DOUBLE)",
}
DESCRIBE_SQL = _TYPED + " UNION ALL ".join(
    f"SELECT '{stat}' AS statistic, "
    + ", ".join(expr.replace("{c}", c) + f" AS {c}" for c in _DESCRIBE_COLS)
    + " FROM typed"
    for stat, expr in _DESCRIBE_EXPR.items()
)

_RAW_COLUMNS = ("trip_id", "file_id", "ingest_ts", *TEXT_COLUMNS)
N_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS n_unique "
    "FROM taxi_trips"
    for c in _RAW_COLUMNS
)

EXCLUDE_BY_NAME_SQL = "SELECT * EXCLUDE (file_id, ingest_ts, pickup_zone, dropoff_zone) FROM taxi_trips"
SELECT_BY_REGEX_SQL = "SELECT COLUMNS('_zone|_borough') FROM taxi_trips"
SELECT_BY_NAME_PREDICATE_SQL = "SELECT COLUMNS(lambda c: c LIKE '%_zone') FROM taxi_trips"
SELECT_BY_DTYPE_SQL = _TYPED + "SELECT distance, fare, tip, tolls, total FROM typed"

WORD_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, sum(w) AS words, min(w) AS words_min, avg(w) AS words_mean, "
    f"max(w) AS words_max, quantile_cont(w, 0.5) AS words_median "
    f"FROM (SELECT len(string_split({c}, ' ')) AS w FROM taxi_trips WHERE {c} IS NOT NULL)"
    for c in ("pickup_zone", "dropoff_zone")
)

LENGTH_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, max(length({c})) AS len_max, min(length({c})) AS len_min, "
    f"avg(length({c})) AS len_mean, quantile_cont(length({c}), 0.5) AS len_median FROM taxi_trips"
    for c in TEXT_COLUMNS
)
