"""The typed-trips contract shared by every trip job.

A raw record is valid when each of its eight typed fields is null or parses:
passengers as a tinyint, the five measures as decimals, pickup and dropoff as
wall-clock times (cut to milliseconds). Valid records keep their identifiers,
get typed values, and have their six category columns trimmed and
lower-cased (empty text becomes null). Invalid records go to quarantine with
their raw text and the names of the failing columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.parsing import clean_category, parse, quote
from tabforge.operators.typing import all_valid, bad_columns, raw_values
from tabforge.runtime import new_run_dir
from tabforge.sources.trips import read_raw_trips

ID_COLUMNS = ("trip_id", "file_id", "ingest_ts")
MEASURES = ("distance", "fare", "tip", "tolls", "total")
CATEGORIES = ("color", "payment", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough")
ORDER_KEY = ("ingest_ts", "trip_id", "file_id")

# Checked fields in the order used by bad_columns and raw_values.
TRIP_TYPES = {
    "passengers": "tinyint",
    "distance": "double",
    "fare": "double",
    "tip": "double",
    "tolls": "double",
    "total": "double",
    "pickup": "timestamp_ms",
    "dropoff": "timestamp_ms",
}

TYPED_COLUMNS = (
    "trip_id", "file_id", "ingest_ts", "pickup", "dropoff", "passengers",
    *MEASURES, *CATEGORIES,
)


QUARANTINE_COLUMNS = ("trip_id", "file_id", "ingest_ts", "raw_values", "bad_columns")


def is_valid() -> Column:
    return all_valid(TRIP_TYPES)


def typed_columns(mapping=TRIP_TYPES) -> list:
    cols = []
    for c in TYPED_COLUMNS:
        if c in mapping:
            cols.append(parse(c, mapping[c]).alias(c))
        elif c in CATEGORIES:
            cols.append(clean_category(c).alias(c))
        else:
            cols.append(F.col(quote(c)))
    return cols


def type_trips(raw: DataFrame) -> DataFrame:
    """Valid raw records, typed and with cleaned categories."""
    return raw.where(is_valid()).select(*typed_columns())


def quarantine(raw: DataFrame) -> DataFrame:
    """Invalid raw records: ids, raw text of the checked fields, failing fields."""
    return raw.where(~is_valid()).select(
        "trip_id", "file_id", "ingest_ts",
        raw_values(list(TRIP_TYPES)).alias("raw_values"),
        bad_columns(TRIP_TYPES).alias("bad_columns"),
    )


CHECKED_SCHEMA = (
    "trip_id bigint, file_id bigint, ingest_ts timestamp, pickup timestamp_ntz, dropoff timestamp_ntz, "
    "passengers tinyint, " + ", ".join(f"{c} double" for c in MEASURES) + ", "
    + ", ".join(f"{c} string" for c in CATEGORIES) + ", raw_values string, bad_columns array<string>, valid boolean"
)


def checked(raw: DataFrame) -> DataFrame:
    """Every raw record with its typed values, parsed once, and whether it is ``valid``.

    Invalid records also have their raw text and failing fields. Written with
    ``partitionBy("valid")``, both kinds come from one pass.
    """
    rows = raw.select(*typed_columns(), raw_values(list(TRIP_TYPES)).alias("raw_values"),
                      bad_columns(TRIP_TYPES).alias("bad_columns"))
    valid = F.size("bad_columns") == 0
    return rows.withColumns({"valid": valid, "raw_values": F.when(~valid, F.col("raw_values"))})


def read_checked(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """``(typed, quarantine)`` from a table that holds the output of ``checked``."""
    rows = spark.read.schema(CHECKED_SCHEMA).parquet(path)
    return rows.where("valid").select(*TYPED_COLUMNS), rows.where("not valid").select(*QUARANTINE_COLUMNS)


def typed_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed trips computed from the raw table under ``base_dir``."""
    return type_trips(read_raw_trips(spark, base_dir))


def staged_typed_trips(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    """Typed trips written once below the checkpoint folder and read back.

    Jobs that pass over the typed trips several times (fit, then apply) use
    this so the text is parsed once; later passes read only the typed
    columns they need, with pushed-down filters.
    """
    path = new_run_dir(spark, job) + "/typed"
    typed_trips(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) for the typed trips over a ``taxi_trips``
# view; the tests compare the Spark jobs with queries built on it.
_DECIMAL_RE = "-?[0-9]+([.][0-9]+)?"
_WALLCLOCK_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,9}"


def _valid_sql(c: str, kind: str) -> str:
    if kind == "tinyint":
        return (f"({c} IS NULL OR (regexp_full_match(trim({c}), '[+-]?[0-9]+') "
                f"AND try_cast(trim({c}) AS TINYINT) IS NOT NULL))")
    if kind == "double":
        return f"({c} IS NULL OR regexp_full_match(trim({c}), '{_DECIMAL_RE}'))"
    return (f"({c} IS NULL OR (regexp_full_match({c}, '{_WALLCLOCK_RE}') AND substr({c}, 1, 4) <> '0000' "
            f"AND try_strptime(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL))")


def _typed_sql(c: str, kind: str) -> str:
    if kind == "tinyint":
        return f"CAST(trim({c}) AS TINYINT) AS {c}"
    if kind == "double":
        return f"CAST(trim({c}) AS DOUBLE) AS {c}"
    return (f"strptime(substr({c}, 1, 19), '%Y-%m-%d %H:%M:%S') "
            f"+ to_milliseconds(CAST(rpad(substr({c}, 21, 3), 3, '0') AS INTEGER)) AS {c}")


VALID_TRIP_SQL = " AND ".join(_valid_sql(c, k) for c, k in TRIP_TYPES.items())

TYPED_TRIPS_SQL = (
    "SELECT trip_id, file_id, ingest_ts, "
    + ", ".join(_typed_sql(c, TRIP_TYPES[c]) for c in ("pickup", "dropoff", "passengers", *MEASURES))
    + ", "
    + ", ".join(f"nullif(lower(trim({c})), '') AS {c}" for c in CATEGORIES)
    + " FROM taxi_trips WHERE "
    + VALID_TRIP_SQL
)

# Reference SQL (DuckDB) for the quarantine: raw rows failing any check, with
# the checked fields' text and the failing field names in checking order.
QUARANTINE_SQL = (
    "SELECT trip_id, file_id, ingest_ts, concat_ws(';', "
    + ", ".join(f"'{c}=' || coalesce({c}, '')" for c in TRIP_TYPES)
    + ") AS raw_values, list_filter(["
    + ", ".join(f"CASE WHEN NOT {_valid_sql(c, k)} THEN '{c}' END" for c, k in TRIP_TYPES.items())
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM taxi_trips WHERE NOT ("
    + VALID_TRIP_SQL
    + ")"
)
