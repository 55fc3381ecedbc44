"""Jobs that validate and type raw trip records.

``ingest_raw_trips`` is the batch entry point of the whole library: in one pass it
writes typed trips and the quarantine of invalid records, then row counts by file.
The other jobs expose single steps (numeric casts, timestamp parsing, the
strict in-place cast and the SQL-style typed projection).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.parsing import clean_category, parse, parses, quote, register_wallclock_function, respelled
from tabforge.operators.typing import all_valid, bad_columns, cast_table as cast_in_place, raw_values
from tabforge.plans import trips as TR
from tabforge.runtime import new_run_dir
from tabforge.sources.trips import read_raw_trips

NUMERIC_TYPES = {k: v for k, v in TR.TRIP_TYPES.items() if k not in ("pickup", "dropoff")}
WALLCLOCK_FUNCTION = "parse_wallclock_seconds"
CATEGORY_PATTERN = "_zone|_borough"


def write_ingest(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the checked records and per-file counts of both kinds below ``out_dir``."""
    paths = {k: f"{out_dir}/{k}" for k in ("records", "file_counts")}
    TR.checked(raw).write.partitionBy("valid").parquet(paths["records"])
    records = raw.sparkSession.read.schema(TR.CHECKED_SCHEMA).parquet(paths["records"])
    counts = records.groupBy("file_id").agg(
        F.count_if("valid").alias("valid_rows"), F.count_if(~F.col("valid")).alias("invalid_rows"))
    counts.write.parquet(paths["file_counts"])
    return paths


def ingest_raw_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate and type ``taxi_trips``; returns the written typed table."""
    paths = write_ingest(read_raw_trips(spark, base_dir), new_run_dir(spark, "ingest_raw_trips"))
    return TR.read_checked(spark, paths["records"])[0]


# Reference SQL (DuckDB) for ingest_raw_trips: the typed rows it writes.
INGEST_RAW_TRIPS_SQL = TR.TYPED_TRIPS_SQL


# Reference SQL (DuckDB) for quarantine_invalid_trips.
QUARANTINE_INVALID_TRIPS_SQL = TR.QUARANTINE_SQL


def quarantine_invalid_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the quarantine of raw records that fail validation."""
    out = new_run_dir(spark, "quarantine_invalid_trips") + "/quarantine"
    TR.quarantine(read_raw_trips(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


def recover(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(recovered, remaining)`` of the invalid raw records.

    Invalid values in a known variant spelling are put right. A record without
    any invalid value left is typed like all others and names its
    ``repaired_columns``; the rest stay as quarantine rows, with their text as
    delivered and the columns that are still invalid.
    """
    repaired = {c: F.when(parses(c, k), F.col(c)).otherwise(respelled(c, k)) for c, k in TR.TRIP_TYPES.items()}
    delivered = {"repaired_columns": bad_columns(TR.TRIP_TYPES), "delivered_values": raw_values(list(TR.TRIP_TYPES))}
    rows = raw.where(~TR.is_valid()).withColumns(delivered).withColumns(repaired)
    recovered = rows.where(TR.is_valid()).select(*TR.typed_columns(), "repaired_columns")
    remaining = rows.where(~TR.is_valid()).select(
        "trip_id", "file_id", "ingest_ts", F.col("delivered_values").alias("raw_values"),
        bad_columns(TR.TRIP_TYPES).alias("bad_columns"))
    return recovered, remaining


def repair_quarantined_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the recovered trips; write what stays in quarantine beside them."""
    out = new_run_dir(spark, "repair_quarantined_trips")
    recovered, remaining = recover(read_raw_trips(spark, base_dir))
    recovered.write.parquet(out + "/recovered")
    remaining.write.parquet(out + "/quarantine")
    return spark.read.parquet(out + "/recovered")


def cast_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient numeric casts: unparsable text becomes null and is flagged."""
    raw = read_raw_trips(spark, base_dir)
    return raw.select(
        "trip_id", "ingest_ts",
        *[parse(c, k).alias(c) for c, k in NUMERIC_TYPES.items()],
        bad_columns(NUMERIC_TYPES).alias("bad_columns"),
    )


def _timestamps(raw: DataFrame, kind: str) -> DataFrame:
    out = [F.col("trip_id")]
    for c in ("pickup", "dropoff"):
        out += [parse(c, kind).alias(c), parses(c, kind).alias(f"{c}_ok")]
    return raw.select(*out)


def parse_timestamp_ms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup and dropoff as zone-free timestamps cut to milliseconds, with ok flags."""
    return _timestamps(read_raw_trips(spark, base_dir), "timestamp_ms")


def parse_timestamp_seconds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup and dropoff cut to whole seconds through one registered SQL function."""
    fn = register_wallclock_function(spark, WALLCLOCK_FUNCTION, unit="s")
    raw = read_raw_trips(spark, base_dir)
    out = [F.col("trip_id")]
    for c in ("pickup", "dropoff"):
        v = F.expr(f"{fn}({quote(c)})")
        out += [v.alias(c), (F.col(c).isNull() | v.isNotNull()).alias(f"{c}_ok")]
    return raw.select(*out)


def cast_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strict in-place cast, run over the records whose mapped values are valid."""
    raw = read_raw_trips(spark, base_dir)
    return cast_in_place(raw.where(all_valid(TR.TRIP_TYPES)), TR.TRIP_TYPES, strict=True)


def typed_projection_of(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """SQL-style typed projection of valid raw records.

    Integer passengers, second-precision timestamps (through the registered
    SQL function), double measures, cleaned color and payment, then every
    column whose name matches ``_zone|_borough``, cleaned.
    """
    fn = register_wallclock_function(raw.sparkSession, WALLCLOCK_FUNCTION, unit="s")
    rx = re.compile(CATEGORY_PATTERN)
    matched = [c for c in raw.columns if rx.search(c)]
    return raw.where(all_valid(TR.TRIP_TYPES)).select(
        *[F.col(k) for k in keep],
        F.expr(f"{fn}(pickup)").alias("pickup"),
        F.expr(f"{fn}(dropoff)").alias("dropoff"),
        parse("passengers", "int").alias("passengers"),
        *[parse(c, "double").alias(c) for c in TR.MEASURES],
        clean_category("color").alias("color"),
        clean_category("payment").alias("payment"),
        *[clean_category(c).alias(c) for c in matched],
    )


def typed_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    return typed_projection_of(read_raw_trips(spark, base_dir))
