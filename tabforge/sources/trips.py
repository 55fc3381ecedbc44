"""Readers for the taxi-trip delivery tables, with their declared schemas.

Raw trip records arrive as text; only the identifiers and the landing time are
typed by the sender. Reading with a declared schema (instead of trusting the
file footer) makes a mismatching delivery fail at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_COLUMNS = (
    "pickup", "dropoff", "passengers", "distance", "fare", "tip", "tolls", "total",
    "color", "payment", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough",
)

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
)

TRIP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("manifest_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
        T.StructField("checksum", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

TAXI_ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("zone", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(RAW_TRIP_SCHEMA).parquet(table_path(base_dir, "taxi_trips"))


def read_trip_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(TRIP_FILES_SCHEMA).parquet(table_path(base_dir, "trip_files"))


def read_taxi_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(TAXI_ZONES_SCHEMA).parquet(table_path(base_dir, "taxi_zones"))
