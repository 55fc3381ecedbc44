"""Training-sample jobs over the typed trips (80%, seed 42 unless unseeded)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.operators import sample as M
from tabforge.plans import trips as TR

FRACTION = 0.8
SEED = 42
ROW_KEY = ("trip_id", "ingest_ts", "file_id")


def sample_bernoulli(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.sample_bernoulli(TR.typed_trips(spark, base_dir), FRACTION, SEED, ROW_KEY)


def sample_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.sample_blocks(TR.typed_trips(spark, base_dir), FRACTION, SEED, "file_id")


def sample_blocks_unseeded(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.sample_blocks(TR.typed_trips(spark, base_dir), FRACTION, M.random_seed(), "file_id")


def sample_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.sample_exact(TR.typed_trips(spark, base_dir), FRACTION, SEED, ROW_KEY)


def sample_row_blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.sample_row_blocks(TR.typed_trips(spark, base_dir), FRACTION, SEED, TR.ORDER_KEY)
