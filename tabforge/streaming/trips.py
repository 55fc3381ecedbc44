"""Structured Streaming versions of trip ingest and running fit state.

Trip records are read as a stream with the declared raw schema. Progress
lives in checkpoints below ``spark.checkpoint.dir``, so a stopped query
restarted on the same checkpoint neither loses nor repeats records:

- ingest parses each record once and writes typed and quarantined records
  through Spark's file sink, as two partitions of one table; the sink's commit
  log makes each micro-batch land exactly once;
- running category counts and measure statistics are streaming
  aggregations; every micro-batch's complete result is written as one part
  of a table, named by its batch id, which appears as a whole; a replayed
  batch finds its part there and writes nothing.

No watermark is set: late records (landing long after the trip) are never
dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.operators.stats import finite, unpivot_cells
from tabforge.plans import trips as TR
from tabforge.runtime import new_run_dir
from tabforge.sources.parts import read_parts, write_parts
from tabforge.sources.trips import RAW_TRIP_SCHEMA, table_path


# Input that one micro-batch reads, whatever the number of files.
BATCH_BYTES = 256 << 30

# Files of one stored result, at most.
SNAPSHOT_FILES = 8


def read_trip_stream(spark: SparkSession, base_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (
        spark.readStream.schema(RAW_TRIP_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        # A one-character class makes the path a glob naming exactly this
        # file; the file source only accepts folders or globs.
        .parquet(table_path(base_dir, "taxi_trips")[:-1] + "[t]")
    )


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingest_stream(spark: SparkSession, base_dir: str, root: str) -> str:
    """Run (or resume) the streaming ingest into ``root``; returns the path of the checked records."""
    path = f"{root}/records"
    records = TR.checked(read_trip_stream(spark, base_dir))
    _run(records.writeStream.format("parquet").partitionBy("valid").option("path", path), f"{root}/_checkpoints/records")
    return path


def stream_ingest_trips(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Typed trips after streaming whatever ``root`` has not seen yet (default: a new folder)."""
    return TR.read_checked(spark, ingest_stream(spark, base_dir, root or new_run_dir(spark, "stream_ingest_trips")))[0]


def _snapshots(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    return read_parts(spark, root, T.StructType([*schema.fields, T.StructField("snapshot", T.LongType())]))


def _snapshot_writer(root: str):
    """foreachBatch function writing each complete result once per batch id.

    Only finished rows are brought together in a few files. Every partition of the
    running state keeps a task of its own, whose memory the others do not add to.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        written = _snapshots(batch.sparkSession, root, batch.schema).where(F.col("snapshot") == batch_id)
        if written.isEmpty():
            rows = batch.repartition(SNAPSHOT_FILES, *batch.columns)
            write_parts(rows.withColumn("snapshot", F.lit(batch_id).cast("bigint")), root, "snapshot")
    return write


def latest_snapshot(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The result of the last micro-batch."""
    table = _snapshots(spark, root, schema)
    last = table.agg(F.max("snapshot")).first()[0]
    return table.where(F.col("snapshot") == F.lit(last)).drop("snapshot")


def running_aggregate(spark: SparkSession, aggregated: DataFrame, root: str) -> DataFrame:
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(f"{root}/state"))
    _run(writer, f"{root}/_checkpoints/state")
    return latest_snapshot(spark, f"{root}/state", aggregated.schema)


def category_counts_stream(raw: DataFrame) -> DataFrame:
    typed = TR.type_trips(raw)
    return unpivot_cells(typed, TR.CATEGORIES).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def stream_category_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Counts after streaming whatever ``root`` has not seen yet (default: a new folder)."""
    root = root or new_run_dir(spark, "stream_category_counts")
    return running_aggregate(spark, category_counts_stream(read_trip_stream(spark, base_dir)), root)


def measure_stats_stream(raw: DataFrame) -> DataFrame:
    typed = TR.type_trips(raw)
    aggs = []
    for c in TR.MEASURES:
        x = finite(c)
        aggs += [
            F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std_sample"), F.stddev_pop(x).alias(f"{c}__std_pop"),
            F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.max(F.abs(x)).alias(f"{c}__max_abs"),
        ]
    return typed.agg(*aggs)


def stats_rows(row_df: DataFrame) -> DataFrame:
    keys = ["n", "mean", "std_sample", "std_pop", "min", "max", "max_abs"]
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{c}__{k}`").alias(k) for k in keys]) for c in TR.MEASURES]
    )
    return row_df.select(F.inline(rows))


def stream_measure_stats(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Statistics after streaming whatever ``root`` has not seen yet (default: a new folder)."""
    root = root or new_run_dir(spark, "stream_measure_stats")
    return stats_rows(running_aggregate(spark, measure_stats_stream(read_trip_stream(spark, base_dir)), root))
