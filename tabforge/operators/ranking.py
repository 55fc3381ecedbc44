"""Consecutive positions and running sums in a global order.

Spark's ``row_number()`` over an unpartitioned window sends every row to one
task. Here a table is range-partitioned on the order key instead, each row
takes its position inside its partition, and small per-partition totals give
every partition its starting offset. The range boundaries only balance the
work; the result is exact.

The partitioned table is checkpointed before the offsets are taken, because
range boundaries come from a random sample and a recomputation could move
rows between partitions.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.runtime import BROADCAST_BYTES, ensure_checkpoint_dir, materialize

# Rows up to which the first ones of a table are held by one task.
TOP_ROWS = 100_000

_PID, _POS, _N, _START, _BEFORE = "_tf_pid", "_tf_pos", "_tf_n", "_tf_start", "_tf_before"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _ranged(df, order_by, partition_by, num_partitions):
    keys = _cols(partition_by) + _cols(order_by)
    n = _partitions(df, num_partitions)
    pid = F.spark_partition_id().cast("long")
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, pid)
        # Position inside the sorted partition: the id generator counts rows
        # of each partition from (partition << 33).
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(pid, 33))
    )
    ensure_checkpoint_dir(df.sparkSession)
    return ranged.checkpoint(eager=True)


def _cut(df: DataFrame, column: str, pieces: int) -> DataFrame:
    """Rows with the number of their piece: ranges of ``column`` with about equally many rows, nulls before all numbers."""
    value = F.coalesce(F.col(column).cast("double"), F.lit(-sys.float_info.max))
    valued, pieces = df.withColumn(_POS, value), max(pieces, 2)
    cut = QuantileDiscretizer(
        numBuckets=pieces, inputCol=_POS, outputCol=_PID, relativeError=0.25 / pieces, handleInvalid="keep")
    return cut.fit(valued.select(_POS)).transform(valued).drop(_POS)


def _join_offsets(ranged: DataFrame, offsets: DataFrame, groups: list[str]) -> DataFrame:
    table, small = materialize(offsets)
    table = F.broadcast(table) if small else table
    o = table.alias("o")
    r = ranged.alias("r")
    cond = [F.col(f"r.{_PID}") == F.col(f"o.{_PID}")] + [
        F.col(f"r.`{g}`").eqNullSafe(F.col(f"o.`{g}`")) for g in groups
    ]
    keep = [F.col(f"r.`{c}`") for c in ranged.columns]
    extra = [F.col(f"o.{c}") for c in offsets.columns if c not in groups and c != _PID]
    return r.join(o, reduce(lambda a, b: a & b, cond), "inner").select(*keep, *extra)


def consecutive_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "index",
    start: int = 0,
    small_bytes: int = BROADCAST_BYTES,
    assume_large: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: consecutive positions from ``start`` within each group.

    Rows are numbered in ``order_by`` order inside each ``partition_by`` group.
    Rows tied on the whole order key get adjacent positions in either order.
    The number of groups must stay small (e.g. one per column name).
    """
    groups = list(partition_by)
    if not assume_large:
        table, small = materialize(df, small_bytes)
        if small:
            w = Window.partitionBy(*groups).orderBy(*_cols(order_by))
            return table.withColumn(name, (F.row_number().over(w) - 1 + start).cast("bigint"))
        df = table
    ranged = _ranged(df, order_by, groups, num_partitions)
    stats = ranged.groupBy(*groups, _PID).agg(
        F.count(F.lit(1)).alias(_N), F.min(_POS).alias(_START)
    )
    w = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *groups, _PID, _START, F.coalesce(F.sum(_N).over(w), F.lit(0)).alias(_BEFORE)
    )
    out = _join_offsets(ranged, offsets, groups)
    index = F.col(_POS) - F.col(_START) + F.col(_BEFORE) + F.lit(start)
    return out.withColumn(name, index.cast("bigint")).drop(_PID, _POS, _START, _BEFORE)


def running_sum(
    df: DataFrame,
    weight: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    name: str = "running",
    small_bytes: int = BROADCAST_BYTES,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``name``: the inclusive running sum of ``weight`` in order, per group."""
    return running_sums(df, {name: weight}, order_by, partition_by, small_bytes, num_partitions)


def running_sums(
    df: DataFrame,
    weights: dict[str, str],
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    small_bytes: int = BROADCAST_BYTES,
    num_partitions: int | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Append for each ``name: weight`` the inclusive running sum of ``weight`` in order, per group.

    A group with very many rows is spread over several tasks. ``spread_by`` names the
    first column of ``order_by`` if that is a number in ascending order with many different
    values: rows are then dealt out by it, which takes one shuffle of the table instead of two.
    """
    groups = list(partition_by)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    table, small = materialize(df, small_bytes)
    if small:
        w = Window.partitionBy(*groups).orderBy(*_cols(order_by)).rowsBetween(*so_far)
        return table.select("*", *(F.sum(weight).over(w).alias(name) for name, weight in weights.items()))
    if spread_by:
        pieces = _cut(table, spread_by, _partitions(df, num_partitions))
    else:
        pieces = _ranged(table, order_by, groups, num_partitions)
    # Each piece of a group opens with a row that holds the sums of the pieces before it.
    summed = list(dict.fromkeys(weights.values()))
    totals = pieces.groupBy(*groups, _PID).agg(*(F.sum(weight).alias(weight) for weight in summed))
    w = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    opening = totals.select(
        *groups, _PID, F.lit(0).alias(_START), *(F.sum(weight).over(w).alias(weight) for weight in summed))
    rows = pieces.select(*(F.col(f"`{c}`") for c in df.columns), _PID, F.lit(1).alias(_START))
    w = Window.partitionBy(*groups, _PID).orderBy(_START, *_cols(order_by)).rowsBetween(*so_far)
    out = rows.unionByName(opening, allowMissingColumns=True).select(
        "*", *(F.sum(weight).over(w).alias(name) for name, weight in weights.items()))
    # The opening sums may have widened the weights.
    columns = (F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in df.schema)
    return out.where(F.col(_START) == 1).select(*columns, *weights)


def row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "row_index",
    offset: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number every row consecutively from ``offset`` in ``order_by`` order."""
    return consecutive_index(
        df, order_by, (), name=name, start=offset, assume_large=True, num_partitions=num_partitions
    )


def first_n(
    df: DataFrame, order_by: Sequence[str | Column], n: int, small_rows: int = TOP_ROWS
) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order.

    A small ``n`` uses Spark's top-n (one bounded buffer per task); a large
    one numbers the rows with ``row_index`` and filters, so no task ever
    holds ``n`` rows.
    """
    if n <= small_rows:
        return df.orderBy(*_cols(order_by)).limit(n)
    ranked = row_index(df, order_by, name="_tf_first_n")
    return ranked.where(F.col("_tf_first_n") < F.lit(n)).drop("_tf_first_n")
