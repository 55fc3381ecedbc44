"""How well each encoding of a category predicts a number in later rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.parsing import quote
from tabforge.operators.ranking import consecutive_index

ENCODINGS = ("onehot", "frequency", "sorted")

# Errors this close to the smallest one, relatively, count as equally good.
TOLERANCE = 1e-6


def _levels(df: DataFrame, columns: Sequence[str], target: str, train: Column) -> DataFrame:
    """One row per column and value: how often it occurs on both sides, and the target's mean and spread."""
    cells = F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(quote(c)).alias("value")) for c in columns)))
    y, fit = F.col("y"), F.col("fit")
    return (
        df.select(cells.alias("cell"), F.col(quote(target)).alias("y"), train.alias("fit"))
        .groupBy("cell.column_name", "cell.value")
        .agg(F.count_if(fit).alias("n"), F.avg(F.when(fit, y)).alias("mean"), F.count_if(~fit).alias("held"),
             F.avg(F.when(~fit, y)).alias("held_mean"), F.var_pop(F.when(~fit, y)).alias("held_var"))
    )


def encoder_scores(df: DataFrame, columns: Sequence[str], target: str, train: Column) -> DataFrame:
    """``(column_name, encoding, levels, unseen, rows, rmse, best)`` for each column and encoding.

    ``target`` (never null) is fitted by least squares on the encoded column alone, over
    the rows where ``train`` holds; the error is that of the other rows whose value was
    seen in training. Null is a value. The fit needs only counts and means of the
    values, so the rows are aggregated once and never shuffled.
    """
    groups = ["column_name", "encoding"]
    levels = _levels(df, columns, target, train)
    # Every level gets both codes; levels that only later rows have come last and take no part in the fit.
    known = F.col("n") > 0
    value = F.col("value").asc_nulls_last()
    coded = consecutive_index(levels, [known.desc(), F.desc("n"), value], ["column_name"], "frequency", 1)
    coded = consecutive_index(coded, [known.desc(), value], ["column_name"], "sorted")
    seen = coded.select("*", F.explode(F.array(
        F.struct(F.lit("onehot").alias("encoding"), F.lit(0).cast("bigint").alias("x")),
        F.struct(F.lit("frequency").alias("encoding"), F.col("frequency").alias("x")),
        F.struct(F.lit("sorted").alias("encoding"), F.col("sorted").alias("x")))).alias("e")).select("*", "e.*")

    n, x, mean = F.col("n"), F.col("x"), F.col("mean")
    centre = seen.where(known).groupBy(*groups).agg(
        (F.sum(n * x) / F.sum(n)).alias("x0"), (F.sum(n * mean) / F.sum(n)).alias("y0"))
    centred = seen.join(F.broadcast(centre), groups, "left")
    dx = x - F.col("x0")
    slope = centred.where(known).groupBy(*groups).agg(
        F.coalesce(F.try_divide(F.sum(n * dx * (mean - F.col("y0"))), F.sum(n * dx * dx)), F.lit(0.0)).alias("slope"))
    predicted = F.when(F.col("encoding") == "onehot", mean).otherwise(F.col("y0") + F.col("slope") * dx)
    squares = F.col("held") * (F.col("held_var") + F.pow(F.col("held_mean") - predicted, F.lit(2)))
    scores = centred.join(F.broadcast(slope), groups, "left").groupBy(*groups).agg(
        F.count_if(known).alias("levels"),
        F.sum(F.when(known, 0).otherwise(F.col("held"))).alias("unseen"),
        F.sum(F.when(known, F.col("held")).otherwise(0)).alias("rows"),
        F.sum(F.when(known, squares)).alias("squares"))

    frame = df.sparkSession.createDataFrame([(c, e) for c in columns for e in ENCODINGS], "column_name string, encoding string")
    rmse = F.when(F.col("rows") > 0, F.sqrt(F.try_divide("squares", "rows")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("levels", "unseen", "rows")]
    least = F.min("rmse").over(Window.partitionBy("column_name"))
    best = F.coalesce(F.col("rmse") <= least * (1 + TOLERANCE), F.lit(False))
    return frame.join(scores, groups, "left").select(*groups, *counts, rmse.alias("rmse")).withColumn("best", best)
