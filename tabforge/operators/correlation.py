"""Pearson correlation of every pair of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.parsing import quote

# Pairs that one aggregation row covers. More would make its row too wide for generated code.
_WIDTH = 4


def _pair(x: Column, y: Column) -> Column:
    """Aggregate ``rows, correlation`` over the rows that have both values."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    r = F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return F.struct(F.count(x).alias("rows"), r.alias("correlation"))


def correlations(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(feature_a, feature_b, rows, correlation)`` for each pair of numeric columns, names in code point order.

    Each pair uses the rows where both are present. The correlation is null if
    one of the two has a single value there. All pairs come from one pass whose
    shuffle carries a few rows for each task, however long the table is.
    """
    names = sorted(columns or df.columns)
    n = len(names)
    every = df.sparkSession.range(max(n - 1, 0)).select(
        F.col("id").cast("int").alias("a"),
        F.explode(F.sequence(F.col("id").cast("int") + 1, F.lit(n - 1))).alias("b"))
    if n < 2:
        label = F.lit(None).cast("string")
        return every.select(label.alias("feature_a"), label.alias("feature_b"),
                            F.lit(0).cast("bigint").alias("rows"), F.lit(None).cast("double").alias("correlation"))
    values = F.array(*(F.col(quote(c)).cast("double") for c in names)).alias("v")
    # Each column meets the others in runs of _WIDTH; runs that lie wholly before it are left out.
    runs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
            for a in range(n - 1) for b in range((a + 1) // _WIDTH * _WIDTH, n, _WIDTH)]
    met = df.select(values, F.explode(F.array(*runs)).alias("run")).select("v", "run.a", "run.b")
    found = met.groupBy("a", "b").agg(
        *(_pair(F.get("v", F.col("a")), F.get("v", F.col("b") + i)).alias(f"p{i}") for i in range(_WIDTH)))
    pairs = F.array(*(F.struct((F.col("b") + i).alias("b"), f"p{i}.rows", f"p{i}.correlation") for i in range(_WIDTH)))
    found = found.select("a", F.explode(pairs).alias("p")).select("a", "p.*")
    label = F.array(*map(F.lit, names))
    return every.join(found, ["a", "b"], "left").select(
        F.get(label, F.col("a")).alias("feature_a"), F.get(label, F.col("b")).alias("feature_b"),
        F.coalesce("rows", F.lit(0)).alias("rows"), "correlation")
