"""Repeatable samples decided by hashing, never by task order.

Every decision is a function of the seed and a key (a row key or a block
key), so a rerun on another layout, or a retried task, keeps the same rows.
Identical repeated rows share their fate, except in the exact sample.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.functions.hashing import uniform
from tabforge.functions.parsing import quote
from tabforge.operators.ranking import consecutive_index, row_index
from tabforge.runtime import stored

_U, _COPY, _N = "_tf_u", "_tf_copy", "_tf_n"

# Copies of one row that a task writes out by itself.
COPY_BLOCK = 10_000


def _check_fraction(fraction: float) -> None:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], not {fraction}")


def sample_bernoulli(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Keep each row with chance ``fraction``, decided by ``(seed, keys)``."""
    _check_fraction(fraction)
    return df.where(uniform(seed, *[F.col(quote(k)) for k in keys]) < F.lit(fraction))


def sample_blocks(df: DataFrame, fraction: float, seed: int, block: str) -> DataFrame:
    """Keep or drop whole blocks (rows sharing ``block``) with chance ``fraction``."""
    _check_fraction(fraction)
    return df.where(uniform(seed, F.col(quote(block))) < F.lit(fraction))


def random_seed() -> int:
    """A fresh seed for a sample that should differ on every run."""
    return secrets.randbits(31)


def sample_row_blocks(
    df: DataFrame, fraction: float, seed: int, order_by: Sequence[str], block_rows: int = 2048, name: str = "block"
) -> DataFrame:
    """Keep or drop whole runs of ``block_rows`` rows in ``order_by`` order.

    For tables without a column to form blocks by. ``name`` numbers the runs from
    0 and comes first; the last run may be shorter.
    """
    numbered = row_index(df, list(order_by), name=name)
    blocks = numbered.withColumn(name, F.floor(F.col(name) / F.lit(block_rows)).cast("bigint"))
    return sample_blocks(blocks, fraction, seed, name).select(name, *[quote(c) for c in df.columns])


def _each_copy(distinct: DataFrame, count: str, name: str) -> DataFrame:
    """One row for each of the ``count`` copies of a row, numbered from 0 in ``name``.

    Rows with very many copies are first dealt out to all tasks in blocks.
    """
    n = F.col(count)
    few = distinct.where(n <= COPY_BLOCK).withColumn(name, F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1)))
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, F.lit(COPY_BLOCK).cast("bigint")))
    dealt = distinct.where(n > COPY_BLOCK).withColumn(name, blocks).repartition(name)
    within = F.sequence(F.col(name), F.least(F.col(name) + COPY_BLOCK, n) - 1)
    return few.unionByName(dealt.withColumn(name, F.explode(within)))


def sample_exact(
    df: DataFrame, fraction: float, seed: int, keys: Sequence[str], sigmas: float = 6.0
) -> DataFrame:
    """Exactly ``floor(fraction * n)`` rows, uniform among subsets of that size.

    Rows are ordered by a hash of ``(seed, keys)`` and of their number among
    equal rows, so that each copy has its own chance (ties are broken by every
    column), and the first ``k`` are kept. The different rows and how often each
    occurs are written once to the run's folder; this is the only time the table
    is shuffled. The cut is then located in a narrow band of hash values around
    ``fraction``: rows below the band are kept outright and only the band (a few
    standard deviations, about ``sqrt(n)`` rows) is ranked exactly. Zero and
    negative zero are one value.
    """
    _check_fraction(fraction)
    columns = [F.col(quote(c)) for c in df.columns]
    distinct = stored(df.groupBy(*columns).agg(F.count(F.lit(1)).alias(_N)), "sample")
    n = distinct.agg(F.sum(_N)).first()[0] or 0
    k = math.floor(fraction * n)
    u = uniform(seed, *[F.col(quote(c)) for c in keys], F.col(_COPY))
    scored = _each_copy(distinct, _N, _COPY).select(*columns, u.alias(_U))
    if k in (0, n):
        return scored.select(*columns) if k else df.limit(0)
    half = sigmas * math.sqrt(max(fraction * (1 - fraction), 1e-12) / n) + 1.0 / n
    while True:
        lo, hi = max(fraction - half, 0.0), min(fraction + half, 1.0)
        r = scored.agg(
            F.count_if(F.col(_U) < F.lit(lo)).alias("below"),
            F.count_if(F.col(_U) < F.lit(hi)).alias("upto"),
        ).first()
        if r["below"] <= k <= r["upto"] or (lo == 0.0 and hi == 1.0):
            break
        half *= 4
    band = scored.where((F.col(_U) >= F.lit(lo)) & (F.col(_U) < F.lit(hi)))
    ranked = consecutive_index(band, [F.col(_U), *(c.asc_nulls_first() for c in columns)], name="_tf_i")
    chosen = ranked.where(F.col("_tf_i") < F.lit(k - r["below"])).select(*columns)
    return scored.where(F.col(_U) < F.lit(lo)).select(*columns).unionByName(chosen)
