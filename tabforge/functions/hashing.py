"""Deterministic pseudo-random draws from row content.

A draw depends only on the seed and the key columns, never on partitioning or
task order, so a rerun (or a retried task) makes the same decisions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *keys: str | Column) -> Column:
    """A value in [0, 1) from a 64-bit hash of the seed and ``keys``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)
