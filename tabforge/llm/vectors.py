"""Vectors as the operators on embeddings read them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Scaled components must stay below this, so that sums of their products stay exact.
MAX_COMPONENT = 1 << 20


def is_usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def scaled(vectors: pd.Series, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for each component, one row per vector.

    Vectors of different lengths, and components too large to compute with
    exactly, raise ``ValueError``.
    """
    if not len(vectors):
        return np.zeros((0, 0), np.int64)
    if vectors.str.len().nunique() > 1:
        raise ValueError("vectors differ in length")
    whole = np.floor(np.stack(vectors.to_list()).astype(np.float64) * scale)
    if whole.size and np.abs(whole).max() >= MAX_COMPONENT:
        raise ValueError(f"a component times {scale} is not below {MAX_COMPONENT}")
    return whole.astype(np.int64)
