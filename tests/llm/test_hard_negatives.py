"""Hard negatives against a plain version with Python's whole numbers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, slot string, score string, anchor string"


def made_up(n, seed, width=12):
    """Vectors with repeats and ties, odd components and missing labels and vectors."""
    draw = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        vector = draw.normal(0.3, 0.4, width).round(1).tolist() if i % 6 else [0.5] * width
        rows.append((i, vector, None if i % 11 == 3 else i % 4, "x", "x", "x", "x"))
    rows.append((n, None, 1, "x", "x", "x", "x"))
    rows += [(n + 1 + i, [odd] * width, 1, "x", "x", "x", "x") for i, odd in enumerate((None, math.nan, -math.inf))]
    return rows


def plain(rows, is_anchor):
    kept = {r[0]: (r[2], [math.floor(256 * float(np.float32(x))) for x in r[1]]) for r in rows
            if r[2] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    found = set()
    for anchor in filter(is_anchor, kept):
        label, own = kept[anchor]
        scores = {i: sum(a * b for a, b in zip(own, v)) for i, (_, v) in kept.items()}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if kept[i][0] == label and i != anchor][:5]:
            p = scores[positive]
            hard = [i for i in order if kept[i][0] != label and 30 * p <= 100 * scores[i] <= 90 * p]
            found |= {(anchor, positive, n, i, p, scores[i]) for n, i in enumerate(hard[:10], 1)}
    return found


@pytest.mark.parametrize("n, tile", [(0, 1 << 20), (3, 1 << 20), (400, 1 << 20), (400, 1 << 10)])
def test_results_equal_the_plain_version(spark, monkeypatch, n, tile):
    monkeypatch.setattr(hard_negatives, "_TILE_BYTES", tile)
    rows = made_up(n, n)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 9 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = plain(rows, lambda i: i % 9 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert n < 400 or len(expected) > 1000


def test_repeated_rows_and_null_keys(spark):
    rows = made_up(60, 5)
    vectors = spark.createDataFrame(rows + rows[:10] + [(None, *rows[1][1:])], SCHEMA)
    found = hard_negatives.mine(vectors, F.col("vec_id") % 9 == 0).toPandas()
    assert not found.isna().any().any()
    assert (found.groupby(["anchor_id", "positive_id"])["rank"].max() <= 20).all()
    assert (found["anchor_id"] != found["positive_id"]).all()


@pytest.mark.parametrize("width", [1, 64, 1000])
def test_scores_are_exact(width):
    draw = np.random.default_rng(width)
    a, b = (draw.integers(-(1 << 20) + 1, 1 << 20, (7, width)) for _ in range(2))
    a[0], b[0], b[1] = (1 << 20) - 1, (1 << 20) - 1, 1 - (1 << 20)
    assert (hard_negatives.exact_scores(a, b) == a @ b.T).all()
    primes = hard_negatives.moduli(width, 10 ** 12)
    assert all(width * (p // 2) ** 2 < 1 << 24 for p in primes)
    assert math.prod(primes) > 2 * 10 ** 12
