import math

import numpy as np
import pytest

from tabforge.operators import scale as N

X = np.array([-8.0, 1.0, 2.0, 4.0, 5.0, 7.0])


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) < 1e-9 or a == b


def check(got, expected):
    ids = [0, 1, 2, 3, 4, 6]
    for i, e in zip(ids, expected):
        assert close(got[i], float(e)), (i, got[i], e)
    assert got[5] is None


def test_standard_sample(golden):
    check(by_id(N.scale_standard(golden, ["x"]), "x_standard"), (X - X.mean()) / X.std(ddof=1))


def test_standard_population_in_place(golden):
    out = N.scale_standard(golden, ["x"], ddof=0, zero="one", in_place=True)
    assert out.columns == ["x"]
    vals = sorted(r.x for r in out.collect() if r.x is not None)
    assert np.allclose(vals, sorted((X - X.mean()) / X.std()))


def test_minmax_and_maxabs(golden):
    check(by_id(N.scale_minmax(golden, ["x"]), "x_minmax"), (X + 8) / 15)
    check(by_id(N.scale_maxabs(golden, ["x"]), "x_maxabs"), X / 8)


def test_robust_nearest_and_linear(golden):
    check(by_id(N.scale_robust(golden, ["x"]), "x_robust"), (X - 3) / 4)
    check(by_id(N.scale_robust(golden, ["x"], quartiles="linear", suffix="_r"), "x_r"), (X - 3) / 3.5)


def test_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    for fn in (N.scale_standard, N.scale_minmax, N.scale_robust):
        assert all(math.isnan(r[1]) for r in fn(df, ["x"]).collect())
        assert [r[0] for r in fn(df, ["x"], zero="one", in_place=True).collect()] == [0.0, 0.0, 0.0]


def test_all_zero_maxabs(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,)], "x double")
    assert all(math.isnan(r[1]) for r in N.scale_maxabs(df, ["x"]).collect())
    assert [r[0] for r in N.scale_maxabs(df, ["x"], zero="one", in_place=True).collect()] == [0.0] * 3


def test_zero_range_robust_gives_infinity(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (9.0,)], "x double")
    got = [r[1] for r in N.scale_robust(df, ["x"]).collect()]
    assert sum(math.isnan(v) for v in got) == 4 and math.inf in got
    guarded = [r[0] for r in N.scale_robust(df, ["x"], quartiles="linear", zero="one", in_place=True).collect()]
    assert sorted(guarded) == [0.0, 0.0, 0.0, 0.0, 9.0]


def test_nan_and_null_pass_through(spark):
    df = spark.createDataFrame([(0, 1.0), (1, float("nan")), (2, None), (3, 3.0)], "id int, x double")
    got = by_id(N.scale_minmax(df, ["x"]), "x_minmax")
    assert got[0] == 0.0 and math.isnan(got[1]) and got[2] is None and got[3] == 1.0


def test_empty_and_all_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r[1] for r in N.scale_standard(df, ["x"]).collect()] == [None, None]
    assert N.scale_minmax(df.limit(0), ["x"]).count() == 0


def test_approx_robust_rank_bound(spark):
    df = spark.range(0, 10001).selectExpr("id", "cast(id as double) x")
    (centre, scale), = N.fit_robust_approx(df, ["x"]).values()
    assert abs(centre - 5000) <= 50 and abs(scale - 5000) <= 100
