import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from tabforge.operators import quantiles as Q
from tabforge.operators.ranking import consecutive_index, row_index, running_sum
from tabforge.operators import stats as S
from tabforge.runtime import stored


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    return [(i, rnd.choice("abc"), rnd.randint(0, 40), rnd.random()) for i in range(n)]


def test_row_index_is_consecutive_on_any_partitioning(spark):
    base = spark.createDataFrame(_rows(), "id long, g string, v long, w double")
    for parts in (1, 4, 7):
        out = row_index(base.repartition(parts), ["v", "id"], name="ri", num_partitions=5)
        got = [(r.id, r.ri) for r in out.collect()]
        expect = sorted(_rows(), key=lambda r: (r[2], r[0]))
        assert sorted(x[1] for x in got) == list(range(500))
        assert dict(got) == {r[0]: i for i, r in enumerate(expect)}


def test_grouped_index_distributed_matches_window(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v long, w double")
    fast = consecutive_index(df, ["v", "id"], ["g"], name="i", small_bytes=0, num_partitions=6)
    w = Window.partitionBy("g").orderBy("v", "id")
    ref = df.withColumn("i", F.row_number().over(w) - 1)
    assert sorted(fast.select("id", "i").collect()) == sorted(ref.select("id", "i").collect())


def test_running_sum_distributed(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v long, w double")
    got = running_sum(df, "v", ["id"], ["g"], name="cum", small_bytes=0, num_partitions=4)
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.withColumn("cum", F.sum("v").over(w))
    assert sorted(got.select("id", "cum").collect()) == sorted(ref.select("id", "cum").collect())


def test_quantile_rules(golden):
    r = Q.quantiles(golden, ["x"], nearest=(0.25, 0.5, 0.75), linear=(0.25, 0.5, 0.75))["x"]
    assert r["n"] == 6
    assert [r[("nearest", q)] for q in (0.25, 0.5, 0.75)] == [1.0, 4.0, 5.0]
    assert [r[("linear", q)] for q in (0.25, 0.5, 0.75)] == [1.25, 3.0, 4.75]


def test_quantiles_with_heavy_ties(spark):
    vals = [0.0] * 900 + [float(i) for i in range(1, 101)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = Q.quantiles(df, ["x"], nearest=(0.5, 0.95), linear=(0.99,))["x"]
    s = sorted(vals)
    assert r[("nearest", 0.5)] == s[Q.nearest_rank(1000, 0.5)]
    assert r[("nearest", 0.95)] == s[Q.nearest_rank(1000, 0.95)]
    i, j, f = Q.linear_ranks(1000, 0.99)
    assert abs(r[("linear", 0.99)] - (s[i] + (s[j] - s[i]) * f)) < 1e-12


def test_describe_shape(golden):
    d = S.describe(golden, ["x"]).collect()
    stats = {r.statistic: r.x for r in d}
    assert [r.statistic for r in d] == list(S.DESCRIBE_STATISTICS)
    assert stats["count"] == 6 and stats["null_count"] == 1
    assert (stats["25%"], stats["50%"], stats["75%"]) == (1.0, 4.0, 5.0)


def test_n_unique_counts_null(golden):
    assert S.n_unique_map(golden) == {"id": 7, "k": 4, "x": 7}


def test_n_unique_deduplicates_one_column_at_a_time(spark, golden):
    table = stored(golden, "test_n_unique")
    counts = S.n_unique(table)
    plan = counts._jdf.queryExecution().toString()
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert sorted(read) == ["id:bigint", "k:string", "x:double"]
    assert sorted(map(tuple, counts.collect())) == [("id", 7), ("k", 4), ("x", 7)]
    assert S.n_unique(table.where("id < 0")).collect() == []


def test_value_counts_rank(golden):
    got = {(r.value, r.rows, r.rank) for r in S.value_counts(golden, ["k"]).collect()}
    assert got == {("z", 3, 1), (None, 2, 2), ("a", 1, 3), ("m", 1, 4)}


def test_approx_n_unique_small_exact(spark):
    df = spark.createDataFrame([(i % 37, None) for i in range(1000)], "a int, b string")
    got = {r.column_name: r.approx_unique for r in S.approx_n_unique(df).collect()}
    assert got == {"a": 37, "b": 0}


def test_first_n_both_paths(spark):
    from tabforge.operators.ranking import first_n

    df = spark.createDataFrame(_rows(), "id long, g string, v long, w double")
    small = sorted(r.id for r in first_n(df, ["v", "id"], 37).collect())
    large = sorted(r.id for r in first_n(df, ["v", "id"], 37, small_rows=0).collect())
    expect = sorted(r[0] for r in sorted(_rows(), key=lambda r: (r[2], r[0]))[:37])
    assert small == large == expect


def _sorted_quantiles(values, nearest, linear):
    s = sorted(values)
    out = {("nearest", q): s[Q.nearest_rank(len(s), q)] for q in nearest}
    for q in linear:
        i, j, f = Q.linear_ranks(len(s), q)
        out[("linear", q)] = s[i] + (s[j] - s[i]) * f
    return out


def test_quantiles_of_near_unique_columns(spark):
    rnd = random.Random(5)
    inf = float("inf")
    rows = [(rnd.gauss(0, 9), 7.0, float(i % 3), None if i % 2 else -i / 7, rnd.choice([inf, -inf, 0.5]))
            for i in range(60_000)]
    df = spark.createDataFrame([*rows, (None, None, float("nan"), None, None)], "a double, b double, c double, d double, e double")
    shares = (0.0, 0.002, 0.25, 0.5, 0.504, 0.9999, 1.0)
    found = Q.quantiles(df, df.columns, nearest=shares, linear=shares[1:4])
    for i, c in enumerate(df.columns):
        values = [r[i] for r in rows if r[i] is not None]
        expected = _sorted_quantiles(values, shares, shares[1:4] if c != "e" else ())
        assert {k: found[c][k] for k in expected} == expected, c
        assert found[c]["n"] == len(values)


def test_few_values_move_for_a_near_unique_column(spark):
    df = spark.range(100_000).selectExpr("(id * 7919) % 100003 + 0.5 AS x")
    long = Q.long_values(df, ["x"])
    outline = long.agg(Q.outline(F.col("value"), (0.25, 0.5, 0.75)).alias("o")).first()["o"]
    hist = Q.bracket_histogram(long, {"x": Q._brackets(outline["limits"], (0.25, 0.5, 0.75))})
    assert hist.count() < 6_000
    assert hist.agg(F.sum("cnt")).first()[0] == 100_000


def test_missed_ranks_are_counted_in_full(spark, monkeypatch):
    monkeypatch.setattr(Q, "_brackets", lambda limits, shares: [(-2.0, -1.0)])
    df = spark.range(1000).selectExpr("double(id) AS x")
    assert Q.quantiles(df, ["x"], nearest=(0.5,))["x"][("nearest", 0.5)] == 500.0


def test_quantiles_without_values(spark):
    df = spark.createDataFrame([(None, float("nan"))], "x double, y double")
    for table in (df, df.limit(0)):
        assert Q.quantiles(table, ["x", "y"], nearest=(0.5,), linear=(0.5,)) == {
            c: {"n": 0, ("nearest", 0.5): None, ("linear", 0.5): None} for c in ("x", "y")}
