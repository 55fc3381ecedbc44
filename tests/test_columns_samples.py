import pytest
from pyspark.sql import types as T

from tabforge.operators import columns as C
from tabforge.operators import sample as M


def test_select_by_nunique_comparators(spark):
    rows = [(i % 9, i % 10, i % 11) for i in range(99)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    assert C.select_by_nunique(df, "<", 10).columns == ["a"]
    assert C.select_by_nunique(df, "<=", 10).columns == ["a", "b"]
    assert C.select_by_nunique(df, "=", 10).columns == ["b"]
    assert C.select_by_nunique(df, ">=", 10).columns == ["b", "c"]
    assert C.select_by_nunique(df, ">", 10).columns == ["c"]
    with pytest.raises(ValueError):
        C.select_by_nunique(df, "!=", 10)


def test_capped_counts_agree_with_exact_counts(spark):
    from tabforge.operators import stats as S

    # A key with many values, a small column with nulls, an all-null column
    # and one sitting exactly at the limit.
    rows = [(i, None if i % 7 == 0 else f"v{i % 4}", None, i % 10) for i in range(5000)]
    df = spark.createDataFrame(rows, "id bigint, k string, z string, d int").repartition(5)
    exact = S.n_unique_map(df)
    capped = S.n_unique_up_to(df, df.columns, 10)
    assert capped == {"id": None, "k": exact["k"], "z": 1, "d": 10}
    assert exact["k"] == 5 and exact["id"] == 5000
    for op in ("<", "<=", "=", ">=", ">"):
        for threshold in (5, 10, 5000):
            want = [c for c in df.columns if C.compare(op, exact[c], threshold)]
            assert C.select_by_nunique(df, op, threshold).columns == want, (op, threshold)


def test_name_and_type_selection(spark):
    df = spark.createDataFrame([], "pickup_zone string, dropoff_zone string, zone_x string, a_Zone double, n tinyint")
    assert C.select_by_regex(df, "_zone|_x").columns == ["pickup_zone", "dropoff_zone", "zone_x"]
    assert C.select_by_name_like(df, "%_zone").columns == ["pickup_zone", "dropoff_zone"]
    assert C.select_by_name_like(df, "_one_x").columns == ["zone_x"]
    assert C.select_by_name_like(df, "_one").columns == []
    assert C.select_by_dtype(df).columns == ["a_Zone"]
    assert C.exclude_by_dtype(df, [T.StringType]).columns == ["a_Zone", "n"]
    assert C.exclude_by_name(df, ["n", "zone_x"]).columns == ["pickup_zone", "dropoff_zone", "a_Zone"]
    with pytest.raises(ValueError):
        C.exclude_by_name(df, ["nope"])


def _trips(spark, n=4000):
    rows = [(i // 40, i, i % 97) for i in range(n)] + [(0, 0, 0)] * 5
    return spark.createDataFrame(rows, "block long, key long, v long")


def test_bernoulli_repeatable_across_layouts(spark):
    df = _trips(spark)
    a = sorted(M.sample_bernoulli(df.repartition(1), 0.8, 42, ["key"]).collect())
    b = sorted(M.sample_bernoulli(df.repartition(7), 0.8, 42, ["key"]).collect())
    assert a == b
    n = df.count()
    assert abs(len(a) - 0.8 * n) <= 4 * (0.16 * n) ** 0.5


def test_blocks_are_whole(spark):
    df = _trips(spark)
    kept = M.sample_blocks(df, 0.8, 42, "block")
    per_block = {r.block: r["count"] for r in kept.groupBy("block").count().collect()}
    full = {r.block: r["count"] for r in df.groupBy("block").count().collect()}
    assert all(per_block[b] == full[b] for b in per_block)
    other = {r.block for r in M.sample_blocks(df, 0.8, 7, "block").select("block").distinct().collect()}
    assert other != set(per_block)


def test_exact_sample_size_and_stability(spark):
    df = _trips(spark)
    n = df.count()
    a = M.sample_exact(df.repartition(3), 0.8, 42, ["key"]).collect()
    b = M.sample_exact(df.repartition(5), 0.8, 42, ["key"]).collect()
    assert len(a) == int(0.8 * n)
    assert sorted(a) == sorted(b)
    assert M.sample_exact(df, 0.0, 1, ["key"]).count() == 0
    assert M.sample_exact(df, 1.0, 1, ["key"]).count() == n


def test_exact_sample_with_one_row_that_fills_much_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(M, "COPY_BLOCK", 64)
    rows = [(1, None, 0.5)] * 5000 + [(i, "x", None) for i in range(3000)] + [(7, "y", 1.0)] * 63
    df = spark.createDataFrame(rows, "key long, text string, x double")
    kept = M.sample_exact(df.repartition(4), 0.8, 42, ["key"])
    counts = {tuple(r[:3]): r["count"] for r in kept.groupBy("key", "text", "x").count().collect()}
    assert sum(counts.values()) == int(0.8 * len(rows))
    assert abs(counts[(1, None, 0.5)] - 4000) < 150
    assert 35 < counts[(7, "y", 1.0)] < 63
    again = M.sample_exact(df.repartition(9), 0.8, 42, ["key"])
    assert kept.exceptAll(again).count() == again.exceptAll(kept).count() == 0


def test_exact_sample_of_nothing_and_of_everything(spark):
    df = _trips(spark, 50)
    assert M.sample_exact(df, 0.0, 42, ["key"]).count() == 0
    assert sorted(M.sample_exact(df, 1.0, 42, ["key"]).collect()) == sorted(df.collect())
    assert M.sample_exact(df.limit(0), 0.8, 42, ["key"]).collect() == []

