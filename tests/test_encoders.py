import pytest
from pyspark.sql import functions as F

from tabforge.operators import encode as E


def by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_ordinal_first_seen(golden):
    out = E.ordinal_first_seen(golden, "k", ["id"])
    assert by_id(out, "k_ordinal") == {0: 0, 1: 1, 3: 1, 4: 3, 5: 1}


def test_ordinal_by_frequency(golden):
    out = E.ordinal_by_frequency(golden, "k")
    assert by_id(out, "k_vc_ordinal") == {0: 4, 1: 1, 3: 1, 4: 3, 5: 1}
    assert out.columns == ["id", "k", "x", "k_vc_ordinal"]


def test_ordinal_by_frequency_ascending(golden):
    out = E.ordinal_by_frequency(golden, "k", descending=False)
    assert by_id(out, "k_vc_ordinal") == {0: 2, 1: 4, 3: 4, 4: 1, 5: 4}


def test_ordinal_by_frequency_null_safe_keeps_rows(golden):
    out = E.ordinal_by_frequency(golden, "k", null_safe=True)
    assert by_id(out, "k_vc_ordinal")[2] == 2


def test_ordinal_sorted(golden):
    out = E.ordinal_sorted(golden, ["k"], keep=["id"])
    assert by_id(out, "k") == {0: 1.0, 1: 2.0, 2: 3.0, 3: 2.0, 4: 0.0, 5: 2.0, 6: 3.0}


def test_onehot_first_seen(golden):
    out = E.onehot_first_seen(golden, "k", ["id"], drop_first=True)
    assert out.columns[3:] == ["k_a", "k_null", "k_z"]
    assert out.schema["k_a"].dataType.simpleString() == "tinyint"
    assert out.count() == 7
    rows = {r["id"]: (r["k_a"], r["k_null"], r["k_z"]) for r in out.collect()}
    assert rows[0] == (0, 0, 0) and rows[2] == (0, 1, 0) and rows[4] == (1, 0, 0)


def test_onehot_named(golden):
    out = E.onehot_named(golden, ["k"])
    assert out.columns[3:] == ["a_onehot", "m_onehot", "z_onehot"]
    assert out.count() == 5


def test_onehot_named_drops_baseline(golden):
    out = E.onehot_named(golden, ["k"], drop_names=["m_onehot"])
    assert out.columns[3:] == ["a_onehot", "z_onehot"]
    assert E.onehot_named(golden, ["k"], drop_names=["q_onehot"]).columns[3:] == ["a_onehot", "m_onehot", "z_onehot"]


def test_onehot_sorted(golden):
    out = E.onehot_sorted(golden, ["k"], keep=["id"])
    assert out.columns == ["id", "k_m", "k_z", "k_None"]
    rows = {r["id"]: (r["k_m"], r["k_z"], r["k_None"]) for r in out.collect()}
    assert rows[4] == (0.0, 0.0, 0.0) and rows[2] == (0.0, 0.0, 1.0) and rows[1] == (0.0, 1.0, 0.0)


def test_onehot_name_clash_raises(spark):
    df = spark.createDataFrame([(0, "A"), (1, "a"), (2, "b")], "id bigint, c string")
    with pytest.raises(ValueError):
        E.onehot_first_seen(df, "c", ["id"], drop_first=False)
    df2 = spark.createDataFrame([(0, "null"), (1, None)], "id bigint, c string")
    with pytest.raises(ValueError):
        E.onehot_first_seen(df2, "c", ["id"], drop_first=False)


def test_helper_names_do_not_clash(spark):
    df = spark.createDataFrame([(0, 5, "a.b"), (1, 6, "a.b"), (2, 7, "x")], "index bigint, count bigint, c string")
    out = E.ordinal_by_frequency(df, "c")
    assert out.columns == ["index", "count", "c", "c_vc_ordinal"]
    out2 = E.onehot_first_seen(df, "c", ["index"], drop_first=False)
    assert "c_a.b" in out2.columns and out2.select(F.sum(F.col("`c_a.b`"))).first()[0] == 2


def test_too_many_categories(golden):
    with pytest.raises(ValueError):
        E.onehot_sorted(golden, ["x"], max_categories=3)


def test_encode_by_cardinality(spark):
    rows = [(i % 9, f"s{i % 10}", f"t{i % 11}", i % 3) for i in range(40)]
    df = spark.createDataFrame(rows, "a int, b string, c string, d tinyint")
    got = {r.column_name: (r.n_unique, r.encoder) for r in E.encode_by_cardinality(df, 10).collect()}
    assert got == {"a": (9, "onehot"), "b": (10, "none"), "c": (11, "ordinal"), "d": (3, "none")}
