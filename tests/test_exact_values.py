"""Values that must survive exactly: instants, zeros, line ends, constants and copies."""

import os
import time
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tabforge.functions.parsing import parses, respelled
from tabforge.functions.text import plain_text
from tabforge.operators import encode as E
from tabforge.operators import profile as P
from tabforge.operators import sample as M
from tabforge.operators import scale as N
from tabforge.operators import stats as S
from tabforge.operators.ranking import consecutive_index
from tabforge.plans import deliveries, scaling
from tabforge.runtime import materialize, new_run_dir


@pytest.fixture
def new_york(spark):
    """Python and Spark in a zone where 01:30 happened twice on 2024-11-03."""
    before, zone = os.environ.get("TZ"), spark.conf.get("spark.sql.session.timeZone")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)
    if before is None:
        del os.environ["TZ"]
    else:
        os.environ["TZ"] = before
    time.tzset()


def instants(spark):
    rows = [(2, "06:30"), (1, "05:30"), (3, "05:30")]
    df = spark.createDataFrame(rows, "id long, at string")
    return df.select("id", F.expr("to_timestamp('2024-11-03 ' || at || ':00Z')").alias("at"))


def test_instants_of_a_repeated_hour_stay_apart(spark, new_york):
    df = instants(spark)
    for limit in (0, 1 << 20):
        table, small = materialize(df, limit)
        assert small == (limit > 0)
        assert table.select(F.unix_seconds("at")).distinct().count() == 2
    assert S.n_unique_map(df) == {"id": 3, "at": 2}
    assert {r.id: r.at_ordinal for r in E.ordinal_first_seen(df, "at", ["at"]).collect()} == {1: 0, 3: 0, 2: 1}
    hot = E.onehot_sorted(df, ["at"], drop_first=False, keep=["id"]).collect()
    assert {tuple(r) for r in hot} == {(1, 1.0, 0.0), (3, 1.0, 0.0), (2, 0.0, 1.0)}


def test_lookups_rank_alike_in_one_task_and_in_ranges(spark):
    df = spark.range(500).select(F.pmod(F.xxhash64("id"), F.lit(400)).alias("v"))
    ranks = [sorted(map(tuple, consecutive_index(df, ["v"], name="i", small_bytes=b).collect())) for b in (0, 1 << 20)]
    assert ranks[0] == ranks[1]


def test_levels_keep_their_own_type(spark):
    df = spark.sql("""select * from values (0.0D, timestamp_ntz'2024-01-01 00:00:00.123456'), (-0.0D, null),
        (double('nan'), timestamp_ntz'2024-01-01 00:00:00.123457') t(x, at)""")
    assert [len(v) for v in E.levels_of(df, ["x", "at"]).values()] == [2, 3]
    assert S.n_unique_map(df) == {"x": 2, "at": 3}
    hot = E.onehot_sorted(df, ["at"], drop_first=False).collect()
    assert [sum(column) for column in zip(*hot)] == [1.0, 1.0, 1.0]


def test_more_than_a_thousand_levels(spark):
    df = spark.range(1001).select(F.concat(F.lit("v"), F.col("id")).alias("v"))
    assert len(E.onehot_sorted(df, ["v"], drop_first=False).columns) == 1001


@pytest.mark.parametrize("text, kind", [("12.5\n", "double"), ("1\n", "tinyint"), ("2024-01-01 00:00:00.0\n", "timestamp_ms")])
def test_a_final_newline_is_not_a_number(spark, text, kind):
    df = spark.createDataFrame([(text,), (text.strip(),)], "v string")
    assert [r[0] for r in df.select(parses("v", kind)).collect()] == [False, True]


def test_standard_scaling_of_a_constant(spark):
    df = spark.createDataFrame([(0.1,), (0.1,), (0.1,), (None,)], "v double")
    found = [r[0] for r in N.scale_standard(df, ["v"]).select("v_standard").collect()]
    assert found[3] is None and all(v != v for v in found[:3])


def test_copies_are_sampled_one_by_one(spark):
    df = spark.range(500).select(F.col("id").alias("k"), F.explode(F.array(F.lit(1), F.lit(1))).alias("v"))
    kept = Counter(r.k for r in M.sample_exact(df.repartition(3), 0.5, 42, ["k"]).collect())
    assert sum(kept.values()) == 500 and kept == Counter(r.k for r in M.sample_exact(df, 0.5, 42, ["k"]).collect())
    assert 200 < sum(n == 1 for n in kept.values()) < 300


def test_row_blocks_are_whole_runs(spark):
    df = spark.range(1000).select((F.lit(999) - F.col("id")).alias("at"))
    found = M.sample_row_blocks(df.repartition(5), 0.8, 42, ["at"], block_rows=30)
    blocks = {}
    for r in found.collect():
        blocks.setdefault(r.block, []).append(r.at)
    assert 20 < len(blocks) < 34
    assert all(sorted(rows) == list(range(30 * b, min(30 * b + 30, 1000))) for b, rows in blocks.items())


def test_first_seen_breaks_ties_by_the_whole_key(spark):
    rows = [(1, 5, "b"), (1, 4, "a"), (1, 6, None), (2, 1, "c"), (0, 9, "d"), (1, 3, "c")]
    df = spark.createDataFrame(rows, "at long, n long, v string").repartition(3)
    codes = E.fit_first_seen_codes(df, "v", ["at", "n"], "code").collect()
    assert {r["_tf_key"]: r["code"] for r in codes} == {"d": 0, "c": 1, "a": 2, "b": 3, None: 4}
    seen = S.first_seen(df, ["v"], ["at", "n"]).collect()
    assert {r.value: r.first_seen for r in seen} == {"d": 0, "c": 1, "a": 2, "b": 3, None: 4}


def test_an_upsert_leaves_other_buckets_alone(spark, small_dir):
    raw, manifest = deliveries.read_raw_trips(spark, small_dir), deliveries.read_trip_files(spark, small_dir)
    root = new_run_dir(spark, "test_buckets")
    last = raw.agg(F.max("file_id")).first()[0]
    deliveries.apply_new_files(raw.where(F.col("file_id") < last), manifest, root)
    few = raw.where(F.col("file_id") == last).orderBy("trip_id").limit(3)
    assert deliveries.apply_new_files(few, manifest, root) == 1
    stored = deliveries.read_parts(spark, f"{root}/current", deliveries.CURRENT_SCHEMA)
    assert 1 <= stored.where("version = 2").select("bucket").distinct().count() <= 3


def test_an_upsert_that_stopped_halfway_is_applied_again(spark, small_dir, monkeypatch):
    raw, manifest = deliveries.read_raw_trips(spark, small_dir), deliveries.read_trip_files(spark, small_dir)
    root, write = new_run_dir(spark, "test_stop"), deliveries.write_parts
    deliveries.apply_new_files(raw.where("file_id % 2 = 0"), manifest, root)

    def stops(rows, path, *by):
        if path.endswith("/applied"):
            raise KeyboardInterrupt
        write(rows.where("bucket < 20"), path, *by)

    monkeypatch.setattr(deliveries, "write_parts", stops)
    with pytest.raises(KeyboardInterrupt):
        deliveries.apply_new_files(raw, manifest, root)
    monkeypatch.undo()
    assert deliveries.apply_new_files(raw, manifest, root) > 0
    expected = deliveries.latest_versions(deliveries.TR.type_trips(raw), count_versions=False)
    found = deliveries.current_table(spark, root)
    assert found.count() == expected.count() and found.exceptAll(expected).isEmpty()
    assert deliveries.apply_new_files(raw, manifest, root) == 0


@pytest.mark.parametrize("value, text", [
    (12.5, "12.5"), (1e7, "10000000.0"), (-1.25e-5, "-0.0000125"), (-0.0, "0.0"), (123456789.125, "123456789.125"), (1e300, "1" + "0" * 300 + ".0")])
def test_plain_text_of_numbers(spark, value, text):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(plain_text(F.col("v"), df.schema["v"].dataType)).first()[0] == text


def test_describe_and_profile_of_all_types(spark, new_york):
    rows = [(1, "b", datetime(2024, 3, 10, 2, 30), 9.5), (None, "é", datetime(2024, 3, 10, 2, 30, 0, 1000), 10.0), (3, None, None, -0.0)]
    df = spark.createDataFrame(rows, "n tinyint, s string, at timestamp_ntz, x double")
    found = {r.statistic: r for r in S.describe_all(df).collect()}
    assert [found[k].s for k in S.DESCRIBE_STATISTICS] == ["2", "1", None, None, "b", None, None, None, "é"]
    assert [found[k]["at"] for k in ("count", "null_count", "mean", "std", "min", "25%", "75%", "max")] == [
        "2", "1", "2024-03-10 02:30:00.000", None, "2024-03-10 02:30:00.000", "2024-03-10 02:30:00.000",
        "2024-03-10 02:30:00.001", "2024-03-10 02:30:00.001"]
    assert found["mean"].n == 2.0 and found["50%"].x == 9.5
    profile = {r.FEATURES: r for r in P.text_profile(df).collect()}
    assert (profile["x"].TOP, profile["x"].BOTTOM, profile["x"].LEN_max) == ("10.0", "0.0", 4)
    assert profile["at"].BOTTOM == "2024-03-10 02:30:00.000" and profile["at"].WORDS == 4
    nothing = P.text_profile(df.where("n = 3").select("at")).first()
    assert (nothing.COUNT, nothing.NUNIQUES, nothing.TOP, nothing.WORDS) == (0, 1, None, None)


@pytest.mark.parametrize("text, kind, fixed", [
    (" N/A ", "double", None), ("", "timestamp_ms", None), ("12,50", "double", "12.50"), ("12,5", "double", "12,5"), ("1.00", "tinyint", "1"),
    ("1.01", "tinyint", "1.01"), ("2024-01-01T00:00:00", "timestamp_ms", "2024-01-01 00:00:00.0"),
    ("2024-01-01T00:00:00.5", "timestamp_ms", "2024-01-01 00:00:00.5"), ("2024-01-01 00:00:00", "timestamp_ms", "2024-01-01 00:00:00.0")])
def test_variant_spellings(spark, text, kind, fixed):
    assert spark.createDataFrame([(text,)], "v string").select(respelled("v", kind)).first()[0] == fixed


def test_scalers_side_by_side(spark):
    df = spark.createDataFrame([(float(i), 0.0, None) for i in range(5)], "a double, zero double, none double")
    found = {(r.scaler, r.column_name): tuple(r)[2:] for r in scaling.scaler_differences(df, df.columns).collect()}
    assert len(found) == 12
    assert found["minmax", "a"] == (5, 0, 0.0, True) and found["robust", "a"] == (5, 0, 0.0, True)
    assert found["standard", "a"][3] is False and found["minmax", "zero"] == (5, 5, None, False)
    assert found["robust", "none"] == (0, 0, None, True)
