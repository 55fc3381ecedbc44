"""Whole jobs over the small tables: schemas, laws and brute-force checks."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tabforge.plans import deliveries, encoding, features, profiling, sampling, scaling, training, typed
from tabforge.plans import trips as TR
from tabforge.runtime import new_run_dir
from tabforge.sources.trips import read_raw_trips, read_trip_files
from tabforge.streaming import trips as streaming

TYPED_SCHEMA = (
    "trip_id:bigint,file_id:bigint,ingest_ts:timestamp,pickup:timestamp_ntz,dropoff:timestamp_ntz,"
    "passengers:tinyint,distance:double,fare:double,tip:double,tolls:double,total:double,color:string,"
    "payment:string,pickup_zone:string,dropoff_zone:string,pickup_borough:string,dropoff_borough:string"
)


def schema(df):
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark, small_dir):
    return read_raw_trips(spark, small_dir)


def test_typed_schema_and_partition_law(spark, small_dir, raw):
    t = typed.ingest_raw_trips(spark, small_dir)
    q = typed.quarantine_invalid_trips(spark, small_dir)
    assert schema(t) == TYPED_SCHEMA
    assert schema(q) == "trip_id:bigint,file_id:bigint,ingest_ts:timestamp,raw_values:string,bad_columns:array<string>"
    assert t.count() + q.count() == raw.count()
    assert q.where(F.size("bad_columns") == 0).count() == 0
    cats = t.select(*TR.CATEGORIES).collect()
    assert all(v is None or (v == v.strip().lower() and v) for r in cats for v in r)


def test_cast_table_and_projection(spark, small_dir):
    assert schema(typed.cast_table(spark, small_dir)).startswith("trip_id:bigint,file_id:bigint,ingest_ts:timestamp,pickup:timestamp_ntz")
    p = typed.typed_projection(spark, small_dir)
    assert [f.name for f in p.schema.fields] == [
        "pickup", "dropoff", "passengers", "distance", "fare", "tip", "tolls", "total",
        "color", "payment", "pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough"]
    assert p.schema["passengers"].dataType.simpleString() == "int"
    assert p.where(F.date_format("pickup", "SSSSSS") != "000000").count() == 0


def test_cast_numeric_flags(spark, small_dir):
    out = typed.cast_numeric(spark, small_dir)
    bad = out.where(F.size("bad_columns") > 0).select("bad_columns").collect()
    order = ["passengers", "distance", "fare", "tip", "tolls", "total"]
    for r in bad:
        assert r[0] == sorted(r[0], key=order.index)


def test_latest_version_laws(spark, small_dir):
    latest = deliveries.latest_trip_version(spark, small_dir)
    assert latest.count() == latest.select("trip_id").distinct().count()
    again = deliveries.latest_versions(latest.drop("versions"))
    assert multiset(again.drop("versions")) == multiset(latest.drop("versions"))
    assert again.where("versions <> 1").count() == 0


def test_upsert_restart_and_idempotence(spark, small_dir, raw):
    manifest = read_trip_files(spark, small_dir)
    root = new_run_dir(spark, "test_upsert")
    files = raw.select("file_id").distinct().count()
    first = deliveries.apply_new_files(raw, manifest, root, batch_rows=600, max_batches=2)
    assert 2 <= first < files
    assert deliveries.apply_new_files(raw, manifest, root, batch_rows=1500) == files - first
    final = deliveries.current_table(spark, root)
    expect = deliveries.latest_trip_version(spark, small_dir).drop("versions")
    assert multiset(final) == multiset(expect)
    # Re-applying an already applied file changes nothing.
    again = deliveries.latest_versions(
        final.unionByName(TR.type_trips(raw.where(F.col("file_id") == raw.first()["file_id"]))), count_versions=False
    )
    assert multiset(again) == multiset(final)


def test_incremental_load_resumes(spark, small_dir, raw):
    root = new_run_dir(spark, "test_incremental")
    manifest, files = read_trip_files(spark, small_dir), raw.select("file_id").distinct().count()
    first = deliveries.load_new_files(raw, manifest, root, batch_rows=600, max_batches=1)
    assert 1 <= first < files
    # A stopped run leaves its unfinished part beside the table; readers ignore it.
    TR.type_trips(raw).write.parquet(root + "/records/.spark-staging-stopped/batch=2")
    assert deliveries.load_new_files(raw, manifest, root, batch_rows=600) == files - first
    assert deliveries.load_new_files(raw, manifest, root) == 0
    assert multiset(deliveries.loaded_table(spark, root)) == multiset(TR.type_trips(raw))


def test_reconcile_statuses(spark, small_dir):
    rep = deliveries.reconcile_file_counts(spark, small_dir).collect()
    assert {r.status for r in rep} <= {"ok", "missing", "unlisted", "mismatch"}
    for r in rep:
        assert r.valid_rows + r.invalid_rows == r.found_rows


def test_enrich_brute_force(spark):
    # Made-up zones and trips for the test.
    zones = spark.createDataFrame(
        [(1, "Alder Park ", "Northgate", "Core"), (2, "Twin", "A", "Outer"), (3, "twin", "B", "Outer"), (4, "Pier", None, None)],
        "zone_id bigint, zone string, borough string, service_zone string",
    )
    trips = spark.createDataFrame(
        [(10, "alder park", "twin", "northgate"), (11, "pier", None, "x"), (12, "nowhere", "alder park", "eastmere"),
         (13, None, "pier", None), (14, "alder park", "alder park", "westfield")],
        "trip_id bigint, pickup_zone string, dropoff_zone string, pickup_borough string",
    ).withColumn("ingest_ts", F.current_timestamp())
    got = {r.trip_id: r for r in deliveries.enrich_with_zones(trips, zones).collect()}
    assert got[10].pickup_zone_id == 1 and got[10].dropoff_zone_id is None and got[10].borough_mismatch is False
    assert got[11].pickup_zone_id == 4 and got[11].pickup_zone_borough is None and got[11].borough_mismatch is False
    assert got[12].pickup_zone_id is None and got[12].dropoff_zone_borough == "northgate"
    assert got[13].pickup_zone_id is None and got[13].dropoff_zone_id == 4
    assert got[14].borough_mismatch is True


def test_first_seen_brute_force(spark, small_dir):
    out = profiling.distinct_first_seen(spark, small_dir)
    pdf = TR.typed_trips(spark, small_dir).toPandas().sort_values(list(TR.ORDER_KEY), kind="stable")
    for c in TR.CATEGORIES:
        seen = list(dict.fromkeys(None if pd.isna(v) else v for v in pdf[c]))
        got = {r.value: r.first_seen for r in out.where(F.col("column_name") == c).collect()}
        assert got == {v: i for i, v in enumerate(seen)}


def test_onehot_first_seen_drops_first_row_level(spark, small_dir):
    out = encoding.onehot_first_seen(spark, small_dir)
    pdf = TR.typed_trips(spark, small_dir).toPandas().sort_values(list(TR.ORDER_KEY), kind="stable")
    first = pdf["payment"].iloc[0]
    first_name = "payment_" + ("null" if first is None else first)
    ind = [c for c in out.columns if c.startswith("payment_")]
    assert first_name not in ind and ind == sorted(ind)
    assert schema(out).startswith("trip_id:bigint,ingest_ts:timestamp,payment:string")


def test_feature_table_and_state(spark, small_dir):
    ft = features.feature_table(spark, small_dir)
    typed_rows = TR.typed_trips(spark, small_dir)
    assert ft.count() == typed_rows.where(F.col("pickup_borough").isNotNull()).count()
    cols = ft.columns
    assert cols[:8] == ["trip_id", "file_id", "passengers", "distance", "fare", "tip", "tolls", "total"]
    assert cols[-3:] == ["pickup_borough_vc_ordinal", "distance_standard", "fare_standard"]
    d = {r.statistic: r for r in features.feature_table_describe(spark, small_dir).collect()}
    assert abs(d["mean"].fare_standard) < 1e-9 and abs(d["std"].fare_standard - 1) < 1e-9
    audit = features.step_audit(spark, small_dir).orderBy("step_index").collect()
    assert [r.step for r in audit] == [
        "cast", "onehot_color", "onehot_payment", "frequency_code_pickup_borough",
        "standard_distance", "standard_fare", "drop_time_and_text"]
    assert audit[0].rows == typed_rows.count() and audit[-1].rows == ft.count()
    assert audit[-1].columns == len(cols)


def test_stored_state_reproduces_features(spark, small_dir):
    typed_rows = TR.typed_trips(spark, small_dir)
    path = features.write_state(typed_rows, new_run_dir(spark, "test_state") + "/state")
    levels, codes, stats = features.read_state(spark, path)
    applied = features.apply_state(typed_rows, levels, codes, stats)
    direct, _, _ = features.build_features(typed_rows)
    assert applied.columns == direct.columns
    rnd = lambda df: Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())
    assert rnd(applied) == rnd(direct)


def _drift_by_dict(stored_rows, refit_rows):
    """Brute-force diff of two state tables given as lists of rows."""
    s = {(r[0], r[1], r[2]): r[3] for r in stored_rows}
    r = {(x[0], x[1], x[2]): x[3] for x in refit_rows}
    out = set()
    for k in s.keys() | r.keys():
        a, b = s.get(k), r.get(k)
        change = "added" if k not in s else "removed" if k not in r else "unchanged" if a == b else "changed"
        diff = None if a is None or b is None else b - a
        out.add((*k, a, b, diff, change))
    return out


def test_state_drift_matches_dict_diff(spark):
    # Made-up state rows: a null level, a level in one table only, a moved
    # code, an equal code, a null number on one side and a changed mean.
    stored = [
        ("color", "onehot_level", "green", None),
        ("color", "onehot_level", "null", None),
        ("pickup_borough", "frequency_code", "Queens", 1.0),
        ("pickup_borough", "frequency_code", "Bronx", 2.0),
        ("pickup_borough", "frequency_code", None, 3.0),
        ("fare", "mean", None, 12.5),
        ("fare", "std", None, None),
    ]
    refit = [
        ("color", "onehot_level", "null", None),
        ("color", "onehot_level", "yellow", None),
        ("pickup_borough", "frequency_code", "Queens", 2.0),
        ("pickup_borough", "frequency_code", "Bronx", 2.0),
        ("pickup_borough", "frequency_code", None, 1.0),
        ("fare", "mean", None, 13.0),
        ("fare", "std", None, 4.0),
    ]
    mk = lambda rows: spark.createDataFrame(rows, features.STATE_SCHEMA).repartition(3)
    got = features.state_drift(mk(stored), mk(refit))
    assert got.columns == ["column_name", "kind", "level", "stored", "refit", "difference", "change"]
    rows = got.collect()
    assert len(rows) == 8
    assert {tuple(r) for r in rows} == _drift_by_dict(stored, refit)


def test_feature_drift_query(spark, small_dir):
    report = features.feature_drift(spark, small_dir).collect()
    stored = features.fit_feature_state(spark, small_dir).collect()
    _, after = features._split(spark, small_dir)
    refit_path = features.write_state(after, new_run_dir(spark, "test_drift") + "/refit")
    refit = spark.read.parquet(refit_path).collect()
    assert {tuple(r) for r in report} == _drift_by_dict(stored, refit)
    assert len(report) == len({(r[0], r[1], r[2]) for r in stored + refit})


def test_training_set(spark, small_dir):
    out = training.training_set_sql(spark, small_dir)
    assert out.columns[:12] == ["pickup", "dropoff", "passengers", "distance", "fare", "tip", "tolls", "total",
                                "pickup_zone_enc", "dropoff_zone_enc", "pickup_borough_enc", "dropoff_borough_enc"]
    assert "green_onehot" not in out.columns and "cash_onehot" not in out.columns
    assert all(c.endswith("_onehot") for c in out.columns[12:])


def test_samples_on_trips(spark, small_dir):
    typed_rows = TR.typed_trips(spark, small_dir)
    n = typed_rows.count()
    assert sampling.sample_exact(spark, small_dir).count() == int(0.8 * n)
    blocks = sampling.sample_blocks(spark, small_dir)
    kept = {r.file_id for r in blocks.select("file_id").distinct().collect()}
    assert blocks.count() == typed_rows.where(F.col("file_id").isin(list(kept))).count()


def test_transform_reports(spark, small_dir):
    mm = {r.statistic: r for r in scaling.transform_report_minmax(spark, small_dir).collect()}
    assert mm["min"].fare == 0.0 and mm["max"].fare == 1.0
    oh = scaling.transform_report_onehot(spark, small_dir)
    assert oh.columns[0] == "statistic" and len(oh.columns) > 1


def test_streaming_restart_matches_batch(spark, small_dir, raw):
    root = new_run_dir(spark, "test_stream")
    first = multiset(streaming.stream_ingest_trips(spark, small_dir, root))
    again, quarantine = TR.read_checked(spark, streaming.ingest_stream(spark, small_dir, root))
    assert multiset(again) == first == multiset(TR.type_trips(raw))
    listed = lambda df: sorted(map(repr, df.collect()))
    assert listed(quarantine) == listed(TR.quarantine(raw))
    counts = streaming.stream_category_counts(spark, small_dir)
    vc = profiling.value_counts(spark, small_dir).drop("rank")
    assert multiset(counts) == multiset(vc)
    stats = {r.column_name: r for r in streaming.stream_measure_stats(spark, small_dir).collect()}
    batch = {r.column_name: r for r in profiling.column_stats(spark, small_dir).collect()}
    for c, r in batch.items():
        assert stats[c].n == r.n and abs(stats[c].mean - r.mean) < 1e-9


def test_each_part_of_a_running_result_has_its_own_task(spark):
    task = F.udf(lambda _: TaskContext.get().taskAttemptId(), "bigint").asNondeterministic()
    result = spark.range(0, 64, 1, 16).select("id", task("id").alias("task"))
    root = new_run_dir(spark, "test_snapshot")
    streaming._snapshot_writer(root)(result, 0)
    found = streaming.latest_snapshot(spark, root, result.schema).collect()
    assert sorted(r.id for r in found) == list(range(64))
    assert len({r.task for r in found}) == 16


def test_text_profile_brute_force(spark, small_dir, raw):
    prof = {r.FEATURES: r for r in profiling.text_profile(spark, small_dir).collect()}
    pdf = raw.toPandas()
    for c in TR.CATEGORIES + ("pickup", "fare"):
        s = pdf[c]
        vals = [v for v in s if v is not None]
        words = pd.Series([len(v.split(" ")) for v in vals], dtype=float)
        lens = pd.Series([len(v) for v in vals], dtype=float)
        r = prof[c]
        assert r.COUNT == len(vals) and r.NULLS == len(s) - len(vals)
        assert r.NUNIQUES == len(set(vals)) + (1 if len(vals) < len(s) else 0)
        assert r.TOP == max(vals) and r.BOTTOM == min(vals)
        assert r.WORDS == words.sum() and r.WORDS_max == words.max() and r.LEN_min == lens.min()
        assert abs(r.WORDS_median - words.median()) < 1e-12 and abs(r.LEN_mean - lens.mean()) < 1e-9
    ranks = sorted(prof.values(), key=lambda r: r["rank"])
    assert [r.NUNIQUES for r in ranks] == sorted(r.NUNIQUES for r in ranks)
