"""Whole jobs against plain Python, over a table with nulls, repeated rows and odd text."""

import os
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.operators import sample as M
from tabforge.plans import deliveries, encoding, features, profiling, sampling, scaling, training, typed
from tabforge.plans import trips as TR
from tabforge.sources.trips import read_raw_trips

CODED = ("pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough")


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def trips(spark, base):
    return [r.asDict() for r in TR.typed_trips(spark, base).collect()]


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def frequency_codes(values):
    """Ranks from 1, most frequent first, then by value with null last."""
    ranked = sorted(Counter(values).items(), key=lambda p: (-p[1], p[0] is None, p[0] or ""))
    return {v: n for n, (v, _) in enumerate(ranked, 1)}


def seconds(value):
    return value and value.replace(microsecond=0)


def nearest(values, q):
    s = sorted(values)
    return s[int((len(s) - 1) * q + 0.5)]


def described(values):
    """The nine statistics of a column without nulls."""
    quartiles = [nearest(values, q) for q in (0.25, 0.5, 0.75)]
    return [len(values), 0, np.mean(values), np.std(values, ddof=1), min(values), *quartiles, max(values)]


def assert_report(report, expected):
    statistics = ["count", "null_count", "mean", "std", "min", "25%", "50%", "75%", "max"]
    found = {r.statistic: r for r in report.collect()}
    assert set(report.columns) == {"statistic", *expected}
    for column, values in expected.items():
        assert [found[s][column] for s in statistics] == pytest.approx(values, rel=1e-9, abs=1e-12), column


def test_typed_projection(spark, base, trips):
    expected = Counter((seconds(t["pickup"]), seconds(t["dropoff"]), *(t[c] for c in ("passengers", *TR.MEASURES, *TR.CATEGORIES)))
                       for t in trips)
    assert rows_of(typed.typed_projection(spark, base)) == expected
    assert any(t["pickup"] and t["pickup"].microsecond for t in trips)


def test_ordinal_multi_column(spark, base, trips):
    codes = {c: frequency_codes([t[c] for t in trips]) for c in CODED}
    kept = [t for t in trips if all(t[c] is not None for c in CODED)]
    expected = Counter((*(t[c] for c in CODED), *(codes[c][t[c]] for c in CODED)) for t in kept)
    assert 0 < len(kept) < len(trips)
    assert rows_of(encoding.ordinal_multi_column(spark, base)) == expected


def test_training_set(spark, base, trips):
    files = spark.createDataFrame([(f,) for f in {t["file_id"] for t in trips}], "file_id bigint")
    kept = {r[0] for r in M.sample_blocks(files, 0.8, 42, "file_id").collect()}
    codes = {c: frequency_codes([t[c] for t in trips]) for c in CODED}
    whole = [t for t in trips if all(t[c] is not None for c in (*CODED, "color", "payment"))]
    levels = [("color", v) for v in sorted({t["color"] for t in whole}) if v != "green"]
    levels += [("payment", v) for v in sorted({t["payment"] for t in whole}) if v != "cash"]
    found = training.training_set_sql(spark, base)
    assert found.columns[-len(levels):] == [f"{v}_onehot" for _, v in levels]
    expected = Counter(
        (seconds(t["pickup"]), seconds(t["dropoff"]), t["passengers"], *(t[c] for c in TR.MEASURES),
         *(codes[c][t[c]] for c in CODED), *(int(t[c] == v) for c, v in levels))
        for t in whole if t["file_id"] in kept)
    assert rows_of(found) == expected


def test_summarize(spark, base, trips):
    found = {r.column_name: r for r in profiling.summarize(spark, base).collect()}
    for c in ("passengers", "fare", "color", "pickup"):
        values = [seconds(t[c]) if c == "pickup" else t[c] for t in trips if t[c] is not None]
        r = found[c]
        assert (r["count"], r.null_percentage) == (len(trips), round(100 * (1 - len(values) / len(trips)), 2))
        assert abs(r.approx_unique - len(set(values))) <= 0.05 * len(set(values))
        read = {"passengers": int, "fare": float, "color": str, "pickup": datetime.fromisoformat}[c]
        assert (read(r["min"]), read(r["max"])) == (min(values), max(values))
        if c == "color":
            assert (r.avg, r.std, r.q25, r.q50, r.q75) == (None,) * 5
            continue
        for q in (25, 50, 75):
            around = [nearest(values, min(max(q / 100 + side, 0), 1)) for side in (-0.01, 0.01)]
            assert around[0] <= read(r[f"q{q}"]) <= around[1]
        if c != "pickup":
            assert (float(r.avg), r.std) == pytest.approx((np.mean(values), np.std(values, ddof=1)), rel=1e-9)


def test_scaling_reports(spark, base, trips):
    columns = {c: np.array([t[c] for t in trips if t[c] is not None]) for c in TR.MEASURES}
    nulls = {c: len(trips) - len(v) for c, v in columns.items()}

    def expected(centre, scale):
        found = {c: described((v - centre(v)) / (scale(v) or 1)) for c, v in columns.items()}
        return {c: [v[0], nulls[c], *v[2:]] for c, v in found.items()}

    assert_report(scaling.transform_report_standard(spark, base), expected(np.mean, np.std))
    assert_report(scaling.transform_report_minmax(spark, base), expected(np.min, np.ptp))
    assert_report(scaling.transform_report_maxabs(spark, base), expected(lambda v: 0, lambda v: np.abs(v).max()))
    assert_report(scaling.transform_report_robust(spark, base),
                  expected(np.median, lambda v: np.subtract(*np.percentile(v, [75, 25]))))


def test_ordinal_report(spark, base, trips):
    expected = {}
    for c in ("pickup_zone", "dropoff_zone"):
        order = sorted({t[c] for t in trips}, key=lambda v: (v is None, v or ""))
        expected[c] = described([float(order.index(t[c])) for t in trips])
    assert_report(scaling.transform_report_ordinal(spark, base), expected)


def test_unseeded_samples_hold_whole_files(spark, base, trips):
    size = Counter(t["file_id"] for t in trips)
    runs = [Counter(r.file_id for r in sampling.sample_blocks_unseeded(spark, base).select("file_id").collect()) for _ in range(4)]
    assert all(run[f] == size[f] for run in runs for f in run)
    assert len({frozenset(run) for run in runs}) > 1


def current(rows):
    """Newest record of each trip; ties go to the greatest remaining values, null least."""
    order = lambda t: [(t[c] is not None, t[c]) for c in ("ingest_ts", "file_id", *TR.TYPED_COLUMNS[3:])]
    newest = {}
    for t in rows:
        best = newest.get(t["trip_id"])
        if best is None or _greater(order(t), order(best)):
            newest[t["trip_id"]] = t
    return list(newest.values())


def _greater(a, b):
    for (has_a, x), (has_b, y) in zip(a, b):
        if has_a != has_b:
            return has_a
        if has_a and x != y:
            return x > y
    return False


def test_published_trips(spark, base, trips):
    status = {r.file_id: r.status for r in deliveries.reconcile_file_counts(spark, base).collect()}
    assert "mismatch" in status.values()
    expected = current(t for t in trips if status[t["file_id"]] == "ok")
    found = deliveries.publish_reconciled_trips(spark, base)
    assert rows_of(found.select(*TR.TYPED_COLUMNS)) == Counter(tuple(t[c] for c in TR.TYPED_COLUMNS) for t in expected)
    zones = {(r.trip_id, r.ingest_ts): r for r in deliveries.enrich_trips_with_zones(spark, base).collect()}
    for r in found.collect():
        same = zones[r.trip_id, r.ingest_ts]
        assert (r.pickup_zone_id, r.dropoff_service_zone) == (same.pickup_zone_id, same.dropoff_service_zone)


def test_features_of_held_out_trips_follow_from_training_trips(spark, base, trips):
    kept = {t["trip_id"]: t for t in current(trips) if t["pickup_borough"] is not None}
    found = features.train_holdout_features(spark, base).collect()
    train = [kept[r.trip_id] for r in found if r.split == "train"]
    codes = frequency_codes([t["pickup_borough"] for t in train])
    fares = [t["fare"] for t in train if t["fare"] is not None]
    mean, deviation = np.mean(fares), np.std(fares, ddof=1)
    assert {r.trip_id for r in found} <= set(kept)
    assert len(train) == pytest.approx(0.8 * len(kept), abs=4 * (0.16 * len(kept)) ** 0.5)
    for r in found:
        t = kept[r.trip_id]
        assert r.pickup_borough_vc_ordinal == codes[t["pickup_borough"]]
        expected = None if t["fare"] is None else (t["fare"] - mean) / deviation
        assert r.fare_standard == (expected if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-12))
        assert r.fare == t["fare"] and r.passengers == t["passengers"]
        for c in ("color", "payment"):
            named = {n[len(c) + 1:]: r[n] for n in r.asDict() if n.startswith(f"{c}_")}
            assert named == {v: int(v == ("null" if t[c] is None else t[c])) for v in named}


def test_a_stored_null_level_stands_for_the_text_null(spark, trips):
    rows = spark.createDataFrame([(1, None), (2, "null"), (3, "green"), (4, "red")], "trip_id bigint, color string")
    full = rows.select("*", *(F.lit(v).cast("string").alias(c) for c, v in (("payment", "cash"), ("pickup_borough", "a"))),
                       F.lit(1.0).alias("distance"), F.lit(2.0).alias("fare"))
    codes = spark.createDataFrame([("a", 1)], "_tf_key string, pickup_borough_vc_ordinal bigint")
    state = ({"color": [None, "green"], "payment": []}, codes, {"distance": (0.0, 1.0), "fare": (0.0, 1.0)})
    for read_back, expected in ((True, [1, 1, 0, 0]), (False, [1, 0, 0, 0])):
        out = features.apply_state(full, *state, read_back=read_back).orderBy("trip_id").collect()
        assert [r.color_null for r in out] == expected
        assert [r.color_green for r in out] == [0, 0, 1, 0]


def test_remaining_quarantine_keeps_the_delivered_text(spark, base):
    raw = read_raw_trips(spark, base)
    recovered, remaining = typed.recover(raw)
    listed = rows_of(TR.quarantine(raw).select("trip_id", "ingest_ts", "raw_values"))
    left = rows_of(remaining.select("trip_id", "ingest_ts", "raw_values"))
    assert left and not left - listed
    assert sum(left.values()) + recovered.count() == sum(listed.values())
