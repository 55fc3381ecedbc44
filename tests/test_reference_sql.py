"""Each job that SQL can state is compared with its DuckDB reference statement."""

import math
import os

import duckdb
import pytest

from tabforge.plans import deliveries, encoding, profiling, scaling, typed

CASES = {
    "value_counts": (profiling.value_counts, profiling.VALUE_COUNTS_SQL),
    "column_stats": (profiling.column_stats, profiling.COLUMN_STATS_SQL),
    "exact_quantiles": (profiling.exact_quantiles, profiling.EXACT_QUANTILES_SQL),
    "describe": (profiling.describe, profiling.DESCRIBE_SQL),
    "n_unique": (profiling.n_unique, profiling.N_UNIQUE_SQL),
    "exclude_by_name": (profiling.exclude_by_name, profiling.EXCLUDE_BY_NAME_SQL),
    "select_by_regex": (profiling.select_by_regex, profiling.SELECT_BY_REGEX_SQL),
    "select_by_name_predicate": (profiling.select_by_name_predicate, profiling.SELECT_BY_NAME_PREDICATE_SQL),
    "select_by_dtype": (profiling.select_by_dtype, profiling.SELECT_BY_DTYPE_SQL),
    "word_stats": (profiling.word_stats, profiling.WORD_STATS_SQL),
    "length_stats": (profiling.length_stats, profiling.LENGTH_STATS_SQL),
    "scale_minmax_all": (scaling.scale_minmax_all, scaling.SCALE_MINMAX_ALL_SQL),
    "scale_standard_all": (scaling.scale_standard_all, scaling.SCALE_STANDARD_ALL_SQL),
    "scale_maxabs_all": (scaling.scale_maxabs_all, scaling.SCALE_MAXABS_ALL_SQL),
    "reconcile_file_counts": (deliveries.reconcile_file_counts, deliveries.RECONCILE_FILE_COUNTS_SQL),
    "zone_frequency_by_borough": (encoding.zone_frequency_by_borough, encoding.ZONE_FREQUENCY_BY_BOROUGH_SQL),
    "ordinal_by_frequency": (encoding.ordinal_by_frequency, encoding.ORDINAL_BY_FREQUENCY_SQL),
    "ordinal_sorted": (encoding.ordinal_sorted, encoding.ORDINAL_SORTED_SQL),
    "latest_trip_version": (deliveries.latest_trip_version, deliveries.LATEST_TRIP_VERSION_SQL),
    "upsert_trips_by_file": (deliveries.upsert_trips_by_file, deliveries.UPSERT_TRIPS_BY_FILE_SQL),
    "incremental_file_load": (deliveries.incremental_file_load, deliveries.INCREMENTAL_FILE_LOAD_SQL),
    "enrich_trips_with_zones": (deliveries.enrich_trips_with_zones, deliveries.ENRICH_TRIPS_WITH_ZONES_SQL),
    "ingest_raw_trips": (typed.ingest_raw_trips, typed.INGEST_RAW_TRIPS_SQL),
    "quarantine_invalid_trips": (typed.quarantine_invalid_trips, typed.QUARANTINE_INVALID_TRIPS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("taxi_trips", "trip_files", "taxi_zones"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return base, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    base, con = tables
    job, sql = CASES[name]
    got = _rows(job(spark, base).collect())
    want = _rows(con.sql(sql).fetchall())
    assert got == want
