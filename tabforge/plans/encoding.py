"""Encoder jobs over the typed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import encode as E
from tabforge.operators.stats import unpivot_cells
from tabforge.operators.ranking import consecutive_index
from tabforge.plans import trips as TR
from tabforge.plans.typed import typed_projection_of
from tabforge.runtime import join_lookup
from tabforge.sources.trips import read_raw_trips

SQL_CODED = ("pickup_zone", "dropoff_zone", "pickup_borough", "dropoff_borough")


def ordinal_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir)
    out = E.ordinal_first_seen(typed, "pickup_zone", TR.ORDER_KEY)
    return out.select("trip_id", "ingest_ts", "pickup_zone", "pickup_zone_ordinal")


def ordinal_by_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir)
    out = E.ordinal_by_frequency(typed, "pickup_borough", descending=True, start=1)
    return out.select("trip_id", "ingest_ts", "pickup_borough", "pickup_borough_vc_ordinal")


# Reference SQL (DuckDB) for ordinal_by_frequency over a ``taxi_trips`` view.
ORDINAL_BY_FREQUENCY_SQL = (
    f"WITH t AS ({TR.TYPED_TRIPS_SQL}), "
    "c AS (SELECT pickup_borough, count(*) AS n FROM t GROUP BY pickup_borough), "
    "k AS (SELECT pickup_borough, row_number() OVER (ORDER BY n DESC, pickup_borough ASC NULLS LAST) AS code FROM c) "
    "SELECT t.trip_id, t.ingest_ts, t.pickup_borough, k.code AS pickup_borough_vc_ordinal "
    "FROM t JOIN k ON t.pickup_borough = k.pickup_borough"
)


def frequency_codes_multi(df: DataFrame, columns, suffix: str = "_enc") -> DataFrame:
    """Frequency codes (from 1, most frequent first) for several text columns at once.

    One aggregation fits every column; the codes of each column are then
    broadcast-joined back. A row with a null in any coded column is dropped.
    """
    counts = unpivot_cells(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    codes = consecutive_index(
        counts, [F.col("rows").desc(), F.col("value").asc_nulls_last()], ["column_name"], name="code", start=1
    )
    out = df.where(F.greatest(*[F.col(c).isNull() for c in columns], F.lit(False)) == F.lit(False))
    for c in columns:
        lookup = codes.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_tf_{c}"), F.col("code").alias(f"{c}{suffix}")
        )
        out = join_lookup(out, lookup, on=F.col(c) == F.col(f"_tf_{c}")).drop(f"_tf_{c}")
    return out


def ordinal_multi_column(spark: SparkSession, base_dir: str) -> DataFrame:
    proj = typed_projection_of(read_raw_trips(spark, base_dir))
    out = frequency_codes_multi(proj, SQL_CODED)
    return out.select(*SQL_CODED, *[f"{c}_enc" for c in SQL_CODED])


def ordinal_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.staged_typed_trips(spark, base_dir, "ordinal_sorted")
    chosen = E.columns_for(typed, "ordinal", threshold=10)
    return E.ordinal_sorted(typed, chosen, keep=["trip_id"])


# Reference SQL (DuckDB) for ordinal_sorted over a ``taxi_trips`` view, with
# the two zone columns the cardinality rule chooses on the trips table.
ORDINAL_SORTED_SQL = (
    f"WITH t AS ({TR.TYPED_TRIPS_SQL}), "
    "p AS (SELECT v, (row_number() OVER (ORDER BY v ASC NULLS LAST) - 1)::DOUBLE AS code "
    "FROM (SELECT DISTINCT pickup_zone AS v FROM t)), "
    "d AS (SELECT v, (row_number() OVER (ORDER BY v ASC NULLS LAST) - 1)::DOUBLE AS code "
    "FROM (SELECT DISTINCT dropoff_zone AS v FROM t)) "
    "SELECT t.trip_id, p.code AS pickup_zone, d.code AS dropoff_zone FROM t "
    "JOIN p ON t.pickup_zone IS NOT DISTINCT FROM p.v JOIN d ON t.dropoff_zone IS NOT DISTINCT FROM d.v"
)


def onehot_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.typed_trips(spark, base_dir).select("trip_id", "ingest_ts", "payment", "file_id")
    out = E.onehot_first_seen(typed, "payment", TR.ORDER_KEY, drop_first=True)
    return out.drop("file_id")


def onehot_named_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    proj = typed_projection_of(read_raw_trips(spark, base_dir)).select("color", "payment")
    return E.onehot_named(proj, ["color", "payment"], drop_names=["green_onehot", "cash_onehot"])


def onehot_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    typed = TR.staged_typed_trips(spark, base_dir, "onehot_sorted")
    chosen = E.columns_for(typed, "onehot", threshold=10)
    return E.onehot_sorted(typed, chosen, drop_first=True, keep=["trip_id"])


def zone_frequency_by_borough(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup zones coded by frequency inside their pickup borough.

    A zone's code is its rank by trip count among the zones of the same
    borough (most trips first, ties by zone name, null zone last, from 1), so
    codes stay small and comparable within a borough. Every typed trip is
    kept; a null borough forms its own group.
    """
    typed = TR.typed_trips(spark, base_dir).select("trip_id", "ingest_ts", "pickup_borough", "pickup_zone")
    return E.ordinal_by_frequency_within(typed, "pickup_zone", "pickup_borough")


# Reference SQL (DuckDB) for zone_frequency_by_borough over a ``taxi_trips`` view.
ZONE_FREQUENCY_BY_BOROUGH_SQL = (
    f"WITH t AS ({TR.TYPED_TRIPS_SQL}), "
    "c AS (SELECT pickup_borough, pickup_zone, count(*) AS n FROM t GROUP BY pickup_borough, pickup_zone), "
    "k AS (SELECT pickup_borough, pickup_zone, row_number() OVER (PARTITION BY pickup_borough "
    "ORDER BY n DESC, pickup_zone ASC NULLS LAST) AS code FROM c) "
    "SELECT t.trip_id, t.ingest_ts, t.pickup_borough, t.pickup_zone, k.code AS pickup_zone_pickup_borough_code "
    "FROM t JOIN k ON t.pickup_borough IS NOT DISTINCT FROM k.pickup_borough "
    "AND t.pickup_zone IS NOT DISTINCT FROM k.pickup_zone"
)
