"""Features of a trip from what was known before it began."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.ranking import running_sums
from tabforge.plans import trips as TR
from tabforge.plans.deliveries import latest_versions

DAYS = 7

# Fares are added up exactly, as decimals: sums of doubles would keep traces of fares that have left.
_FARE = "decimal(26,6)"


def utc_micros(wallclock: Column) -> Column:
    """Microseconds since 1970 of a zone-free time that is read as UTC, whatever the session's zone."""
    return F.unix_micros(F.concat(wallclock.cast("string"), F.lit("Z")).cast("timestamp"))


def _versions(typed: DataFrame, days: int) -> DataFrame:
    """Each version of a trip with the span of pickups that see it, and what a trip must leave out as its own.

    A version is seen from just after ``at`` up to ``until``: its trip's next version, or
    ``days`` later. Records are shuffled once by trip; merging repeated ones and the
    look along a trip's versions both use that order.
    """
    columns = ("trip_id", "ingest_ts", "file_id", "pickup", "pickup_zone", "fare")
    records = typed.select(*columns).repartition("trip_id")
    versions = latest_versions(records, count_versions=False, per=("ingest_ts",))
    trip = Window.partitionBy("trip_id").orderBy("ingest_ts")
    whole = trip.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.lead("at").over(trip)
    spans = versions.select(
        "trip_id", "ingest_ts", "pickup", "pickup_zone", "fare",
        F.unix_micros("ingest_ts").alias("at"), utc_micros(F.col("pickup")).alias("start"),
        F.expr(f"try_cast(fare AS {_FARE})").alias("amount"),
    ).select("*", following.isNull().alias("current"), F.least(following, F.col("at") + days * 86_400_000_000).alias("until"),
             F.last(F.struct("start", "pickup_zone")).over(whole).alias("now"))
    own = (F.col("at") < F.col("now.start")) & (F.col("now.start") <= F.col("until"))
    own = F.coalesce(own & (F.col("pickup_zone") == F.col("now.pickup_zone")), F.lit(False))
    return spans.select(
        "*", F.count_if(own).over(whole).alias("own_trips"),
        F.count(F.when(own, F.col("amount"))).over(whole).alias("own_fares"),
        F.coalesce(F.sum(F.when(own, F.col("amount"))).over(whole), F.lit(0)).alias("own_total"))


def zone_history(typed: DataFrame, days: int = DAYS) -> DataFrame:
    """Current trips with the number and mean fare of their pickup zone's trips of the last ``days`` days.

    Only records that had arrived before the pickup count, in the version that was the
    newest then, and never the trip's own. Versions come and go along each zone's time
    line, and a trip reads the running sums at its pickup; a busy zone is spread over
    several tasks. Without a pickup or a zone both features are null.
    """
    def event(at, later, sign, trip):
        amount = F.coalesce("amount", F.lit(0).cast(_FARE))
        return F.struct(
            "pickup_zone", F.col(at).alias("at"), F.lit(later).alias("later"), F.lit(sign).alias("trips"),
            (F.col("amount").isNotNull().cast("int") * sign).alias("fares"),
            (amount * F.lit(sign)).cast(_FARE).alias("total"), trip.alias("trip"))

    row = F.struct("trip_id", "pickup", "fare", "own_trips", "own_fares", "own_total")
    none = F.when(F.lit(False), row)
    zoned = F.col("pickup_zone").isNotNull()
    # Of events at one time the trips' own come first: a record that lands at the pickup is not yet known.
    events = F.array_compact(F.array(
        F.when(zoned, event("at", 1, 1, none)), F.when(zoned, event("until", 1, -1, none)),
        F.when(F.col("current"), event("start", 0, 0, row))))
    line = _versions(typed, days).select(F.explode(events).alias("e")).select("e.*")
    sums = running_sums(line, {"n": "trips", "n_fares": "fares", "sum": "total"}, ["at", "later"], ["pickup_zone"], spread_by="at")
    known = F.col("pickup_zone").isNotNull() & F.col("trip.pickup").isNotNull()
    n_fares = F.col("n_fares") - F.col("trip.own_fares")
    mean = (F.col("sum") - F.col("trip.own_total")).cast("double") / n_fares
    return sums.where("trip IS NOT NULL").select(
        "trip.trip_id", "trip.pickup", "pickup_zone", "trip.fare",
        F.when(known, F.col("n") - F.col("trip.own_trips")).alias("zone_trips"),
        F.when(known & (n_fares > 0), mean).alias("zone_mean_fare"))


def zone_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return zone_history(TR.typed_trips(spark, base_dir))
