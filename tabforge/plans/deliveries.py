"""Delivery-level jobs: reconciliation, current versions, restartable loads, zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.ranking import running_sum
from tabforge.plans import trips as TR
from tabforge.runtime import materialize, new_run_dir
from tabforge.sources.parts import read_parts, write_parts
from tabforge.sources.trips import read_raw_trips, read_taxi_zones, read_trip_files

VERSION_ORDER = ("ingest_ts", "file_id")

LOADED_SCHEMA = f"{TR.CHECKED_SCHEMA}, batch bigint"
CURRENT_SCHEMA = f"{TR.CHECKED_SCHEMA}, bucket int, version bigint"

# Records that one part of a load covers, give or take a file.
BATCH_ROWS = 1_000_000_000

# Parts of the current-trips table that are rewritten on their own.
BUCKETS = 64


# ---------------------------------------------------------------- reconciliation

def file_reconciliation(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file in the manifest or the trips, with counts and a status."""
    latest = manifest.where(F.col("file_id").isNotNull()).groupBy("file_id").agg(
        F.max_by("declared_rows", F.struct("delivered_at", "manifest_id")).alias("declared_rows"),
        F.count(F.lit(1)).alias("manifest_entries"),
    )
    found = raw.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("found_rows"),
        F.count_if(TR.is_valid()).alias("valid_rows"),
        F.count_distinct("trip_id").alias("distinct_trips"),
    )
    joined = latest.join(found, "file_id", "full")
    found_rows = F.coalesce("found_rows", F.lit(0))
    return joined.select(
        "file_id",
        "declared_rows",
        F.coalesce("manifest_entries", F.lit(0)).alias("manifest_entries"),
        found_rows.alias("found_rows"),
        F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
        (found_rows - F.coalesce("valid_rows", F.lit(0))).alias("invalid_rows"),
        F.coalesce("distinct_trips", F.lit(0)).alias("distinct_trips"),
        F.when(found_rows == 0, "missing")
        .when(F.col("declared_rows").isNull(), "unlisted")
        .when(found_rows != F.col("declared_rows"), "mismatch")
        .otherwise("ok")
        .alias("status"),
    )


# Reference SQL (DuckDB) for reconcile_file_counts over ``taxi_trips`` and
# ``trip_files`` views.
RECONCILE_FILE_COUNTS_SQL = (
    "WITH latest AS (SELECT file_id, arg_max(declared_rows, (delivered_at, manifest_id)) AS declared_rows, "
    "count(*) AS manifest_entries FROM trip_files WHERE file_id IS NOT NULL GROUP BY file_id), "
    f"found AS (SELECT file_id, count(*) AS found_rows, count(*) FILTER (WHERE {TR.VALID_TRIP_SQL}) AS valid_rows, "
    "count(DISTINCT trip_id) AS distinct_trips FROM taxi_trips GROUP BY file_id) "
    "SELECT coalesce(l.file_id, f.file_id) AS file_id, l.declared_rows, "
    "coalesce(l.manifest_entries, 0) AS manifest_entries, coalesce(f.found_rows, 0) AS found_rows, "
    "coalesce(f.valid_rows, 0) AS valid_rows, coalesce(f.found_rows, 0) - coalesce(f.valid_rows, 0) AS invalid_rows, "
    "coalesce(f.distinct_trips, 0) AS distinct_trips, "
    "CASE WHEN coalesce(f.found_rows, 0) = 0 THEN 'missing' WHEN l.declared_rows IS NULL THEN 'unlisted' "
    "WHEN f.found_rows <> l.declared_rows THEN 'mismatch' ELSE 'ok' END AS status "
    "FROM latest l FULL JOIN found f ON l.file_id = f.file_id"
)


def reconcile_file_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the reconciliation report; files not 'ok' are flagged there."""
    out = new_run_dir(spark, "reconcile_file_counts") + "/report"
    file_reconciliation(read_raw_trips(spark, base_dir), read_trip_files(spark, base_dir)).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- current versions

def latest_versions(
    typed: DataFrame, count_versions: bool = True, within: tuple[str, ...] = (), per: tuple[str, ...] = ()
) -> DataFrame:
    """One row per trip_id: the row with the greatest (ingest_ts, file_id).

    The winner is the maximum of a struct led by the version order, so ties
    are broken by the remaining columns and the choice is deterministic. The
    aggregation is partial per task, so repeated trips shrink before the
    shuffle and a trip with very many versions fills no task. ``within`` names
    columns that are equal for equal trips, such as a bucket; ``per`` names columns
    of whose values each keeps a row of its own.
    """
    keys = (*within, "trip_id", *per)
    rest = [c for c in typed.columns if c not in (*keys, *VERSION_ORDER)]
    winner = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER], *[F.col(c) for c in rest])).alias("w")
    aggs = [winner] + ([F.count(F.lit(1)).alias("versions")] if count_versions else [])
    out = typed.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"w.{c}").alias(c) for c in typed.columns]
    return out.select(*cols, *(["versions"] if count_versions else []))


def latest_trip_version(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_versions(TR.typed_trips(spark, base_dir))


# Reference SQL (DuckDB) for latest_trip_version over a ``taxi_trips`` view.
# Rows tied on (ingest_ts, file_id) are ordered by the remaining columns,
# greatest first with nulls last, as the struct maximum orders them.
LATEST_TRIP_VERSION_SQL = (
    f"WITH t AS ({TR.TYPED_TRIPS_SQL}), "
    "r AS (SELECT *, count(*) OVER (PARTITION BY trip_id) AS versions, row_number() OVER ("
    "PARTITION BY trip_id ORDER BY "
    + ", ".join(f"{c} DESC NULLS LAST" for c in TR.TYPED_COLUMNS if c != "trip_id")
    + ") AS rn FROM t) "
    "SELECT " + ", ".join(TR.TYPED_COLUMNS) + ", versions FROM r WHERE rn = 1"
)


# Reference SQL (DuckDB) for upsert_trips_by_file: after every file is
# applied, the current table is the latest version of each trip.
UPSERT_TRIPS_BY_FILE_SQL = (
    "SELECT " + ", ".join(TR.TYPED_COLUMNS) + f" FROM ({LATEST_TRIP_VERSION_SQL})"
)

# Reference SQL (DuckDB) for incremental_file_load: once every file is
# loaded, the appended table holds exactly the typed trips.
INCREMENTAL_FILE_LOAD_SQL = TR.TYPED_TRIPS_SQL


def delivery_order(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Files of the trips table with their number of records and their apply order key.

    Earliest manifest announcement first (then file_id); files without a
    manifest entry last, by file_id.
    """
    first = manifest.groupBy("file_id").agg(F.min("delivered_at").alias("first_delivered"))
    files = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")).join(first, "file_id", "left")
    return files.select("file_id", "rows", F.col("first_delivered").isNull().cast("int").alias("unlisted"), "first_delivered")


def pending_batches(
    raw: DataFrame, manifest: DataFrame, done: DataFrame, batch_rows: int = BATCH_ROWS
) -> list[tuple[DataFrame, bool]]:
    """The files that are not in ``done``, in delivery order and in batches of about ``batch_rows`` records.

    Each batch comes with whether its list of files is small.
    """
    files = delivery_order(raw, manifest).join(done.select("file_id").distinct(), "file_id", "left_anti")
    order = [F.col("unlisted"), F.col("first_delivered").asc_nulls_last(), F.col("file_id")]
    number = F.floor((F.col("end") - F.col("rows")) / batch_rows).alias("batch")
    batches, small = materialize(running_sum(files, "rows", order, name="end").select("file_id", number))
    numbers = sorted(r[0] for r in batches.select("batch").distinct().collect())
    return [(batches.where(F.col("batch") == n).select("file_id"), small) for n in numbers]


def _only_files(rows: DataFrame, files: DataFrame, small: bool) -> DataFrame:
    """Rows of the given files; the range of their ids is pushed down to the scan."""
    ends = files.agg(F.min("file_id"), F.max("file_id")).first()
    near = rows.where(F.col("file_id").between(*ends)) if ends[0] is not None else rows
    return near.join(F.broadcast(files) if small else files, "file_id", "left_semi").select(*rows.columns)


def _newest_versions(table: DataFrame) -> DataFrame:
    """Rows of the newest version of each bucket; the folders of older ones are not read."""
    newest = table.groupBy("bucket").agg(F.max("version").alias("version")).collect()
    chosen = F.lit(False)
    for bucket, version in newest:
        chosen |= (F.col("bucket") == bucket) & (F.col("version") == version)
    return table.where(chosen)


def apply_new_files(
    raw: DataFrame, manifest: DataFrame, root: str, batch_rows: int = BATCH_ROWS, max_batches: int | None = None,
    buckets: int = BUCKETS,
) -> int:
    """Upsert the files not yet applied into the current-trips table; returns how many there were.

    A row replaces the stored row of its trip_id when it is later by
    (ingest_ts, file_id). The table lies in ``buckets`` by trip_id, a number to
    keep for the life of the table; a batch writes a new version of the buckets
    that it touches. Its files are recorded afterwards: after a stop in between
    they are applied again, which changes nothing.
    """
    spark, path = raw.sparkSession, f"{root}/current"
    applied = read_parts(spark, f"{root}/applied", "file_id bigint, version bigint")
    version = (applied.agg(F.max("version")).first()[0] or 0) + 1
    batches = pending_batches(raw, manifest, applied, batch_rows)[:max_batches]
    # Tasks that share a bucket each take a part of its trips.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")) // buckets, 1)
    hashed = F.xxhash64("trip_id")
    n = 0
    for version, (files, small) in enumerate(batches, version):
        bucket = F.pmod(hashed, F.lit(buckets)).cast("int").alias("bucket")
        records = _only_files(raw, files, small)
        incoming = TR.type_trips(records).select("*", bucket)
        stored = read_parts(spark, path, CURRENT_SCHEMA)
        if not stored.isEmpty():
            touched = [r[0] for r in records.select(bucket).distinct().collect()]
            stored = _newest_versions(stored.where(F.col("bucket").isin(touched)))
        rows = incoming.unionByName(stored.select(*incoming.columns))
        part = F.pmod(F.shiftright(hashed, 32), F.lit(parts))
        dealt = rows.withColumn("part", part).repartition("bucket", "part")
        newest = latest_versions(dealt, count_versions=False, within=("bucket", "part")).drop("part")
        again = stored.agg(F.max("version")).first()[0] or 0
        write_parts(newest.withColumn("version", F.lit(max(version, again + 1))), path, "bucket", "version")
        write_parts(files.withColumn("version", F.lit(version)), f"{root}/applied", "version")
        n += files.count()
    return n


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current trips; empty before the first file is applied."""
    return _newest_versions(read_parts(spark, f"{root}/current", CURRENT_SCHEMA)).select(*TR.TYPED_COLUMNS)


def upsert_trips_by_file(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Apply every delivered file in order.

    A run that was stopped goes on where it was if it is given the same ``root``.
    """
    root = root or new_run_dir(spark, "upsert_trips_by_file")
    apply_new_files(read_raw_trips(spark, base_dir), read_trip_files(spark, base_dir), root)
    return current_table(spark, root)


# ---------------------------------------------------------------- incremental append

def load_new_files(
    raw: DataFrame, manifest: DataFrame, root: str, batch_rows: int = BATCH_ROWS, max_batches: int | None = None
) -> int:
    """Append the records of files not yet loaded, in delivery order; returns how many files there were.

    A batch is one part of the table, which appears as a whole, and the records'
    own file_id tells which files are loaded. A resent file that is there already
    loads nothing. Typed and invalid records lie side by side.
    """
    spark, path = raw.sparkSession, f"{root}/records"
    loaded = read_parts(spark, path, LOADED_SCHEMA).groupBy("batch", "file_id").agg(F.lit(1)).select("batch", "file_id")
    loaded, _ = materialize(loaded)
    first = (loaded.agg(F.max("batch")).first()[0] or 0) + 1
    n = 0
    for batch, (files, small) in enumerate(pending_batches(raw, manifest, loaded, batch_rows)[:max_batches], first):
        write_parts(TR.checked(_only_files(raw, files, small)).withColumn("batch", F.lit(batch)), path, "batch")
        n += files.count()
    return n


def loaded_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed trips of all loaded files."""
    return read_parts(spark, f"{root}/records", LOADED_SCHEMA).where("valid").select(*TR.TYPED_COLUMNS)


def incremental_file_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the trips table in batches, then read the appended table.

    A run that was stopped goes on where it was if it is given the same ``root``.
    """
    root = root or new_run_dir(spark, "incremental_file_load")
    load_new_files(read_raw_trips(spark, base_dir), read_trip_files(spark, base_dir), root)
    return loaded_table(spark, root)


# ---------------------------------------------------------------- zones

def zone_lookup(zones: DataFrame) -> DataFrame:
    """Zones keyed by trimmed, lower-cased name; names listed twice are dropped."""
    keyed = zones.select(
        F.lower(F.trim("zone")).alias("key"), "zone_id", F.lower("borough").alias("borough"), "service_zone"
    )
    unique = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("key")
    return keyed.join(unique, "key", "left_semi")


def attach_zones(typed: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with id, borough and service zone of both ends; null where the zone is unknown."""
    lookup, small = materialize(zone_lookup(zones))
    out = typed
    for side in ("pickup", "dropoff"):
        named = lookup.select(
            F.col("key").alias(f"_{side}_key"),
            F.col("zone_id").alias(f"{side}_zone_id"),
            F.col("borough").alias(f"{side}_zone_borough"),
            F.col("service_zone").alias(f"{side}_service_zone"),
        )
        named = F.broadcast(named) if small else named
        out = out.join(named, F.col(f"{side}_zone") == F.col(f"_{side}_key"), "left")
        out = out.drop(f"_{side}_key")
    return out


def enrich_with_zones(typed: DataFrame, zones: DataFrame) -> DataFrame:
    out = attach_zones(typed.select("trip_id", "ingest_ts", "pickup_zone", "dropoff_zone", "pickup_borough"), zones)
    mismatch = F.coalesce(F.col("pickup_borough") != F.col("pickup_zone_borough"), F.lit(False))
    return out.select(
        "trip_id", "ingest_ts", "pickup_zone", "dropoff_zone",
        "pickup_zone_id", "pickup_zone_borough", "pickup_service_zone",
        "dropoff_zone_id", "dropoff_zone_borough", "dropoff_service_zone",
        mismatch.alias("borough_mismatch"),
    )


# Reference SQL (DuckDB) for enrich_trips_with_zones over ``taxi_trips`` and
# ``taxi_zones`` views.
ENRICH_TRIPS_WITH_ZONES_SQL = (
    f"WITH t AS ({TR.TYPED_TRIPS_SQL}), "
    "k AS (SELECT lower(trim(zone)) AS key, zone_id, lower(borough) AS borough, service_zone FROM taxi_zones), "
    "u AS (SELECT * FROM k WHERE key IN (SELECT key FROM k GROUP BY key HAVING count(*) = 1)) "
    "SELECT t.trip_id, t.ingest_ts, t.pickup_zone, t.dropoff_zone, "
    "p.zone_id AS pickup_zone_id, p.borough AS pickup_zone_borough, p.service_zone AS pickup_service_zone, "
    "d.zone_id AS dropoff_zone_id, d.borough AS dropoff_zone_borough, d.service_zone AS dropoff_service_zone, "
    "coalesce(t.pickup_borough <> p.borough, false) AS borough_mismatch "
    "FROM t LEFT JOIN u p ON t.pickup_zone = p.key LEFT JOIN u d ON t.dropoff_zone = d.key"
)


def enrich_trips_with_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_with_zones(TR.typed_trips(spark, base_dir), read_taxi_zones(spark, base_dir))


# ---------------------------------------------------------------- publishing

def publish_reconciled(raw: DataFrame, manifest: DataFrame, zones: DataFrame, out_dir: str) -> dict[str, str]:
    """Publish current trips of the files whose row counts agree with the manifest.

    Writes the trips with their zones, the files held back with their status,
    and the invalid rows of released files. A later revision of a trip in a file
    that is held does not hide the released one.
    """
    paths = {k: f"{out_dir}/{k}" for k in ("trips", "held_files", "quarantine")}
    report, _ = materialize(file_reconciliation(raw, manifest).select("file_id", "status"))
    report.where("status <> 'ok'").write.parquet(paths["held_files"])
    released = _only_files(raw, *materialize(report.where("status = 'ok'").select("file_id")))
    attach_zones(latest_versions(TR.type_trips(released), count_versions=False), zones).write.parquet(paths["trips"])
    TR.quarantine(released).write.parquet(paths["quarantine"])
    return paths


def publish_reconciled_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    out = new_run_dir(spark, "publish_reconciled_trips")
    tables = [read(spark, base_dir) for read in (read_raw_trips, read_trip_files, read_taxi_zones)]
    return spark.read.parquet(publish_reconciled(*tables, out)["trips"])
