"""The feature job: typed trips to a numeric feature table.

Steps, in order: one-hot color and payment (first row's level dropped),
frequency-code pickup_borough (rows with a null borough are dropped),
standardise distance and fare (fitted on the surviving rows), then drop
timestamp and text columns. The job writes the feature table and an audit
table with the row count, width and schema after every step.

The fitted state (indicator levels, borough codes, scaler mean and
deviation) can be stored as a table and applied to later trips so new data
gets the same columns and codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.hashing import uniform
from tabforge.operators import encode as E
from tabforge.operators import scale as N
from tabforge.operators import stats as S
from tabforge.operators.columns import check_unique_names, exclude_by_dtype
from tabforge.plans import trips as TR
from tabforge.plans.deliveries import latest_versions
from tabforge.runtime import join_lookup, materialize, new_run_dir

ONEHOT = ("color", "payment")
CODED = "pickup_borough"
STANDARDISED = ("distance", "fare")
DROP_TYPES = (T.TimestampType, T.TimestampNTZType, T.StringType)
STATE_SCHEMA = "column_name string, kind string, level string, number double"
AUDIT_SCHEMA = "step_index int, step string, rows bigint, columns int, schema string"
CUTOFF = "TIMESTAMP'2024-05-01 00:00:00+00:00'"


def schema_text(df: DataFrame) -> str:
    return ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)


def _level_name(column: str, level) -> str:
    return f"{column}_{'null' if level is None else level}"


def fit_state(typed: DataFrame) -> dict:
    """Fit every piece of feature state in as few jobs as possible.

    Returns ``{"levels": {column: [levels with a column]}, "codes": rows of
    (value, code, rows), "stats": {column: (mean, std)}, "rows": all trips,
    "coded_rows": those with a borough}``.
    """
    found = E.levels_after_first(typed, ONEHOT, TR.ORDER_KEY)
    levels = {c: sorted(found[c], key=lambda v, c=c: _level_name(c, v)) for c in ONEHOT}
    codes, _ = materialize(E.fit_frequency_codes(typed, CODED, True, 1, f"{CODED}_vc_ordinal"))
    survivors = typed.where(F.col(CODED).isNotNull())
    stats = N.fit_standard(survivors, STANDARDISED, ddof=1)
    coded = F.when(F.col("_tf_key").isNotNull(), F.col("_tf_rows"))
    rows, kept = codes.agg(F.sum("_tf_rows"), F.sum(coded)).first()
    return {"levels": levels, "codes": codes, "stats": stats, "rows": rows or 0, "coded_rows": kept or 0}


def apply_state(
    typed: DataFrame, levels: dict, codes: DataFrame, stats: dict, audit: list | None = None, read_back: bool = False
) -> DataFrame:
    """Apply feature state to typed trips (lazy projection and join).

    A stored state does not tell a null level from the text 'null'; if it was
    ``read_back``, that level stands for both.
    """
    def has_level(c, v):
        missing = F.col(c).isNull()
        return F.col(c) == v if v is not None else missing | (F.col(c) == "null") if read_back else missing

    def record(step, df):
        if audit is not None:
            audit.append((step, df))
        return df

    df = record("cast", typed)
    for c in ONEHOT:
        named = [(_level_name(c, v), v) for v in levels[c]]
        check_unique_names(list(df.columns) + [n for n, _ in named])
        df = df.select(
            *df.columns,
            *[F.coalesce(has_level(c, v), F.lit(False)).cast("tinyint").alias(n) for n, v in named],
        )
        df = record(f"onehot_{c}", df)
    code = f"{CODED}_vc_ordinal"
    lookup = codes.select(F.col("_tf_key"), F.col(code).cast("bigint").alias(code))
    df = join_lookup(df, lookup, on=F.col(CODED) == F.col("_tf_key")).drop("_tf_key")
    df = record(f"frequency_code_{CODED}", df)
    for c in STANDARDISED:
        df = N.apply_scaling(df, {c: stats[c]}, "_standard", zero="undefined")
        df = record(f"standard_{c}", df)
    df = exclude_by_dtype(df, DROP_TYPES)
    return record("drop_time_and_text", df)


def build_features(typed: DataFrame) -> tuple[DataFrame, list[tuple[str, DataFrame]], dict]:
    state = fit_state(typed)
    audit: list = []
    out = apply_state(typed, state["levels"], state["codes"], state["stats"], audit)
    return out, audit, state


def audit_rows(audit: list, state: dict) -> list[tuple]:
    """Rows per step from the fit counts: only the coding step removes rows."""
    out, rows = [], state["rows"]
    for i, (step, df) in enumerate(audit, start=1):
        if step.startswith("frequency_code"):
            rows = state["coded_rows"]
        out.append((i, step, int(rows), len(df.columns), schema_text(df)))
    return out


def run_feature_job(typed: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the feature table and its step audit below ``out_dir``.

    ``typed`` is read several times (level, code and scaler fits, then the
    apply pass), so it should be a stored table rather than a parse of text.
    """
    spark = typed.sparkSession
    features, audit, state = build_features(typed)
    paths = {"features": f"{out_dir}/features", "audit": f"{out_dir}/step_audit"}
    features.write.parquet(paths["features"])
    spark.createDataFrame(audit_rows(audit, state), AUDIT_SCHEMA).coalesce(1).write.parquet(paths["audit"])
    return paths


def _feature_run(spark: SparkSession, base_dir: str) -> dict[str, str]:
    typed = TR.staged_typed_trips(spark, base_dir, "feature_table")
    return run_feature_job(typed, new_run_dir(spark, "feature_table"))


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_feature_run(spark, base_dir)["features"])


def step_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(_feature_run(spark, base_dir)["audit"])


def feature_table_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    features = feature_table(spark, base_dir)
    return S.describe(features, features.columns)


# ---------------------------------------------------------------- stored state

def _small_state_rows(state: dict) -> list[tuple]:
    """Indicator levels and scaler parameters: as few as the indicator columns."""
    rows = []
    for c in ONEHOT:
        rows += [(c, "onehot_level", "null" if v is None else v, None) for v in state["levels"][c]]
    for c in STANDARDISED:
        mean, std = state["stats"][c]
        rows += [(c, "mean", None, mean), (c, "std", None, std)]
    return rows


def state_table(spark: SparkSession, state: dict) -> DataFrame:
    """The fitted state as one table of (column_name, kind, level, number).

    Code rows come straight from the distributed code lookup, so a coded
    column with many values never passes through the driver.
    """
    code = f"{CODED}_vc_ordinal"
    codes = state["codes"].select(
        F.lit(CODED).alias("column_name"),
        F.lit("frequency_code").alias("kind"),
        F.col("_tf_key").cast("string").alias("level"),
        F.col(code).cast("double").alias("number"),
    )
    return spark.createDataFrame(_small_state_rows(state), STATE_SCHEMA).unionByName(codes)


def write_state(typed: DataFrame, path: str) -> str:
    state_table(typed.sparkSession, fit_state(typed)).write.parquet(path)
    return path


def read_state(spark: SparkSession, path: str) -> tuple[dict, DataFrame, dict]:
    """Levels, code lookup and scaler parameters from a stored state table.

    Levels and scaler parameters are few and read on the driver; the code
    lookup stays a DataFrame and is broadcast only if its size allows.
    """
    table = spark.read.parquet(path)
    rows = table.where(F.col("kind") != "frequency_code").collect()
    levels = {c: sorted(
        [None if r["level"] == "null" else r["level"] for r in rows if r["column_name"] == c and r["kind"] == "onehot_level"],
        key=lambda v: _level_name(c, v),
    ) for c in ONEHOT}
    codes, _ = materialize(table.where(F.col("kind") == "frequency_code").select(
        F.col("level").alias("_tf_key"), F.col("number").cast("bigint").alias(f"{CODED}_vc_ordinal")
    ))
    stats = {}
    for c in STANDARDISED:
        get = {r["kind"]: r["number"] for r in rows if r["column_name"] == c}
        stats[c] = (get.get("mean"), get.get("std"))
    return levels, codes, stats


def _split(spark, base_dir):
    typed = TR.staged_typed_trips(spark, base_dir, "feature_state")
    cutoff = F.expr(CUTOFF)
    return typed.where(F.col("ingest_ts") < cutoff), typed.where(F.col("ingest_ts") >= cutoff)


def fit_feature_state(spark: SparkSession, base_dir: str) -> DataFrame:
    before, _ = _split(spark, base_dir)
    path = write_state(before, new_run_dir(spark, "feature_state") + "/state")
    return spark.read.parquet(path)


def apply_feature_state(spark: SparkSession, base_dir: str) -> DataFrame:
    before, after = _split(spark, base_dir)
    run = new_run_dir(spark, "feature_state")
    path = write_state(before, run + "/state")
    levels, codes, stats = read_state(spark, path)
    out = apply_state(after, levels, codes, stats, read_back=True)
    out.write.parquet(run + "/features")
    return spark.read.parquet(run + "/features")


# ---------------------------------------------------------------- state drift

DRIFT_KEY = ("column_name", "kind", "level")


def state_drift(stored: DataFrame, refit: DataFrame) -> DataFrame:
    """Row-by-row comparison of two feature-state tables.

    Rows are matched on (column_name, kind, level), a null level matching a
    null level. ``change`` is 'added' for a row only the refit has (a new
    indicator column or a newly coded value), 'removed' for one only the
    stored state has, 'changed' where the numbers differ and 'unchanged'
    otherwise; ``difference`` is refit minus stored. Both tables are joined
    with one shuffle on the key, so a coded column with many values is fine.
    """
    s = stored.select(*DRIFT_KEY, F.col("number").alias("stored"), F.lit(True).alias("_tf_in_stored"))
    r = refit.select(
        *[F.col(k).alias(f"_tf_r_{k}") for k in DRIFT_KEY],
        F.col("number").alias("refit"),
        F.lit(True).alias("_tf_in_refit"),
    )
    cond = None
    for k in DRIFT_KEY:
        eq = F.col(k).eqNullSafe(F.col(f"_tf_r_{k}"))
        cond = eq if cond is None else cond & eq
    joined = s.join(r, cond, "full_outer")
    change = (
        F.when(F.col("_tf_in_stored").isNull(), F.lit("added"))
        .when(F.col("_tf_in_refit").isNull(), F.lit("removed"))
        .when(F.col("stored").eqNullSafe(F.col("refit")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        *[F.coalesce(F.col(k), F.col(f"_tf_r_{k}")).alias(k) for k in DRIFT_KEY],
        "stored",
        "refit",
        (F.col("refit") - F.col("stored")).alias("difference"),
        change.alias("change"),
    )


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the feature state fitted before the cutoff differs from a refit after it.

    The stored state is written exactly as ``fit_feature_state`` writes it;
    the refit uses the same fitting on the newer trips. The report tells
    which indicator columns and borough codes a refit would add, drop or
    renumber, and how far the scaler mean and deviation moved.
    """
    before, after = _split(spark, base_dir)
    run = new_run_dir(spark, "feature_drift")
    stored = spark.read.parquet(write_state(before, run + "/state"))
    refit = spark.read.parquet(write_state(after, run + "/refit"))
    return state_drift(stored, refit)


# ---------------------------------------------------------------- training and held-out rows

TRAIN_SHARE = 0.8
SPLIT_SEED = 42


def split_features(current: DataFrame, out_dir: str) -> dict[str, str]:
    """Write features of training and held-out trips, fitted on the training trips alone.

    A trip's side depends on the seed and its trip_id only. Held-out trips whose
    borough has no code are dropped; a category that training lacks has 0 in
    every indicator.
    """
    train = uniform(SPLIT_SEED, "trip_id") < TRAIN_SHARE
    state = fit_state(current.where(train))
    paths = {}
    for split, side in (("train", train), ("holdout", ~train)):
        rows = apply_state(current.where(side), state["levels"], state["codes"], state["stats"]).drop("file_id")
        paths[split] = f"{out_dir}/{split}"
        rows.select("trip_id", F.lit(split).alias("split"), *rows.columns[1:]).write.parquet(paths[split])
    return paths


def train_holdout_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the current trips with a borough, on both sides of the split."""
    run = new_run_dir(spark, "train_holdout_features")
    newest = latest_versions(TR.typed_trips(spark, base_dir), count_versions=False)
    newest.where(F.col(CODED).isNotNull()).write.parquet(run + "/current")
    paths = split_features(spark.read.parquet(run + "/current"), run)
    return spark.read.parquet(paths["train"]).unionByName(spark.read.parquet(paths["holdout"]))
