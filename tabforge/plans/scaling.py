"""Scaler jobs and the statistics reports of transformed column sets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import scale as N
from tabforge.operators import stats as S
from tabforge.operators.columns import FLOAT_TYPES, columns_of_type
from tabforge.plans import encoding
from tabforge.plans import trips as TR

APPENDED = ("fare", "tolls")
KEEP = ("trip_id", "ingest_ts", "fare", "tolls")


def _typed(spark, base_dir):
    return TR.typed_trips(spark, base_dir)


def scale_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    out = N.scale_standard(_typed(spark, base_dir).select(*KEEP), APPENDED, ddof=1)
    return out


def scale_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.scale_minmax(_typed(spark, base_dir).select(*KEEP), APPENDED, zero="nan")


def scale_maxabs(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.scale_maxabs(_typed(spark, base_dir).select(*KEEP), APPENDED, zero="nan")


def scale_robust(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.scale_robust(_typed(spark, base_dir).select(*KEEP), APPENDED, quartiles="nearest", zero="nan")


def scale_robust_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _typed(spark, base_dir).select("trip_id", "ingest_ts", "fare")
    return N.scale_robust_approx(df, ["fare"], zero="nan")


def _floats(df: DataFrame) -> list[str]:
    return columns_of_type(df, FLOAT_TYPES)


def scale_standard_all(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _typed(spark, base_dir)
    return N.scale_standard(df, _floats(df), ddof=0, zero="one", in_place=True)


def scale_minmax_all(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _typed(spark, base_dir)
    return N.scale_minmax(df, _floats(df), zero="one", in_place=True)


def scale_robust_all(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _typed(spark, base_dir)
    return N.scale_robust(df, _floats(df), quartiles="linear", zero="one", in_place=True)


def scale_maxabs_all(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _typed(spark, base_dir)
    return N.scale_maxabs(df, _floats(df), zero="one", in_place=True)


def transform_report_standard(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.describe(scale_standard_all(spark, base_dir))


def transform_report_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.describe(scale_minmax_all(spark, base_dir))


def transform_report_robust(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.describe(scale_robust_all(spark, base_dir))


def transform_report_maxabs(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.describe(scale_maxabs_all(spark, base_dir))


def transform_report_ordinal(spark: SparkSession, base_dir: str) -> DataFrame:
    codes = encoding.ordinal_sorted(spark, base_dir).drop("trip_id")
    return S.describe(codes, codes.columns)


def transform_report_onehot(spark: SparkSession, base_dir: str) -> DataFrame:
    ind = encoding.onehot_sorted(spark, base_dir).drop("trip_id")
    return S.describe(ind, ind.columns)


# Fit of the appended copy, fit of the in-place version, and what the former
# makes of a zero scale.
SCALERS = {
    "standard": (N.fit_standard, partial(N.fit_standard, ddof=0), "undefined"),
    "minmax": (N.fit_minmax, N.fit_minmax, "nan"),
    "maxabs": (N.fit_maxabs, N.fit_maxabs, "nan"),
    "robust": (N.fit_robust, partial(N.fit_robust, quartiles="linear"), "nan"),
}
TOLERANCE = 1e-9


def scaler_differences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each scaler's appended copy lies from its in-place version, by column.

    ``not_finite`` counts values for which either is NaN or infinite;
    ``max_abs_diff`` is over the others, where rounding counts as no difference.
    """
    cells = []
    for name, (fit, fit_in_place, zero) in SCALERS.items():
        a, b = fit(df, columns), fit_in_place(df, columns)
        cells += [F.struct(
            F.lit(name).alias("scaler"), F.lit(c).alias("column_name"), F.col(c).isNotNull().alias("known"),
            N.scaled(c, *a[c], zero=zero).alias("a"), N.scaled(c, *b[c], zero="one").alias("b")) for c in columns]
    rows = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    finite = F.coalesce((F.abs("a") < float("inf")) & (F.abs("b") < float("inf")), F.lit(False))
    apart = F.abs(F.col("a") - F.col("b"))
    apart = F.when(apart > TOLERANCE * F.greatest(F.lit(1.0), F.abs("b")), apart).otherwise(0.0)
    found = {(r["scaler"], r["column_name"]): r for r in rows.groupBy("scaler", "column_name").agg(
        F.count_if("known").alias("rows"), F.count_if(F.col("known") & ~finite).alias("not_finite"),
        F.max(F.when(F.col("known") & finite, apart)).alias("max_abs_diff")).collect()}
    report = []
    for key in ((name, c) for name in SCALERS for c in columns):
        n, odd, most = found[key][2:] if key in found else (0, 0, None)
        report.append((*key, n, odd, most, odd == 0 and not most))
    return df.sparkSession.createDataFrame(
        report, "scaler string, column_name string, rows bigint, not_finite bigint, max_abs_diff double, agree boolean")


def compare_scalers(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaler_differences(TR.staged_typed_trips(spark, base_dir, "compare_scalers").select(*TR.MEASURES), TR.MEASURES)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over a ``taxi_trips`` view; the tests compare each with
# the job of the same name.

def _guarded(expr: str, scale: str) -> str:
    return f"({expr}) / (CASE WHEN {scale} = 0 THEN 1 ELSE {scale} END)"


SCALE_MINMAX_ALL_SQL = f"WITH typed AS ({TR.TYPED_TRIPS_SQL}) SELECT " + ", ".join(
    _guarded(f"{c} - min({c}) OVER ()", f"(max({c}) OVER () - min({c}) OVER ())") + f" AS {c}"
    for c in TR.MEASURES
) + " FROM typed"

SCALE_STANDARD_ALL_SQL = f"WITH typed AS ({TR.TYPED_TRIPS_SQL}) SELECT " + ", ".join(
    _guarded(f"{c} - avg({c}) OVER ()", f"stddev_pop({c}) OVER ()") + f" AS {c}"
    for c in TR.MEASURES
) + " FROM typed"

SCALE_MAXABS_ALL_SQL = f"WITH typed AS ({TR.TYPED_TRIPS_SQL}) SELECT " + ", ".join(
    _guarded(f"{c}", f"max(abs({c})) OVER ()") + f" AS {c}"
    for c in TR.MEASURES
) + " FROM typed"
