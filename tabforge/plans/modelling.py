"""From typed trips to a model: filled gaps, checks of the features, a fare model."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import encode as E
from tabforge.operators import impute as I
from tabforge.operators.correlation import correlations
from tabforge.operators.encoder_scores import encoder_scores
from tabforge.operators.quantiles import quantiles
from tabforge.plans import features
from tabforge.plans import trips as TR
from tabforge.plans.deliveries import attach_zones, latest_versions
from tabforge.runtime import new_run_dir, stored
from tabforge.sources.trips import read_taxi_zones

UNKNOWN = "unknown"


# ---------------------------------------------------------------- gaps

def fill_trips(typed: DataFrame, zones: DataFrame) -> DataFrame:
    """Typed trips without gaps, and in ``filled`` the names of the columns that had one.

    Measures take their median, passengers the most frequent count, boroughs that of
    the trip's zone and other categories 'unknown'. Times stay as they are, and so
    does a column without any value to learn from. ``typed`` is read several times.
    """
    learnt = {**I.medians(typed, TR.MEASURES), "passengers": I.most_frequent(typed, "passengers")}
    types = dict(typed.dtypes)
    values = {c: F.coalesce(F.col(c), F.lit(v).cast(types[c])) for c, v in learnt.items()}
    values |= {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in TR.CATEGORIES}
    for side in ("pickup", "dropoff"):
        borough = F.nullif(F.col(f"{side}_borough"), F.lit(UNKNOWN))
        values[f"{side}_borough"] = F.coalesce(borough, F.col(f"{side}_zone_borough"), F.lit(UNKNOWN))
    return I.fill(attach_zones(typed, zones), values).select(*typed.columns, "filled")


def fill_missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_trips(TR.staged_typed_trips(spark, base_dir, "fill_missing_values"), read_taxi_zones(spark, base_dir))


# ---------------------------------------------------------------- checks of the features

def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of every pair of features, to find those that repeat each other."""
    return correlations(features.feature_table(spark, base_dir).drop("trip_id", "file_id"))


def compare_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of later fares under each encoding of each category, beside the choice by distinct count."""
    typed = TR.staged_typed_trips(spark, base_dir, "compare_encodings")
    train = F.col("ingest_ts") < F.expr(features.CUTOFF)
    scores = encoder_scores(typed.where("fare IS NOT NULL"), TR.CATEGORIES, "fare", train)
    categories = typed.select(*TR.CATEGORIES)
    chosen = [F.lit(f"{c} {encoding}") for encoder, encoding in (("onehot", "onehot"), ("ordinal", "sorted"))
              for c in E.columns_for(categories, encoder)]
    return scores.withColumn("by_rule", F.concat_ws(" ", "column_name", "encoding").isin(chosen))


# ---------------------------------------------------------------- fare model

# Training trips whose fare lies in the outer shares are refunds and slips of the pen.
TRIMMED = 0.01

# A category's value gets a weight of its own if this share of the training trips has it.
MIN_SHARE = 0.01

_MINUTES = ("(datediff(dropoff, pickup) * 1440.0 + (hour(dropoff) - hour(pickup)) * 60 "
            "+ minute(dropoff) - minute(pickup))")


def _number_sql(name: str, value: str, limits: dict) -> dict[str, str]:
    """Features of a number: held within its usual range, with a bend at each quartile, and whether it is missing."""
    low, *bends, high = (limits[("nearest", q)] or 0.0 for q in (TRIMMED, 0.25, 0.5, 0.75, 1 - TRIMMED))
    held = f"least(greatest(coalesce({value}, {bends[1]!r}D), {low!r}D), {high!r}D)"
    return {name: held, f"{name}_missing": f"double({value} IS NULL)",
            **{f"{name}_bend{i}": f"greatest({held} - {bend!r}D, 0D)" for i, bend in enumerate(bends)}}


def _frequent(trips: DataFrame, column: str, rows: int) -> list[str]:
    """Values that at least ``MIN_SHARE`` of the rows have, so at most a hundred."""
    counts = trips.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") >= MIN_SHARE * rows)
    return sorted(r[0] for r in counts.collect()) or [UNKNOWN]


def fit_fare_model(trips: DataFrame) -> PipelineModel:
    """A linear model of the fare from what is known of a trip without its money columns.

    Distance and duration are held within their usual range, so a slipped decimal point
    cannot carry a prediction away. The encoding of the features is part of the model.
    The fit is a single solve, so a rerun gives the same weights up to rounding.
    """
    numbers = trips.select("fare", "distance", F.expr(_MINUTES).alias("minutes"))
    shares = (TRIMMED, 0.25, 0.5, 0.75, 1 - TRIMMED)
    limits = quantiles(numbers, ["fare", "distance", "minutes"], nearest=shares)
    rows = limits["fare"]["n"]
    if not rows:
        raise ValueError("there is no training trip with a fare")
    usual = trips.where(F.col("fare").between(limits["fare"][("nearest", TRIMMED)], limits["fare"][("nearest", 1 - TRIMMED)]))
    sql = {**_number_sql("miles", "distance", limits["distance"]), **_number_sql("minutes", _MINUTES, limits["minutes"]),
           "riders": "double(coalesce(passengers, 1))"}
    select = ", ".join(f"{expression} AS {name}" for name, expression in sql.items())
    codes, flags = ([f"{c}_{kind}" for c in TR.CATEGORIES] for kind in ("code", "flags"))
    labels = [StringIndexerModel.from_labels(_frequent(trips, c, rows), c, code, handleInvalid="keep")
              for c, code in zip(TR.CATEGORIES, codes)]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT trip_id, fare, {', '.join(TR.CATEGORIES)}, {select} FROM __THIS__"),
        *labels,
        OneHotEncoder(inputCols=codes, outputCols=flags),
        VectorAssembler(inputCols=[*sql, *flags], outputCol="features"),
        LinearRegression(labelCol="fare", predictionCol="predicted_fare", solver="normal", regParam=0.01),
    ]).fit(usual)


def score_fares(trips: DataFrame, path: str) -> DataFrame:
    """``(trip_id, fare, predicted_fare)`` by the model stored at ``path``; every trip gets a prediction."""
    return PipelineModel.load(path).transform(trips).select("trip_id", "fare", "predicted_fare")


def train_fare_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the fare model on trips before the cutoff, store it, and score the later ones with it."""
    current = stored(latest_versions(TR.typed_trips(spark, base_dir), count_versions=False), "train_fare_model")
    cutoff = F.expr(features.CUTOFF)
    path = new_run_dir(spark, "train_fare_model") + "/model"
    fit_fare_model(current.where(F.col("ingest_ts") < cutoff)).save(path)
    return score_fares(current.where(F.col("ingest_ts") >= cutoff), path)
