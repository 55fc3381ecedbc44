"""The SQL-style training-set job.

Typed projection with second-precision timestamps (the registered SQL
function), frequency codes for both zones and both boroughs fitted on all
rows, color and payment indicators without the named baselines, then an 80%
sample of whole delivery files with seed 42. The set is written and read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import encode as E
from tabforge.operators import sample as M
from tabforge.plans import trips as TR
from tabforge.plans.encoding import SQL_CODED, frequency_codes_multi
from tabforge.plans.typed import typed_projection_of
from tabforge.runtime import new_run_dir
from tabforge.sources.trips import read_raw_trips

BASELINES = ("green_onehot", "cash_onehot")


def training_set(proj: DataFrame, fraction: float = 0.8, seed: int = 42) -> DataFrame:
    # Codes and indicator levels are both fitted on all input rows.
    named = ["color", "payment"]
    levels = E.levels_of(proj.where(F.col("color").isNotNull() & F.col("payment").isNotNull()), named)
    coded = frequency_codes_multi(proj, SQL_CODED)
    encoded = E.onehot_named(coded, named, drop_names=BASELINES, levels=levels)
    indicators = [c for c in encoded.columns if c not in coded.columns]
    sampled = M.sample_blocks(encoded, fraction, seed, "file_id")
    return sampled.select(
        "pickup", "dropoff", "passengers", *TR.MEASURES,
        *[f"{c}_enc" for c in SQL_CODED], *indicators,
    )


def training_set_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    run = new_run_dir(spark, "training_set")
    # The projection is read by the code fit, the level scan and the final
    # pass; store it once instead of parsing the text three times.
    typed_projection_of(read_raw_trips(spark, base_dir), keep=("file_id",)).write.parquet(run + "/projection")
    proj = spark.read.parquet(run + "/projection")
    training_set(proj).write.parquet(run + "/training_set")
    return spark.read.parquet(run + "/training_set")
