"""Column profiles: counts, extremes, word and character-length statistics.

Word and length medians are exact, read from histograms of the (integer)
measures, so no column is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.parsing import quote
from tabforge.functions.text import char_length, plain_text, word_count
from tabforge.operators import quantiles as Q
from tabforge.operators.stats import n_unique_map
from tabforge.runtime import materialize, stored

# Columns whose counts and extremes are taken in one aggregation; wider ones are not compiled.
AGGREGATED_COLUMNS = 25


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _measures(df: DataFrame, columns: Sequence[str]) -> tuple[dict, dict]:
    """Statistics of the word counts and lengths of each column's texts, and their medians.

    Each cell becomes one row of three small integers (column, words, length).
    How often each occurs is counted before the shuffle and stored; every
    statistic is read from there.
    """
    cells = F.array(*(
        F.struct(F.lit(i).alias("column"), word_count(F.col(quote(c)).cast("string")).alias("w"),
                 char_length(F.col(quote(c)).cast("string")).alias("l"))
        for i, c in enumerate(columns)))
    counted = df.select(F.inline(cells)).where("w IS NOT NULL").groupBy("column", "w", "l").agg(F.count(F.lit(1)).alias("cnt"))
    hist, _ = materialize(counted)
    of = lambda m: (F.sum(F.col(m) * F.col("cnt")).alias(f"{m}sum"), F.min(m).alias(f"{m}min"), F.max(m).alias(f"{m}max"))
    row = {f"{m}{name}{i}": None for i in range(len(columns)) for m in "wl" for name in ("sum", "min", "max", "mean")}
    for r in hist.groupBy("column").agg(F.sum("cnt").alias("n"), *of("w"), *of("l")).collect():
        for m in "wl":
            row |= {f"{m}{name}{r.column}": r[m + name] for name in ("sum", "min", "max")}
            row[f"{m}mean{r.column}"] = r[f"{m}sum"] / r.n
    named = F.array(*(F.struct(F.concat(F.lit(m), F.col("column")).alias("column_name"),
                               F.col(m).cast("double").alias("value"), "cnt") for m in "wl"))
    names = [f"{m}{i}" for i in range(len(columns)) for m in "wl"]
    medians = Q.quantiles_of_histogram(hist.select(F.inline(named)), names, linear=(0.5,))
    return row, {name: found[("linear", 0.5)] for name, found in medians.items()}


def _int(v):
    return None if v is None else int(v)


def word_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, words, words_min, words_mean, words_max, words_median)``."""
    row, med = _measures(df, columns)
    rows = [
        (c, _int(row[f"wsum{i}"]), _int(row[f"wmin{i}"]), row[f"wmean{i}"], _int(row[f"wmax{i}"]), med[f"w{i}"])
        for i, c in enumerate(columns)
    ]
    return df.sparkSession.createDataFrame(
        rows,
        "column_name string, words bigint, words_min bigint, words_mean double, words_max bigint, words_median double",
    )


def length_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, len_max, len_min, len_mean, len_median)`` in code points."""
    row, med = _measures(df, columns)
    rows = [
        (c, _int(row[f"lmax{i}"]), _int(row[f"lmin{i}"]), row[f"lmean{i}"], med[f"l{i}"])
        for i, c in enumerate(columns)
    ]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, len_max bigint, len_min bigint, len_mean double, len_median double"
    )


TEXT_PROFILE_SCHEMA = (
    "rank int, DTYPES string, FEATURES string, COUNT bigint, NUNIQUES bigint, NULLS bigint, "
    "TOP string, BOTTOM string, WORDS bigint, WORDS_min bigint, WORDS_mean double, WORDS_max bigint, "
    "WORDS_median double, LEN_max bigint, LEN_min bigint, LEN_mean double, LEN_median double"
)


def _ends(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[int, int, str, str]]:
    """All and non-null rows of each column, and the texts of its greatest and least value in its own order."""
    found = {}
    for at in range(0, len(columns), AGGREGATED_COLUMNS):
        part = columns[at:at + AGGREGATED_COLUMNS]
        ends = [f(quote(c)).alias(f"{f.__name__}{i}") for i, c in enumerate(part) for f in (F.max, F.min)]
        totals = df.agg(F.count(F.lit(1)).alias("rows"), *(F.count(quote(c)).alias(f"n{i}") for i, c in enumerate(part)), *ends)
        texts = [plain_text(F.col(f.name), f.dataType).alias(f.name) for f in totals.schema.fields[1 + len(part):]]
        row = totals.select("rows", *(f"n{i}" for i in range(len(part))), *texts).first()
        found |= {c: (row.rows, row[f"n{i}"], row[f"max{i}"], row[f"min{i}"]) for i, c in enumerate(part)}
    return found


def text_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column (default: all), ranked by distinct count (ties by position).

    COUNT non-null, NUNIQUES distinct with null counted, NULLS, TOP and BOTTOM
    the greatest and least value in the column's own order, then word and length
    statistics over the texts of the non-null values; see ``plain_text``.

    Counts and extremes come from a plain aggregation; only the distinct count
    moves values. Texts of columns of other types are written once to the run's folder.
    """
    columns = list(columns) if columns is not None else df.columns
    texts = df.select(*[plain_text(F.col(quote(c)), df.schema[c].dataType).alias(c) for c in columns])
    if set(columns) - set(string_columns(df)):
        texts = stored(texts, "profile")
    row, med = _measures(texts, columns)
    ends, distinct = _ends(df, columns), n_unique_map(texts, columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    recs = []
    for i, c in enumerate(columns):
        rows, n, top, bottom = ends[c]
        recs.append([
            None, types[c], c, n, distinct[c], rows - n, top, bottom,
            _int(row[f"wsum{i}"]), _int(row[f"wmin{i}"]), row[f"wmean{i}"], _int(row[f"wmax{i}"]), med[f"w{i}"],
            _int(row[f"lmax{i}"]), _int(row[f"lmin{i}"]), row[f"lmean{i}"], med[f"l{i}"],
        ])
    order = sorted(range(len(columns)), key=lambda i: (recs[i][4], i))
    for rank, i in enumerate(order, start=1):
        recs[i][0] = rank
    return df.sparkSession.createDataFrame([tuple(recs[i]) for i in order], TEXT_PROFILE_SCHEMA)
