"""Documents to packed training sequences, in stages that each write their result.

A stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps, or
for the last one the packed pieces. Between stages the documents are written as
Parquet to the shared folder and read again, so a lost machine costs at most
one stage's work. Stages decide by row, not by id: ids can be null or repeated.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import decontamination, language, packing, secret_scan, simhash
from tabforge.llm.documents import read_documents, read_table
from tabforge.llm.token_ids import tokenizer_path
from tabforge.runtime import join_lookup, new_run_dir

# Share of the likelihood that the best language must have.
MIN_LANGUAGE_SCORE = 0.5

# Documents that Spark hands to a Python worker at once.
BATCH_DOCUMENTS = 1000

# Column with a number of each row's own.
ROW = "corpus_row"


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """The stage with at most ``BATCH_DOCUMENTS`` whole texts at once in a Python worker."""

    @functools.wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        size = "spark.sql.execution.arrow.maxRecordsPerBatch"
        spark.conf.set(size, min(int(spark.conf.get(size)) or BATCH_DOCUMENTS, BATCH_DOCUMENTS))
        return stage(spark, docs, base_dir)

    return bounded


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with ``ROW``; those that lack it are written first, so that a rerun gives the same numbers."""
    if ROW in docs.columns:
        return docs
    path = new_run_dir(docs.sparkSession, "rows")
    docs.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def without_rows(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose ``ROW`` is not in ``found``; whole texts are shuffled only if it is large."""
    return join_lookup(docs, found.select(ROW).distinct(), ROW, "left_anti")


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents written in one of the languages that the corpus's labels name.

    Texts without letters and texts between languages go. ``lang`` stays as it is.
    """
    found = language.predict_column(language.fit(docs), F.col("text"))
    clear = (found["lang"] != language.UNDETERMINED) & (found["score"] >= MIN_LANGUAGE_SCORE)
    return docs.filter(clear)


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Of rows that repeat this id the first stays; rows without an id come last.
    """
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, key=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW)
    first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order).alias("first"))
    copies = groups.join(first.select(F.col("first")[ROW].alias(ROW)), ROW, "left_anti")
    return without_rows(rows, copies).select(docs.columns)


@in_small_batches
def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = numbered(docs)
    leaks = decontamination.find_contamination(rows, read_table(spark, base_dir, "benchmark"), key=ROW)
    return without_rows(rows, leaks).select(docs.columns)


@in_small_batches
def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    clean = docs.withColumn("text", secret_scan.redacted_column("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' token ids as pieces of full training sequences."""
    return packing.pack_texts(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_copies),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    rows = read_documents(spark, base_dir).withColumn(ROW, F.monotonically_increasing_id())
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, rows, base_dir).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
