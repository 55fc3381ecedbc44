"""Session-level helpers: where jobs write, and how fitted state is materialised."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup, in bytes of its values, that is broadcast or ranked by one
# task. Larger ones are joined with a shuffle and ranked in ranges instead.
BROADCAST_BYTES = 32 << 20

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder, shared by all machines, below which jobs write their tables.

    It is the one given to ``SparkContext.setCheckpointDir`` or named in
    ``spark.checkpoint.dir``. A local session without either gets a temporary
    folder; on a cluster that would lose data, so there it is an error.
    """
    context = spark.sparkContext._jsc.sc()
    if not context.getCheckpointDir().isDefined():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and context.isLocal():
            root = tempfile.mkdtemp(prefix="tabforge-")
        if not root:
            raise ValueError(
                "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
            )
        spark.sparkContext.setCheckpointDir(root)
    return context.getCheckpointDir().get().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    return checkpoint_root(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tabforge/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a folder of its own and read back, for jobs that pass over it several times."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _width(field: T.StructField) -> Column:
    """Bytes that a column's value takes, nearly."""
    column = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, _FIXED_WIDTH):
        return F.lit(16)
    text = column if isinstance(field.dataType, T.StringType) else F.to_json(F.struct(column))
    return F.coalesce(F.octet_length(text), F.lit(0)) + 16


def materialize(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Cut the lineage of a fitted lookup and report whether it is small.

    The lookup is checkpointed to the shared folder and its size added up from
    there, so its rows never leave Spark and keep their exact values. It is
    small if its values take at most ``max_bytes``.
    """
    ensure_checkpoint_dir(df.sparkSession)
    table = df.checkpoint()
    widths = [_width(f) for f in table.schema.fields]
    size = table.agg(F.sum(sum(widths[1:], widths[0]))).first()[0]
    return table, (size or 0) <= max_bytes


def join_lookup(
    df: DataFrame, lookup: DataFrame, on, how: str = "inner", max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Join a many-to-one lookup (fitted state) onto a large table.

    The lookup is materialised first; a small one is broadcast, so the large
    side is never shuffled and a hot key cannot skew a reducer. A large one
    falls back to a shuffle join, where adaptive execution splits skewed keys.
    """
    table, small = materialize(lookup, max_bytes)
    return df.join(F.broadcast(table) if small else table, on=on, how=how)
