"""Tables that grow by whole parts.

A part is a folder of Spark's partitioned layout, such as ``batch=7``. It is
written beside the table and moved into place when it is complete, so readers
see all of it or nothing. No part is ever changed afterwards; a run that was
stopped goes on with new ones. One run at a time may write to a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parts(rows: DataFrame, path: str, *by: str) -> None:
    """Add the parts that ``rows`` have in the columns ``by``; others stay as they are."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*by).parquet(path)


def read_parts(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The table at ``path``; empty before its first part."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
