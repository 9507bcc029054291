"""Rows of a stream kept in a folder by the value of one column, so that a later batch can look back
at just the values it touches.

A micro-batch writes ``<column>=<value>/batch=<id>``. When it is replayed after a failure it replaces
exactly these folders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.session import path_exists


def add_batch(rows: DataFrame, root: str, by: str, batch_id: int) -> None:
    """Store one micro-batch's rows, divided by the column ``by``."""
    (rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by, "batch").parquet(root))


def read_values(spark: SparkSession, root: str, schema: StructType | str, by: str, values: Iterable, before: int) -> DataFrame:
    """Rows that batches up to, but not including, ``before`` stored under the given values.

    Only the folders of these values are listed. ``schema`` names all columns, ``by`` and ``batch`` included.
    """
    folders = [f for f in (f"{root}/{by}={v}" for v in sorted(values)) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders).where(F.col("batch") < before)
