"""Small literal tables (dimensions, fixtures) built on the driver and shipped with the plan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def inline_table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A table from literal rows with an explicit DDL schema (never inferred)."""
    return spark.createDataFrame(list(rows), schema)
