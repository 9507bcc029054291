"""SQL over DataFrames: name inputs as views, query them, declare tables and insert into them.

Views work the same over batch and streaming DataFrames (a query over a streaming view is itself
streaming), so a job can move between SQL text and DataFrame calls freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_on(spark: SparkSession, views: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each DataFrame as a temporary view under its name, then run ``query``."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def declare_table(spark: SparkSession, name: str, schema_ddl: str, fmt: str, location: str,
                  options: dict[str, str] | None = None) -> None:
    """Declare an external table over files at ``location`` (no data is read or written)."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {fmt}{opts} "
              f"LOCATION '{location}'")


def insert_into(spark: SparkSession, name: str, query: str, overwrite: bool = False) -> None:
    """Fill a declared table from a query or a VALUES list."""
    verb = "INSERT OVERWRITE TABLE" if overwrite else "INSERT INTO"
    spark.sql(f"{verb} {name} {query}")
