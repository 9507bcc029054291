"""Loading the project's Parquet tables from a folder passed by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of files (new files in the folder arrive as new input)."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The file stream source lists its input by glob, which also accepts a single-file table.
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")
