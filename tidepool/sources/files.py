"""File readers with explicit schemas: lines, delimited text (strict or lenient) and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path`` (column ``value``)."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """New lines of files arriving in the folder ``path``, as a stream (column ``value``)."""
    return spark.readStream.text(path)


# Stands for an unquoted empty field while reading, so that only such a field is null and "" is text.
_ABSENT = "\0"


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",",
                   header: bool = False, encoding: str = "UTF-8") -> DataFrame:
    """Typed delimited text; a malformed field fails the job."""
    return (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("encoding", encoding).option("nullValue", _ABSENT)
            .option("mode", "FAILFAST").csv(path))


def read_delimited_lenient(spark: SparkSession, path: str, schema: str, sep: str = ",",
                           header: bool = False, drop_malformed: bool = False,
                           encoding: str = "UTF-8") -> DataFrame:
    """Typed delimited text that nulls unparseable fields (or drops the row) instead of failing."""
    mode = "DROPMALFORMED" if drop_malformed else "PERMISSIVE"
    return (spark.read.schema(schema).option("sep", sep).option("header", str(header).lower())
            .option("encoding", encoding).option("nullValue", _ABSENT)
            .option("mode", mode).csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: str,
                    timestamp_format: str | None = None) -> DataFrame:
    """JSON lines with a declared schema (never inferred)."""
    reader = spark.read.schema(schema)
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format)
    return reader.json(path)
