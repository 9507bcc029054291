"""File sinks. Every writer goes through Spark's committer, so a failed job leaves no output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_text(df: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """One line per row of a single string column."""
    if len(df.columns) != 1:
        raise ValueError("write_text needs exactly one string column")
    df.write.mode(mode).text(out_dir)


def write_formatted_text(df: DataFrame, out_dir: str, formatter: Column,
                         mode: str = "overwrite") -> None:
    """Format each row with ``formatter`` (a string Column expression), then write the lines."""
    df.select(formatter.alias("value")).write.mode(mode).text(out_dir)


def write_delimited(df: DataFrame, out_dir: str, sep: str = ",", header: bool = False,
                    line_sep: str = "\n", mode: str = "overwrite") -> None:
    """Delimited text with the chosen field and line separators.

    Spaces and tabs at a field's edges are kept, and an empty text is quoted, so that it differs
    from null.
    """
    (df.write.mode(mode).option("sep", sep).option("header", str(header).lower())
     .option("lineSep", line_sep).option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(out_dir))


def write_json_lines(df: DataFrame, out_dir: str, keep_null_fields: bool = True,
                     mode: str = "overwrite") -> None:
    """JSON lines; null fields are written as JSON null unless ``keep_null_fields`` is off."""
    (df.write.mode(mode).option("ignoreNullFields", str(not keep_null_fields).lower())
     .json(out_dir))
