"""Writing documents to a collection (MongoDB connector) or to a keyed Parquet collection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.sinks.keyed import merge_keyed


def write_collection(df: DataFrame, uri: str, database: str, collection: str,
                     drop_id: bool = False) -> None:
    """Append documents; with ``drop_id`` the store assigns new ids (copies can then pile up)."""
    out = df.drop("_id") if drop_id else df
    (out.write.format("mongodb").mode("append").option("connection.uri", uri)
     .option("database", database).option("collection", collection).save())


def upsert_documents(df: DataFrame, root: str) -> list[int]:
    """Insert or replace ``(doc_id, poll_ts, body)`` documents in a keyed Parquet collection."""
    return merge_keyed(df.sparkSession, root, df.select("doc_id", "poll_ts", "body"), ["doc_id"],
                       ["poll_ts"])


def body_without_id(body_col: str = "body"):
    """The document text with its top-level ``_id`` field removed (for inserting copies)."""
    return F.regexp_replace(F.col(body_col), r'^\{\s*"_id"\s*:\s*(\{[^{}]*\}|"[^"]*")\s*,?\s*', "{")
