"""Document collections: a whole-collection read, and repeated polls turned into changes.

Reading from MongoDB needs its Spark connector on the classpath (``format("mongodb")``); the
transforms below work on any DataFrame of ``(doc_id, poll_ts, body)`` snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_collection(spark: SparkSession, uri: str, database: str, collection: str) -> DataFrame:
    """One full read of a collection, each document as JSON text with its ``_id``."""
    df = (spark.read.format("mongodb").option("connection.uri", uri)
          .option("database", database).option("collection", collection).load())
    return df.select(F.col("_id").cast("string").alias("doc_id"),
                     F.to_json(F.struct(*df.columns)).alias("body"))


def first_seen(snapshots: DataFrame) -> DataFrame:
    """Repeated polls reduced to each document once, as first seen (batch or stream).

    On a stream the seen ids stay in the state store, so a document re-emitted by every later poll
    gives no further row.
    """
    if snapshots.isStreaming:
        return snapshots.dropDuplicates(["doc_id"])
    first = F.min(F.struct("poll_ts", "body"))
    return (snapshots.groupBy("doc_id").agg(first.alias("f"))
            .select("doc_id", F.col("f.poll_ts").alias("first_poll_ts"), F.col("f.body").alias("body")))
