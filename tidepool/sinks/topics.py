"""Message-topic sinks: Kafka when a cluster is given, else a folder of recorded messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_topic_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Rows as (key, value) text records ready for a topic."""
    k = key if key is not None else F.lit(None).cast("string")
    return df.select(k.cast("string").alias("key"), value.cast("string").alias("value"))


def write_topic_stream(records: DataFrame, checkpoint_dir: str, *, topic: str | None = None,
                       bootstrap_servers: str | None = None, folder: str | None = None):
    """Start a streaming write of (key, value) records to a Kafka topic or to a folder.

    Kafka delivery is at least once (Spark's Kafka sink is not transactional), so consumers
    deduplicate on the record identity; the folder sink is exactly once through its commit log.
    """
    w = records.writeStream.option("checkpointLocation", checkpoint_dir)
    if bootstrap_servers:
        return (w.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).start())
    if not folder:
        raise ValueError("give bootstrap_servers and topic, or a folder")
    return w.format("parquet").option("path", folder).start()


def as_json_records(df: DataFrame, columns: list[str], key: Column | None = None) -> DataFrame:
    """Project ``columns`` and encode each row as a JSON object (nulls written as null)."""
    value = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return as_topic_records(df, value, key)
