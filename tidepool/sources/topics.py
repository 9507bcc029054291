"""Message-topic sources.

Topic records have the columns ``topic, partition, msg_offset, msg_key, value, publish_ts``.
:func:`kafka_stream` reads them from a Kafka cluster (the Kafka connector must be on the
classpath); :func:`normalise_kafka` maps Kafka's own column names to these, so the same jobs also
run on any table of recorded messages, read as a batch or as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefns import instant_to_ntz, ntz_to_instant

MESSAGE_COLUMNS = ["topic", "partition", "msg_offset", "msg_key", "value", "publish_ts"]
MESSAGE_ID = ["topic", "partition", "msg_offset"]


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "earliest", read_committed: bool = True,
                 extra_options: dict[str, str] | None = None) -> DataFrame:
    """Topic records from Kafka as a stream; with ``read_committed`` aborted writes are skipped."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if read_committed:
        reader = reader.option("kafka.isolation.level", "read_committed")
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return normalise_kafka(reader.load())


def normalise_kafka(df: DataFrame) -> DataFrame:
    """Kafka's (key, value, topic, partition, offset, timestamp) as message columns (text)."""
    return df.select("topic", "partition", F.col("offset").alias("msg_offset"),
                     F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("value"),
                     instant_to_ntz("timestamp").alias("publish_ts"))


def distinct_messages(df: DataFrame) -> DataFrame:
    """Each message once: redeliveries repeat (topic, partition, msg_offset) with the same content."""
    return df.dropDuplicates(MESSAGE_ID)


def kafka_text_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                      group_id: str | None = None) -> DataFrame:
    """Topic values as text, from the latest offset (new messages only)."""
    extra = {"kafka.group.id": group_id} if group_id else None
    return kafka_stream(spark, bootstrap_servers, topics, "latest", extra_options=extra).select(
        "value")


def decode_json(msgs: DataFrame, schema: str, ts_col: str | None = None,
                ts_format: str | None = None, watermark: str | None = None) -> DataFrame:
    """Decode JSON message values with a declared schema; invalid values give null fields.

    With ``ts_col`` (a ``timestamp_ntz`` field of the schema) and ``watermark`` the event time is
    declared (bounded disorder), so windowed aggregates downstream can close windows and drop rows
    too late for them.
    """
    opts = {"timestampNTZFormat": ts_format} if ts_format else {}
    out = msgs.select(F.from_json(F.col("value"), schema, opts).alias("_v"), *[
        c for c in msgs.columns if c != "value"]).select("_v.*", *[
            c for c in msgs.columns if c != "value"])
    if ts_col and watermark:
        out = out.withColumn(ts_col, ntz_to_instant(ts_col)).withWatermark(ts_col, watermark)
    return out
