"""Sessions of a key's events on a stream, corrected by late events.

The sessions so far are kept in parts by the hash of their key. A micro-batch reads the parts of its keys, puts its
events in as sessions of their own, joins all that are less than the gap apart, and writes these parts anew. So an
event that comes late can lengthen a session or join two. A batch that is replayed replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.timefns import plus_seconds, time_bucket
from tidepool.sinks.keyed import PARTS, newest_versions, read_keyed, read_parts
from tidepool.streaming.runner import run_available

BUCKET_SECONDS = 3600


def joined_sessions(sessions: DataFrame, keys: list[str], gap_seconds: float) -> DataFrame:
    """Join sessions of the same ``keys`` that are less than the gap apart.

    ``first`` and ``last`` are the structs of a session's first and last event and begin with its time ``at``.
    """
    order = Window.partitionBy(*keys).orderBy("first")
    until = F.max("last.at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(until.isNull() | (F.col("first.at") >= plus_seconds(until, gap_seconds)), 1)
    numbered = sessions.withColumn("_new", new).withColumn("_n", F.count("_new").over(order))
    return numbered.groupBy(*keys, "_n").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events")).drop("_n")


def keep_sessions(spark: SparkSession, stream: DataFrame, key: str, ts: str, event_id: str, about: str, gap_seconds: float,
                  root: str, checkpoint_dir: str, parts: int = PARTS):
    """Keep the sessions of ``stream`` below ``root``; a new one starts ``gap_seconds`` or more after the event before.

    ``about`` is a column of the first and last event to keep with the session. :func:`read_sessions` gives the result.
    """
    event = F.struct(F.col(ts).alias("at"), F.col(event_id).alias("event_id"), F.col(about).alias("about"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        events = batch.select(F.col(key).alias("key"), event.alias("first"), event.alias("last"), F.lit(1).cast("long").alias("events"))
        # first within time buckets, so that many events of one key are joined by many tasks
        new = joined_sessions(events.withColumn("_bucket", time_bucket("first.at", BUCKET_SECONDS)), ["key", "_bucket"], gap_seconds).drop("_bucket")
        new = new.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")).persist()
        touched = {r.part for r in new.select("part").distinct().collect()}
        known = read_parts(spark, root, {p: v for p, v in newest_versions(spark, root, batch_id).items() if p in touched})
        if known is not None:
            new = new.unionByName(known.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int")))
        out = joined_sessions(new, ["part", "key"], gap_seconds).withColumn("version", F.lit(batch_id))
        (out.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "version").parquet(root))

    return run_available(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))


def read_sessions(spark: SparkSession, root: str) -> DataFrame | None:
    """``key, first, last, events`` of every session as it stands; None before the first batch."""
    return read_keyed(spark, root)
