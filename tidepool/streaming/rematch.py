"""Pattern alerts over a stream whose rows may arrive late and out of order.

Rows are stored by the day of their event. Every micro-batch stores its own, runs the batch detector
again for the days whose matches they can change, and publishes the alerts of each such day as a new
version of that day. An alert that a late row proves wrong is missing from the new version, so the
newest versions together always hold the matches over all rows so far, however late they came.

A batch that is replayed after a restart replaces what it wrote before. What a batch reads depends on
the days that it touches, not on the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from tidepool.functions.timefns import plus_seconds
from tidepool.session import new_scratch_dir
from tidepool.sinks.parts import add_batch, read_values
from tidepool.streaming.runner import run_available

DAY_SECONDS = 86_400


def rematch_stream(spark: SparkSession, stream: DataFrame, ts: str, horizon_seconds: float,
                   detect: Callable[[DataFrame], DataFrame], root: str, checkpoint_dir: str):
    """Keep the matches of ``detect`` over all rows of ``stream`` up to date below ``root``.

    ``detect`` returns one row per match with ``first_ts``, the time of its first event. A match may
    depend only on rows from that time until ``horizon_seconds`` later. Rows without a time take part
    in no match.
    """
    schema = stream.schema.add("day", DateType()).add("batch", LongType())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.where(F.col(ts).isNotNull()).persist()
        add_batch(batch.withColumn("day", F.to_date(ts)), f"{root}/history", "day", batch_id)
        # a row can change matches that begin up to the horizon before it
        reach = F.sequence(F.to_date(plus_seconds(ts, -horizon_seconds)), F.to_date(ts))
        days = [r.day for r in batch.select(F.explode(reach).alias("day")).distinct().collect()]
        batch.unpersist()
        if not days:
            return
        ahead = range(int(horizon_seconds // DAY_SECONDS) + 2)
        seen = read_values(spark, f"{root}/history", schema, "day", {d + timedelta(i) for d in days for i in ahead}, batch_id + 1)
        matches = detect(seen.drop("day", "batch")).withColumn("day", F.to_date("first_ts")).where(F.col("day").isin(days))
        # a row without a match stands for each day, so that a day may lose its last alert
        marks = spark.createDataFrame([(d,) for d in days], "day date")
        add_batch(matches.unionByName(marks, allowMissingColumns=True), f"{root}/alerts", "day", batch_id)

    return run_available(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts in force: those of the newest version of each day."""
    alerts = spark.read.parquet(f"{root}/alerts")
    newest = alerts.groupBy("day").agg(F.max("batch").alias("batch"))
    return alerts.join(newest, ["day", "batch"], "left_semi").where(F.col("first_ts").isNotNull()).drop("day", "batch", "first_ts")


def write_alert_text(spark: SparkSession, root: str, column: str) -> str:
    """Write the alerts in force as text lines to a new folder and return its path."""
    out = new_scratch_dir(spark, "alert-text")
    read_alerts(spark, root).select(column).write.text(out)
    return out
