"""An hourly summary of sensor readings, kept up to date from a stream of raw lines.

A micro-batch looks back only at the hours it touches: readings that are there already are copies. What is new
is added to the hour's store, and its summary to the summaries. Counts, sums and extremes of batches add up, so a
late reading rewrites nothing. Every batch replaces its own folders when it is replayed after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import sensor_fields
from tidepool.functions.timefns import seconds_to_ntz
from tidepool.sinks.parts import add_batch, read_values
from tidepool.streaming.runner import run_available

HOUR = 3600
READING = ["hour", "sensor_id", "ts", "vc"]
STORED = "sensor_id string, ts long, vc int, hour long, batch long"


def keep_hourly_summary(spark: SparkSession, lines: DataFrame, root: str, checkpoint_dir: str):
    """Summarise the readings in ``lines`` (``line_no, line``) by sensor and hour below ``root``.

    ``root/readings`` holds every distinct reading, ``root/quarantine`` the number and text of the lines that are none.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # read twice, since lines kept in memory take many times the room of the compressed files
        parsed = batch.select("line_no", "line", sensor_fields("line").alias("p"))
        invalid = parsed.where("not p.valid").select("line_no", F.col("line").alias("text"))
        invalid.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        readings = parsed.where("p.valid").select(F.floor(F.col("p.ts") / HOUR).alias("hour"), "p.sensor_id", "p.ts", "p.vc").distinct().persist()
        hours = [r.hour for r in readings.select("hour").distinct().collect()]
        there = read_values(spark, f"{root}/readings", STORED, "hour", hours, batch_id)
        # by ranges, so that a busy hour is written by many tasks and a quiet one as one file
        new = readings.join(there, READING, "left_anti").repartitionByRange(*READING).persist()
        add_batch(new, f"{root}/readings", "hour", batch_id)
        summary = new.groupBy("sensor_id", "hour").agg(F.count(F.lit(1)).alias("readings"), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"), F.sum("vc").alias("total"))
        summary.write.mode("overwrite").parquet(f"{root}/summaries/batch={batch_id}")
        new.unpersist()
        readings.unpersist()

    return run_available(lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))


def read_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """``sensor_id, hour, readings, min_vc, max_vc, avg_vc`` over all batches so far."""
    kept = spark.read.schema("sensor_id string, hour long, readings long, min_vc int, max_vc int, total long").parquet(f"{root}/summaries")
    whole = kept.groupBy("sensor_id", "hour").agg(F.sum("readings").alias("readings"), F.min("min_vc").alias("min_vc"), F.max("max_vc").alias("max_vc"), F.sum("total").alias("total"))
    return whole.select("sensor_id", seconds_to_ntz(F.col("hour") * HOUR).alias("hour"), "readings", "min_vc", "max_vc", (F.col("total") / F.col("readings")).alias("avg_vc"))
