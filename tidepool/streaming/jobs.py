"""Streaming jobs over the project's tables, each resumable from its checkpoint.

Every job takes a streaming DataFrame (a Kafka topic, a folder of arriving files, or a recorded
table replayed as a stream) plus output and checkpoint folders, runs until the input available
now is consumed, and can be started again later to continue where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import sensor_fields, valid_readings
from tidepool.functions.text import ws_tokens
from tidepool.functions.timefns import plus_seconds, seconds_to_ntz, time_bucket
from tidepool.operators.ordered import Running, running
from tidepool.operators.sql import sql_on
from tidepool.plans import activity, logins, payments, sensors
from tidepool.plans.words import ARRIVAL_BUCKET_SECONDS
from tidepool.streaming.carried import carried, hand_on, last_state
from tidepool.streaming.rematch import read_alerts, rematch_stream, write_alert_text
from tidepool.streaming.runner import run_available

RANKED = ["window_end", "rank", "vc", "cnt"]
#: Counts of windows that are still open, with the largest event time seen so far.
WINDOW_STATE = "window_end timestamp_ntz, vc int, cnt long, latest timestamp_ntz"


def ingest_sensor_lines(stream: DataFrame, readings_dir: str, quarantine_dir: str,
                        checkpoint_dir: str):
    """Split raw sensor lines into typed readings and quarantined lines, batch by batch.

    Each micro-batch writes its own ``batch=<id>`` folder in both outputs (replaced on replay),
    so after any stop and restart every line_no is in exactly one output, once. The lines are read again for the
    second output: kept in memory they take many times the room of the compressed files.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        p = batch.select("line_no", "ingest_ts", "line", sensor_fields("line").alias("p"))
        (p.where(F.col("p.valid"))
         .select("line_no", F.col("p.sensor_id").alias("sensor_id"),
                 seconds_to_ntz("p.ts").alias("event_ts"), F.col("p.vc").alias("vc"), "ingest_ts")
         .write.mode("overwrite").parquet(f"{readings_dir}/batch={batch_id}"))
        (p.where(~F.col("p.valid")).select("line_no", F.col("line").alias("text"))
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))

    return run_available(stream.writeStream.foreachBatch(per_batch)
                         .option("checkpointLocation", checkpoint_dir))


def login_alerts(spark: SparkSession, stream: DataFrame, root: str, checkpoint_dir: str):
    """Failure-then-success alerts (5 min) from an out-of-order login stream, corrected by late rows."""
    def detect(history: DataFrame) -> DataFrame:
        return logins.alert_text(logins.recovery_matches(logins.normalised(history)))

    src = stream.select("attempt_id", "user_id", "status", "event_ts", "ingest_ts")
    return rematch_stream(spark, src, "event_ts", logins.RECOVERY_SECONDS, detect, root, checkpoint_dir)


def payment_alerts(spark: SparkSession, stream: DataFrame, root: str, checkpoint_dir: str) -> str:
    """High-value pair alerts from a payment stream, corrected by late rows.

    Once the available input is consumed, the alerts in force are written as text lines to a new
    folder, whose path is returned.
    """
    def detect(history: DataFrame) -> DataFrame:
        p = payments.dedupe_payments(history).where(F.col("amount").isNotNull())
        return payments.alert_lines(payments.high_value_pair_matches(p))

    rematch_stream(spark, stream.select(*payments.COLUMNS), "event_ts", payments.PAIR_WITHIN_SECONDS, detect, root, checkpoint_dir)
    return write_alert_text(spark, root, "line")


def count_words(lines: DataFrame, out_dir: str, checkpoint_dir: str):
    """Write every word of a stream of lines with the number of times it has been seen so far.

    Each micro-batch writes its own ``batch=<id>`` folders (replaced on replay): its words, and beside the
    checkpoint one total per word. The totals of the batch before come first in the order of the next one,
    so a frequent word is counted by many tasks.
    """
    totals = f"{checkpoint_dir}/word-totals"
    order = ["ingest_ts", "line_id", "position"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        seen = batch.select("line_id", "ingest_ts", F.posexplode(ws_tokens("line")).alias("position", "word")).withColumn("times", F.lit(1).cast("long"))
        new = seen.withColumn("new", F.lit(True))
        if batch_id:
            before = batch.sparkSession.read.schema("word string, times long").parquet(f"{totals}/batch={batch_id - 1}")
            seen = seen.unionByName(before, allowMissingColumns=True)
            new = new.unionByName(before.withColumn("new", F.lit(False)), allowMissingColumns=True)
        counted = running(new, ["word"], order, time_bucket("ingest_ts", ARRIVAL_BUCKET_SECONDS), [Running("cnt", "sum", F.col("times"))])
        counted.where("new").select("line_id", "position", "word", "cnt").write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        seen.groupBy("word").agg(F.sum("times").alias("times")).write.mode("overwrite").parquet(f"{totals}/batch={batch_id}")

    return run_available(lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))


def rank_sensor_values(lines: DataFrame, out_dir: str, checkpoint_dir: str):
    """Write the two most frequent values of each 10 s window (every 5 s) once it closes, 3 s after its end.

    Lines must come in the order of their arrival from batch to batch. The counts of open windows and the largest
    event time go from batch to batch, so the rows do not depend on where the batches are cut.
    """
    state = f"{checkpoint_dir}/windows"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = carried(spark, state, WINDOW_STATE, batch_id)
        seen = before.agg(F.max("latest")).first()[0]
        readings = valid_readings(batch).persist()
        latest = max(filter(None, (seen, readings.agg(F.max("event_ts")).first()[0])), default=None)
        counts = sensors.on_time_window_counts(readings, seen_before=seen).drop("window_start").unionByName(before.where("vc is not null").drop("latest"))
        latest = F.lit(latest and latest.isoformat()).cast("timestamp_ntz")
        counts = counts.groupBy("window_end", "vc").agg(F.sum("cnt").alias("cnt")).persist()
        closed = F.coalesce(F.col("window_end") <= plus_seconds(latest, -sensors.WINDOW_DELAY_SECONDS), F.lit(False))
        sensors.top_vc(counts.where(closed)).select(*RANKED).write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")
        # a row without a window keeps the time when all windows are closed
        mark = spark.createDataFrame([(None, None, None)], "window_end timestamp_ntz, vc int, cnt long")
        hand_on(counts.where(~closed).unionByName(mark).withColumn("latest", latest), state, batch_id)
        counts.unpersist()
        readings.unpersist()

    return run_available(lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))


def read_ranking(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """The ranking of all windows, as if the stream had ended: those still open are ranked by what they hold so far."""
    closed = spark.read.schema("window_end timestamp_ntz, rank int, vc int, cnt long").parquet(out_dir).drop("batch")
    still_open = last_state(spark, f"{checkpoint_dir}/windows", WINDOW_STATE).where("vc is not null")
    return closed.unionByName(sensors.top_vc(still_open).select(*RANKED))


def query_stream(stream: DataFrame, view: str, query: str, out_dir: str, checkpoint_dir: str):
    """Append the rows of the caller's SQL query over a stream, which it knows as the table ``view``.

    The query may filter, rename and compute columns. The file sink and the checkpoint see to it that a stop and
    restart neither loses nor repeats a row.
    """
    rows = sql_on(stream.sparkSession, {view: stream}, query)
    return run_available(rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir))


def silence_alerts(spark: SparkSession, stream: DataFrame, root: str, checkpoint_dir: str):
    """Keep an alert for every view or interaction after which the user does nothing for 5 minutes.

    A silence is stored as soon as no later event is known that ends it, and withdrawn if a late event does.
    :func:`read_silence_alerts` shows those whose time is up.
    """
    def detect(history: DataFrame) -> DataFrame:
        found = activity.silences(history, F.lit("9999-12-31").cast("timestamp_ntz")).select("event_id", "user_id", "timeout_ts", F.col("event_ts").alias("first_ts"))
        return found.withColumn("alert", activity.silence_text("user_id"))

    src = stream.select("event_id", "user_id", "event_type", "event_ts")
    return rematch_stream(spark, src, "event_ts", activity.SILENCE_SECONDS, detect, root, checkpoint_dir)


def read_silence_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts in force whose time is up by the largest event time seen so far."""
    now = spark.read.parquet(f"{root}/history").agg(F.max("event_ts").alias("now"))
    return read_alerts(spark, root).join(F.broadcast(now), F.col("timeout_ts") <= F.col("now")).select("event_id", "user_id", "timeout_ts", "alert")


def drop_null_and_write(df: DataFrame, required: list[str], out_dir: str) -> None:
    """Write ``df`` to a table whose ``required`` columns are NOT NULL, dropping violating rows."""
    df.dropna(how="any", subset=required).write.mode("overwrite").parquet(out_dir)
