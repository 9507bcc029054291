"""Keys that occur in two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timefns import epoch_micros, epoch_ntz
from tidepool.streaming.runner import run_available
from tidepool.streaming.state import SeenOnBothSides, require_rocksdb


def intersect_streams(left: DataFrame, right: DataFrame, key: str, ts: str, out_dir: str, checkpoint_dir: str):
    """Keep, for every key of both streams, the first time seen on each side.

    The state is one row per key, partial minima are formed before the shuffle, and no row is too late.
    A key's times are written whenever they change; :func:`read_common_keys` gives the final ones.
    """
    def side(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(key, F.col(ts).alias(own), F.lit(None).cast("timestamp_ntz").alias(other))

    both = side(left, "first_left_ts", "first_right_ts").unionByName(side(right, "first_right_ts", "first_left_ts"))
    firsts = both.groupBy(key).agg(F.min("first_left_ts").alias("first_left_ts"), F.min("first_right_ts").alias("first_right_ts"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        common = batch.where(F.col("first_left_ts").isNotNull() & F.col("first_right_ts").isNotNull())
        common.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return run_available(firsts.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))


def read_common_keys(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Each key of both streams once, with its smallest time on each side."""
    return spark.read.parquet(out_dir).groupBy(key).agg(F.min("first_left_ts").alias("first_left_ts"), F.min("first_right_ts").alias("first_right_ts"))


def report_common_keys(left: DataFrame, right: DataFrame, key: str, ts: str, out_dir: str, checkpoint_dir: str):
    """Append each key of both streams to the output once, as soon as both have seen it.

    ``both_seen_ts`` is the later of its smallest times on the two sides, if each stream's rows come in the order of
    ``ts`` from batch to batch. Nothing but the first times of a micro-batch reaches a key's state.
    """
    require_rocksdb(left.sparkSession)

    def side(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), epoch_micros(ts).alias(own), F.lit(None).cast("long").alias(other))

    both = side(left, "left_at", "right_at").unionByName(side(right, "right_at", "left_at"))
    kind = left.schema[key].dataType.simpleString()
    seen = both.groupBy("key").transformWithStateInPandas(statefulProcessor=SeenOnBothSides(), outputStructType=f"key {kind}, seen_at long",
                                                          outputMode="Append", timeMode="None")
    rows = seen.select(F.col("key").alias(key), F.timestamp_add("MICROSECOND", "seen_at", epoch_ntz()).alias("both_seen_ts"))
    return run_available(rows.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir))
