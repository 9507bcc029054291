"""Counts by a name that changes over time, kept up to date from two streams.

Facts are stored by day, names with the time from which they hold. A micro-batch counts again the days of its own
facts and, if it brings names, all days from the first of these on; each such day gets a new version. So a name
that arrives after its facts still reaches them, and a later name never does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.operators.relational import asof_lookup
from tidepool.sinks.parts import add_batch, read_values
from tidepool.streaming.carried import carried, hand_on
from tidepool.streaming.runner import run_available

_NAMES, _DAYS = "key int, at timestamp_ntz, name string", "day date"


def count_by_name(spark: SparkSession, facts: DataFrame, names: DataFrame, unknown: str, root: str, checkpoint_dir: str):
    """Count ``facts`` (``key, at``) per day and name in force, from ``names`` (``key, at, name``); both are streams.

    Of names with the same time the smallest holds. Facts without one are counted as ``unknown``.
    """
    both = (facts.select("key", "at", F.lit(None).cast("string").alias("name"), F.lit(False).alias("named"))
            .unionByName(names.select("key", "at", "name", F.lit(True).alias("named"))))
    stored = StructType.fromDDL("key int, at timestamp_ntz, day date, batch long")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = batch.where("not named").select("key", "at", F.to_date("at").alias("day"))
        add_batch(new, f"{root}/facts", "day", batch_id)
        known = carried(spark, f"{root}/names", _NAMES, batch_id).unionByName(batch.where("named").select("key", "at", "name")).distinct()
        hand_on(known, f"{root}/names", batch_id)
        touched = {r.day for r in new.select("day").distinct().collect()}
        earlier = {r.day for r in carried(spark, f"{root}/days", _DAYS, batch_id).collect()}
        since = batch.where("named").agg(F.to_date(F.min("at"))).first()[0]
        days = touched | {d for d in earlier if since and d >= since}
        hand_on(spark.createDataFrame([(d,) for d in sorted(touched | earlier)], _DAYS), f"{root}/days", batch_id)
        batch.unpersist()
        if days:
            seen = read_values(spark, f"{root}/facts", stored, "day", days, batch_id + 1).select("key", "at", "day")
            named = asof_lookup(seen, known.select("key", F.col("at").alias("since"), "name"), "key", "at", "since", "name", "name")
            counts = named.groupBy("day", F.coalesce("name", F.lit(unknown)).alias("name")).agg(F.count(F.lit(1)).alias("n"))
            add_batch(counts, f"{root}/counts", "day", batch_id)

    return run_available(both.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    """``day, name, n``: the newest version of each day."""
    counts = spark.read.schema("name string, n long, day date, batch long").parquet(f"{root}/counts")
    newest = counts.groupBy("day").agg(F.max("batch").alias("batch"))
    return counts.join(newest, ["day", "batch"], "left_semi").select("day", "name", "n")
