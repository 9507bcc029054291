"""State that a job hands from one micro-batch to the next, kept as a table for each batch.

A batch reads the table of the batch before it and writes its own. When a batch is replayed after a failure it
finds the same table as the first time and replaces what it wrote, so results do not depend on restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.session import hadoop_path


def carried(spark: SparkSession, root: str, schema: str, batch_id: int) -> DataFrame:
    """What the batch before ``batch_id`` handed on; nothing for the first batch."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/batch={batch_id - 1}").drop("batch")


def hand_on(state: DataFrame, root: str, batch_id: int) -> None:
    """Keep ``state`` for the next batch."""
    state.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def last_state(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """What the newest batch handed on; nothing if there was none yet."""
    fs, path = hadoop_path(spark, root)
    batches = [int(f.getPath().getName().removeprefix("batch=")) for f in fs.listStatus(path)] if fs.exists(path) else []
    return carried(spark, root, schema, max(batches, default=-1) + 1)
