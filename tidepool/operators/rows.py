"""Row-level operators: numbering, rebalancing, sampling and null-required columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import written

# monotonically_increasing_id puts the partition index in the upper 31 bits and the record
# number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def index_within_partition(df: DataFrame, index_col: str = "index",
                           partition_col: str = "partition") -> DataFrame:
    """Number rows from 0, restarting in each physical partition; a narrow, shuffle-free step."""
    mid = F.monotonically_increasing_id()
    return (df.withColumn("_tp_mid", mid)
            .withColumn(partition_col, F.shiftright("_tp_mid", _RECORD_BITS).cast("int"))
            .withColumn(index_col, F.col("_tp_mid").bitwiseAND(F.lit((1 << _RECORD_BITS) - 1)))
            .drop("_tp_mid"))


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 1 in a global ``order``, which must have no ties.

    Spark sorts by range, so rows with equal leading values are also dealt out. The sorted rows are
    written once with their place in their part; what remains is to add the sizes of the parts before.
    """
    parts = written(index_within_partition(df.orderBy(*order), "_tp_place", "_tp_part"), "numbered")
    sizes = parts.groupBy("_tp_part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("_tp_part")) - F.col("n")
    starts = sizes.select("_tp_part", before.alias("_tp_before"))
    return (parts.join(starts, "_tp_part").withColumn(name, F.col("_tp_before") + F.col("_tp_place") + 1)
            .drop("_tp_part", "_tp_place", "_tp_before"))


def index_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                        index_col: str = "index") -> DataFrame:
    """Number rows from 0 within each group of ``groups`` in ``order`` (deterministic form)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(index_col, F.row_number().over(w) - 1)


def rebalance(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over partitions (round robin); contents are unchanged."""
    return df.repartition(partitions) if partitions else df.repartition()


def any_n(df: DataFrame, n: int = 20) -> DataFrame:
    """Any ``n`` rows (fewer if the input is smaller); which rows is not specified."""
    return df.limit(n)


def drop_null_required(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required (NOT NULL) column instead of failing the write."""
    return df.dropna(how="any", subset=list(required))
