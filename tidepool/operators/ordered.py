"""Skew-proof ordered operators: running aggregates and look-ahead over a per-key order.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task, so a key
holding a third of the data would run on one core. These operators split each key into
order-preserving buckets (usually a time range of the ordering timestamp):

* inside a bucket, an ordinary window computes the local result;
* a small per-(key, bucket) summary table carries the result of all earlier buckets;
* the carry is joined back on (key, bucket), where the big side is already partitioned.

The combine step only needs the aggregate to be associative (sum, count, min, max, min or max of
a struct), so results equal those of the single unbounded window exactly. The bucket must be
monotone in the order: a time bucket when the order starts with a timestamp, or, for an order led
by another value (a global rank by amount), the exact value followed by an id range, so that even
one value shared by many rows is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_tp_bucket"
_PK = "_tp_pk"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``value`` so far."""

    name: str
    kind: str  # "sum", "count", "min" or "max"
    value: Column


_AGG = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if kind == "sum":
        return (F.when(carry.isNull(), local).when(local.isNull(), carry)
                .otherwise(carry + local))
    if kind == "min":
        return F.least(carry, local)
    if kind == "max":
        return F.greatest(carry, local)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def _packed(keys: Sequence[str]) -> Column:
    """One non-null column holding the key and the bucket.

    Struct equality treats null fields as equal, so a null key still finds its carry, and the
    window, the aggregate and the join all hash-partition on this same column: the big side is
    shuffled once.
    """
    return F.struct(*[F.col(k) for k in keys], F.col(_B))


def _sort_cols(order: Sequence[str | Column], descending: bool) -> list[Column]:
    """Names sort ascending (or descending); Column entries are taken as given sort orders."""
    out = []
    for c in order:
        if isinstance(c, str):
            out.append(F.col(c).desc() if descending else F.col(c).asc())
        elif descending:
            raise ValueError("descending runs take column names, not sort expressions")
        else:
            out.append(c)
    return out


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
            aggs: Sequence[Running], inclusive: bool = True,
            descending: bool = False) -> DataFrame:
    """Add running aggregates over ``order`` within each key.

    ``bucket`` must be monotone in ``order`` (for example a time bucket of the first order column).
    ``inclusive`` includes the current row; ``descending`` runs from the last row backwards, which
    turns "first later row matching p" into a linear running ``min`` instead of a quadratic
    unbounded-following frame. ``keys`` may be empty for one global order.
    """
    keys = list(keys)
    b = df.withColumn(_B, bucket).withColumn(_PK, _packed(keys))
    for a in aggs:
        b = b.withColumn(f"_tp_v_{a.name}", a.value)
    frame_end = Window.currentRow if inclusive else -1
    local_w = (Window.partitionBy(_PK).orderBy(*_sort_cols(order, descending))
               .rowsBetween(Window.unboundedPreceding, frame_end))
    for a in aggs:
        b = b.withColumn(f"_tp_l_{a.name}", _AGG[a.kind](f"_tp_v_{a.name}").over(local_w))

    # Bucket totals are a plain aggregate: Spark computes them with a map-side partial aggregate
    # over a pruned scan, so only one small row per (key, bucket) and task is shuffled.
    totals = b.groupBy(_PK).agg(*[_AGG[a.kind](f"_tp_v_{a.name}").alias(f"_tp_t_{a.name}")
                                  for a in aggs])
    bucket_order = F.col(f"{_PK}.{_B}").desc() if descending else F.col(f"{_PK}.{_B}").asc()
    by_key = Window.partitionBy(*[F.col(f"{_PK}.{k}") for k in keys]) if keys else Window.partitionBy()
    carry_w = by_key.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(_PK, *[
        (F.sum if a.kind == "count" else _AGG[a.kind])(f"_tp_t_{a.name}").over(carry_w)
        .alias(f"_tp_c_{a.name}") for a in aggs])

    out = b.join(carry, _PK, "left")
    for a in aggs:
        out = out.withColumn(a.name, _combine(a.kind, F.col(f"_tp_c_{a.name}"),
                                              F.col(f"_tp_l_{a.name}")))
    tmp = [_B, _PK] + [f"_tp_{p}_{a.name}" for a in aggs for p in ("v", "l", "c")]
    return out.drop(*tmp)


def following(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
              record: Column, k: int = 1, prefix: str = "next") -> DataFrame:
    """Add ``{prefix}1 .. {prefix}k``: the ``record`` struct of the 1st..k-th following row of the key.

    Equivalent to ``lead(record, j)`` over ``Window.partitionBy(keys).orderBy(order)`` but skew
    proof: each (key, bucket) only needs the first ``k`` records of the next ``k`` non-empty
    buckets, a table bounded by k rows per bucket.
    """
    keys = list(keys)
    b = df.withColumn(_B, bucket).withColumn(_PK, _packed(keys)).withColumn("_tp_rec", record)
    w = Window.partitionBy(_PK).orderBy(*_sort_cols(order, False))
    b = (b.withColumn("_tp_pos", F.row_number().over(w))
         .withColumn("_tp_cnt", F.count(F.lit(1)).over(Window.partitionBy(_PK))))
    for j in range(1, k + 1):
        b = b.withColumn(f"_tp_lead{j}", F.lead("_tp_rec", j).over(w))

    if k == 1:
        # The first record of each bucket is a plain min over (order, record): a map-side partial
        # aggregate over a pruned scan, so only one small row per bucket and task is shuffled.
        first = F.min(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                               F.col("_tp_rec").alias("r")))
        heads = (df.withColumn(_B, bucket).withColumn(_PK, _packed(keys))
                 .withColumn("_tp_rec", record).groupBy(_PK)
                 .agg(F.array(first["r"]).alias("_tp_h")))
    else:
        heads = (b.where(F.col("_tp_pos") <= k)
                 .groupBy(_PK)
                 .agg(F.array_sort(F.collect_list(F.struct("_tp_pos", "_tp_rec"))).alias("_tp_h")))
        heads = heads.withColumn("_tp_h", F.transform("_tp_h", lambda x: x["_tp_rec"]))
    by_key = Window.partitionBy(*[F.col(f"{_PK}.{c}") for c in keys]) if keys else Window.partitionBy()
    bw = by_key.orderBy(F.col(f"{_PK}.{_B}"))
    ahead = F.concat(*[F.coalesce(F.lead("_tp_h", j).over(bw), F.array().cast(
        heads.schema["_tp_h"].dataType)) for j in range(1, k + 1)])
    tails = heads.select(_PK, F.slice(ahead, 1, k).alias("_tp_ahead"))

    out = b.join(tails, _PK, "left")
    for j in range(1, k + 1):
        spill = F.get(F.col("_tp_ahead"), F.col("_tp_pos") + F.lit(j) - F.col("_tp_cnt") - F.lit(1))
        out = out.withColumn(f"{prefix}{j}", F.when(
            F.col("_tp_pos") + F.lit(j) <= F.col("_tp_cnt"), F.col(f"_tp_lead{j}")).otherwise(spill))
    tmp = [_B, _PK, "_tp_rec", "_tp_pos", "_tp_cnt", "_tp_ahead"] + [
        f"_tp_lead{j}" for j in range(1, k + 1)]
    return out.drop(*tmp)
