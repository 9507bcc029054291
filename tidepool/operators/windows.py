"""Time windows, sessions, count triggers and top-N rankings over batch or streaming frames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.timefns import plus_seconds, time_bucket
from tidepool.operators.ordered import Running, running


def with_window(df: DataFrame, ts: str, size_seconds: int, slide_seconds: int | None = None,
                start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Assign each row to its tumbling (or, with ``slide_seconds``, sliding) windows.

    Windows are ``[s, s + size)`` with ``s`` a multiple of the slide since the epoch; a sliding
    window assignment emits one row per covering window (size / slide rows per input row).
    """
    size = f"{size_seconds} seconds"
    w = (F.window(ts, size) if slide_seconds is None
         else F.window(ts, size, f"{slide_seconds} seconds"))
    return (df.withColumn("_tp_w", w)
            .withColumn(start, F.col("_tp_w.start")).withColumn(end, F.col("_tp_w.end"))
            .drop("_tp_w"))


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a total order), with their 1-based rank.

    Filtering directly on ``row_number`` lets Spark plan a per-partition group limit before the
    shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def ranked_report(ranked: DataFrame, group_cols: Sequence[str], rank_col: str,
                  item: Callable[[Column], Column], sep: str = "; ") -> DataFrame:
    """One text report per group from its (already small, top-N) ranked rows, in rank order.

    Only the top-N rows of a group are collected, never the raw input of the group.
    """
    rows = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.struct("*").alias("x"))))
    return (ranked.groupBy(*group_cols)
            .agg(F.array_join(F.transform(rows, lambda e: item(e["x"])), sep).alias("report")))


def gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
                 gap_seconds: float, aggs: Sequence[Column], bucket_seconds: int = 86_400,
                 start: str = "session_start", end: str = "session_end") -> DataFrame:
    """Sessions per key: a new session starts where the gap to the previous row is >= ``gap``.

    A session spans ``[first ts, last ts + gap)``. Rows exactly ``gap`` apart are split, unlike
    Spark's ``session_window`` (which merges touching sessions). ``aggs`` must be counts or sums.

    Rows are ordered within time buckets of a key, so a hot key is spread over many tasks. Only the first and
    last session of a bucket can go on in another one; these few are joined in a second step. Buckets are dealt to a
    fixed number of tasks: merged into fewer, as adaptive execution does, they would take far more memory each.
    """
    pk = F.struct(*keys, time_bucket(ts, bucket_seconds).alias("_tp_bucket"))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = Window.partitionBy("_tp_pk").orderBy(ts, *tiebreak)
    by_key = Window.partitionBy(*keys).orderBy(start)

    def is_new(at: str, before: Column) -> Column:
        return F.when(before.isNull() | (F.col(at) >= plus_seconds(before, gap_seconds)), 1)

    rows = df.withColumn("_tp_pk", pk).repartition(tasks, "_tp_pk")
    rows = rows.withColumn("_tp_new", is_new(ts, F.lag(ts).over(w))).withColumn("_tp_n", F.count("_tp_new").over(w))
    parts = rows.groupBy("_tp_pk", "_tp_n").agg(F.min(ts).alias(start), F.max(ts).alias("_tp_last"), *aggs)
    parts = parts.withColumn("_tp_open", (F.col("_tp_n") == 1) | (F.col("_tp_n") == F.max("_tp_n").over(Window.partitionBy("_tp_pk"))))
    parts = parts.select("_tp_pk.*", "*").drop("_tp_pk", "_tp_bucket", "_tp_n")
    edges = parts.where("_tp_open").withColumn("_tp_new", is_new(start, F.lag("_tp_last").over(by_key)))
    edges = edges.withColumn("_tp_n", F.count("_tp_new").over(by_key))
    sums = [F.sum(c).alias(c) for c in parts.columns if c not in (*keys, start, "_tp_last", "_tp_open")]
    joined = edges.groupBy(*keys, "_tp_n").agg(F.min(start).alias(start), F.max("_tp_last").alias("_tp_last"), *sums).drop("_tp_n")
    out = parts.where("not _tp_open").drop("_tp_open").unionByName(joined)
    return out.withColumn(end, plus_seconds("_tp_last", gap_seconds)).drop("_tp_last")


def count_trigger(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  every: int, value: Column, n_col: str = "n", sum_col: str = "total") -> DataFrame:
    """Fire at every ``every``-th row of a key with the key's cumulative sum so far.

    Nothing fires for the incomplete remainder after the last multiple, and the sum never resets.
    """
    r = running(df, keys, order, bucket, [Running(n_col, "count", F.lit(1)),
                                          Running(sum_col, "sum", value)])
    return r.where(F.col(n_col) % every == 0)


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size_seconds: int, fn,
                 schema: str) -> DataFrame:
    """Run a user function over all rows of each key's tumbling window (one pandas frame each).

    For logic no built-in aggregate expresses. The frame of a (key, window) group must fit in one
    task; rows of a hot key are still spread, since every window is a separate group.
    """
    w = with_window(df, ts, size_seconds)
    return w.groupBy(*keys, "window_start").applyInPandas(fn, schema)
