"""Keyed running results on streams with explicit per-key state (transformWithStateInPandas).

Within a micro-batch a key's rows arrive unordered; the processor sorts them by the caller's
order columns before updating its state, and the state carries across batches and restarts
(checkpointed in the RocksDB state store). A key's rows of one micro-batch are processed in one
task, so batch sizes bound the work per key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.functions.timefns import epoch_micros, millis_to_ntz, ntz_to_instant

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def require_rocksdb(spark: SparkSession) -> None:
    """Keyed state processors need the RocksDB state store; select it if none was chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current != ROCKSDB:
        spark.conf.set(key, ROCKSDB)


class RunningCount(StatefulProcessor):
    """Per key: every row with ``cnt``, the number of the key's rows up to and including it."""

    def __init__(self, order: Sequence[str], columns: Sequence[str]):
        self.order = list(order)
        self.columns = list(columns)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", StructType([StructField("n", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        before = self.seen.get()[0] if self.seen.exists() else 0
        pdf["cnt"] = before + np.arange(1, len(pdf) + 1, dtype="int64")
        self.seen.update((int(before + len(pdf)),))
        yield pdf[[*self.columns, "cnt"]]

    def close(self) -> None:
        pass


def running_count_stream(stream: DataFrame, key: str, order: Sequence[str],
                         columns: Sequence[str]) -> DataFrame:
    """A stream of ``columns`` plus ``cnt``, the running count of each row's key."""
    require_rocksdb(stream.sparkSession)
    fields = [stream.schema[c] for c in columns]
    out = StructType([*fields, StructField("cnt", LongType())])
    return stream.groupBy(key).transformWithStateInPandas(
        statefulProcessor=RunningCount(order, columns), outputStructType=out,
        outputMode="Append", timeMode="None")


class RunningTotals(StatefulProcessor):
    """Per key: every row with the count, sum and smallest value (and its id) so far.

    The earliest row in the caller's order wins ties for the smallest value.
    """

    def __init__(self, order: Sequence[str], columns: Sequence[str], value: str, row_id: str):
        self.order, self.columns = list(order), list(columns)
        self.value, self.row_id = value, row_id

    def init(self, handle: StatefulProcessorHandle) -> None:
        from pyspark.sql.types import DoubleType
        schema = StructType([StructField("n", LongType()), StructField("total", DoubleType()),
                             StructField("min_value", DoubleType()),
                             StructField("min_id", LongType())])
        self.acc = handle.getValueState("acc", schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        if self.acc.exists():
            n, total, best, best_id = self.acc.get()
        else:
            n, total, best, best_id = 0, 0.0, None, None
        ns, totals, mins, min_ids = [], [], [], []
        for v, rid in zip(pdf[self.value].tolist(), pdf[self.row_id].tolist()):
            n += 1
            total += v
            if best is None or v < best:
                best, best_id = v, rid
            ns.append(n)
            totals.append(total)
            mins.append(best)
            min_ids.append(best_id)
        self.acc.update((n, total, best, best_id))
        out = pdf[self.columns].copy()
        out["n"], out["total"], out["min_value"], out["min_id"] = ns, totals, mins, min_ids
        yield out

    def close(self) -> None:
        pass


def running_totals_stream(stream: DataFrame, key: str, order: Sequence[str], value: str,
                          row_id: str, columns: Sequence[str]) -> DataFrame:
    """A stream of ``columns`` plus the key's running ``n``, ``total``, ``min_value``, ``min_id``.

    Rows of one micro-batch are applied in ``order``; later batches continue from the stored
    totals, so rows are expected to arrive in order across batches (as a keyed running state
    does). Sums are kept as doubles in state.
    """
    from pyspark.sql.types import DoubleType
    require_rocksdb(stream.sparkSession)
    fields = [stream.schema[c] for c in columns]
    out = StructType([*fields, StructField("n", LongType()), StructField("total", DoubleType()),
                      StructField("min_value", DoubleType()), StructField("min_id", LongType())])
    return stream.groupBy(key).transformWithStateInPandas(
        statefulProcessor=RunningTotals(order, columns, value, row_id), outputStructType=out,
        outputMode="Append", timeMode="None")


class SeenOnBothSides(StatefulProcessor):
    """Per key: one row, as soon as both sides have seen it, with the later of their first times.

    Rows hold ``left_at`` or ``right_at`` in microseconds. What remains of a key is two numbers and the mark that it was reported.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", StructType([StructField(c, LongType()) for c in ("left_at", "right_at", "reported")]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        left, right, reported = self.first.get() if self.first.exists() else (None, None, 0)
        if reported:
            return
        for part in rows:
            left, right = (min((int(x) for x in (old, part[c].min()) if not pd.isna(x)), default=None) for old, c in ((left, "left_at"), (right, "right_at")))
        both = left is not None and right is not None
        self.first.update((left, right, int(both)))
        if both:
            yield pd.DataFrame({"key": [key[0]], "seen_at": [max(left, right)]})

    def close(self) -> None:
        pass


class SilenceTimer(StatefulProcessor):
    """Per key: a row when the watermark passes ``limit_ms`` after the key's last event, if that event is of a watched type.

    Every event moves the key's timer. Events must come with ``event_id, event_type`` and ``at_ms``.
    """

    def __init__(self, watched: Sequence[str], limit_ms: int):
        self.watched, self.limit_ms = set(watched), limit_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", StructType([StructField("at_ms", LongType()), StructField("event_id", LongType()), StructField("watched", LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last = self.last.get() if self.last.exists() else None
        newest = [] if last is None else [tuple(last)]
        for part in rows:
            row = part.sort_values(["at_ms", "event_id"]).iloc[-1]
            newest.append((int(row.at_ms), int(row.event_id), int(row.event_type in self.watched)))
        latest = max(newest)
        if last is None or latest != tuple(last):
            if last is not None:
                self.handle.deleteTimer(last[0] + self.limit_ms)
            self.handle.registerTimer(latest[0] + self.limit_ms)
            self.last.update(latest)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.last.exists():
            at_ms, event_id, watched = self.last.get()
            if watched and at_ms + self.limit_ms == expiredTimerInfo.getExpiryTimeInMs():
                yield pd.DataFrame({"key": [key[0]], "event_id": [event_id], "timeout_ms": [at_ms + self.limit_ms]})

    def close(self) -> None:
        pass


def silence_timer_stream(stream: DataFrame, key: str, ts: str, watched: Sequence[str], limit_seconds: int, max_delay: str) -> DataFrame:
    """``key, event_id, timeout_ts`` once for every key that falls silent after a watched event, when the watermark passes the limit.

    An event at most ``max_delay`` late still moves the timer. One that comes after the alert does not take it back.
    """
    require_rocksdb(stream.sparkSession)
    events = (stream.select(F.col(key).alias("key"), "event_id", "event_type", ntz_to_instant(ts).alias("at"), F.floor(epoch_micros(ts) / 1000).alias("at_ms"))
              .withWatermark("at", max_delay))
    silent = events.groupBy("key").transformWithStateInPandas(
        statefulProcessor=SilenceTimer(watched, limit_seconds * 1000), outputStructType=f"key {stream.schema[key].dataType.simpleString()}, event_id long, timeout_ms long",
        outputMode="Append", timeMode="EventTime")
    return silent.select(F.col("key").alias(key), "event_id", millis_to_ntz("timeout_ms").alias("timeout_ts"))
