"""Event-time declarations and windowed aggregates on streams.

Spark watermarks advance once per micro-batch (the largest event time seen so far minus the
delay); a window is emitted once, in append mode, when the watermark passes its end, and rows
for windows already closed are dropped. Watermarks need ``timestamp`` columns, so ``timestamp_ntz``
event times (UTC wall clock) are turned into the same instants and window bounds back into UTC
wall clock, without consulting the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.timefns import instant_to_ntz, ntz_to_instant
from tidepool.operators.windows import top_n
from tidepool.streaming.runner import run_available


def event_time(df: DataFrame, ts: str, max_delay: str) -> DataFrame:
    """Declare ``ts`` as event time tolerating ``max_delay`` of disorder (e.g. '3 seconds')."""
    return df.withColumn(ts, ntz_to_instant(ts)).withWatermark(ts, max_delay)


def monotonic_event_time(df: DataFrame, ts: str) -> DataFrame:
    """Event time that never goes backwards: no disorder is tolerated."""
    return event_time(df, ts, "0 seconds")


def windowed_counts(df: DataFrame, ts: str, keys: Sequence[str], size: str,
                    slide: str | None = None) -> DataFrame:
    """Rows per key and (tumbling or sliding) window, with the window bounds as columns."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.groupBy(w.alias("w"), *keys).agg(F.count(F.lit(1)).alias("cnt"))
            .select(instant_to_ntz("w.start").alias("window_start"),
                    instant_to_ntz("w.end").alias("window_end"), *keys, "cnt"))


def session_sums(df: DataFrame, ts: str, keys: Sequence[str], gap: str, value: str) -> DataFrame:
    """Per key and session of activity (Spark's session windows: touching sessions merge)."""
    sw = F.session_window(ts, gap)
    return (df.groupBy(sw.alias("s"), *keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"))
            .select(*keys, instant_to_ntz("s.start").alias("session_start"),
                    instant_to_ntz("s.end").alias("session_end"), "rows", "total"))


def top_n_per_window_stream(stream: DataFrame, ts: str, value: str, size: str, slide: str,
                            max_delay: str, n: int, out_dir: str, checkpoint_dir: str):
    """The ``n`` most frequent values per sliding window, written once per closed window.

    Counts per (window, value) are kept in state and emitted in append mode when the watermark
    passes the window's end; all counts of a window are emitted in the same micro-batch, so each
    batch ranks its windows completely and writes them to its own ``batch=<id>`` folder
    (replaced on replay).
    """
    counts = windowed_counts(event_time(stream, ts, max_delay), ts, [value], size, slide)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(batch, ["window_end"], [F.desc("cnt"), F.asc(value)], n)
        ranked.select("window_end", "rank", value, "cnt").write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id}")

    return run_available(counts.writeStream.outputMode("append").foreachBatch(per_batch)
                         .option("checkpointLocation", checkpoint_dir))
