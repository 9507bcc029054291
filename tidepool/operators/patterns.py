"""Event-pattern detectors over an event table, keyed and ordered (batch form of CEP jobs).

Rules shared by every detector:

* events are ordered within a key by ``(ts, *tiebreak)``, which must be a total order;
* a *strict* step means the very next event of the key; other events in between break the match,
  so rows must not be filtered before detection;
* a *relaxed* step takes the first later event that satisfies its predicate;
* ``within`` bounds the whole match: ``last.ts - first.ts <= within``;
* matches may overlap and share events.

Patterns have at most a few steps and no loops, so look-ahead (``following``) and reverse running
minima (``first_later``) cover them. Both are skew-proof: a hot key is cut into time buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.timefns import plus_seconds, time_bucket
from tidepool.operators.ordered import Running, following, running

DEFAULT_BUCKET_SECONDS = 3600


def strict_sequence(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
                    steps: Sequence[Column], carry: Sequence[str],
                    within_seconds: float | None = None,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Matches of ``steps[0]`` directly followed by ``steps[1]``, then ``steps[2]`` ...

    Returns the first event's columns plus ``step2 .. stepN`` structs holding ``carry`` columns
    (and ``ts``) of the following events.
    """
    n = len(steps)
    flagged = df
    for i, p in enumerate(steps):
        flagged = flagged.withColumn(f"_tp_s{i}", F.coalesce(p, F.lit(False)))
    rec = F.struct(*[F.col(c) for c in dict.fromkeys([ts, *carry])],
                   *[F.col(f"_tp_s{i}") for i in range(1, n)])
    order = [ts, *tiebreak]
    nxt = following(flagged, keys, order, time_bucket(ts, bucket_seconds), rec, k=n - 1,
                    prefix="step")
    cond = F.col("_tp_s0")
    for j in range(1, n):
        cond = cond & F.col(f"step{j}").isNotNull() & F.col(f"step{j}._tp_s{j}")
    if within_seconds is not None:
        cond = cond & (F.col(f"step{n - 1}")[ts] <= plus_seconds(ts, within_seconds))
    # steps are numbered from 1 for the first event; rename lead j to step j+1
    out = nxt.where(cond)
    for j in range(n - 1, 0, -1):
        out = out.withColumnRenamed(f"step{j}", f"step{j + 1}")
    return out.drop(*[f"_tp_s{i}" for i in range(n)])


def first_later(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
                predicate: Column, record: Column, out: str,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: ``record`` of the first later event of the key satisfying ``predicate``.

    Computed as a reverse running minimum of ``struct(ts, tiebreak, record)``, which is linear,
    and bucketed by time so that a hot key is spread over tasks.
    """
    order = [ts, *tiebreak]
    cand = F.when(F.coalesce(predicate, F.lit(False)),
                  F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                           record.alias("r")))
    r = running(df, keys, order, time_bucket(ts, bucket_seconds),
                [Running("_tp_fl", "min", cand)], inclusive=False, descending=True)
    return r.withColumn(out, F.col("_tp_fl.r")).drop("_tp_fl")


def not_followed_within(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
                        start: Column, within_seconds: float, horizon: Column,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Events matching ``start`` after which the key has no event at all for ``within``.

    The next event must be more than ``within`` later; with no next event, the timeout counts only
    if ``ts + within`` is at or before ``horizon`` (the end of the observed input). Adds
    ``timeout_ts``.
    """
    order = [ts, *tiebreak]
    nxt = following(df, keys, order, time_bucket(ts, bucket_seconds),
                    F.struct(F.col(ts).alias("t")), k=1, prefix="_tp_n")
    deadline = plus_seconds(ts, within_seconds)
    timed_out = F.when(F.col("_tp_n1").isNull(), deadline <= horizon).otherwise(
        F.col("_tp_n1.t") > deadline)
    return (nxt.where(F.coalesce(start, F.lit(False)) & timed_out)
            .withColumn("timeout_ts", deadline).drop("_tp_n1"))
