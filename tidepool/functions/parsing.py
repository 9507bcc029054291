"""Parsers for the raw inputs: sensor lines, login statuses and JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidepool.functions.timefns import col_of, seconds_to_ntz


# Epoch seconds of the years 1 to 9999, which timestamps can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _only_sign_and_digits(text: Column) -> Column:
    """True when ``text`` holds only digits and signs.

    Together with a successful integer cast (which rejects misplaced signs) this is exactly the
    base-10 integer form ``[+-]?[0-9]+``, checked with a character translation instead of a
    regular expression, which is much cheaper per row.
    """
    return F.translate(text, "0123456789+-", "") == ""


def sensor_fields(line: str | Column, trim: bool = True) -> Column:
    """Parse a ``sensor_id,ts,vc`` line into a struct.

    Fields are split on every comma (empty pieces kept). With ``trim`` spaces are removed from
    each field first. The struct holds ``n_fields``, the three texts, the typed ``ts`` (epoch
    seconds of the years 1 to 9999, bigint) and ``vc`` (int), and ``valid``: exactly three fields, a
    non-empty id and two base-10 integers in range.
    """
    parts = F.split(col_of(line), ",", -1)
    pick = (lambda i: F.trim(F.get(parts, i))) if trim else (lambda i: F.get(parts, i))
    sid, ts_text, vc_text = pick(0), pick(1), pick(2)
    ts = F.when(_only_sign_and_digits(ts_text), ts_text.try_cast("bigint"))
    ts = F.when(ts.between(FIRST_SECOND, LAST_SECOND), ts)
    vc = F.when(_only_sign_and_digits(vc_text), vc_text.try_cast("int"))
    valid = ((F.size(parts) == 3) & (F.coalesce(sid, F.lit("")) != "")
             & ts.isNotNull() & vc.isNotNull())
    return F.struct(
        F.size(parts).alias("n_fields"),
        sid.alias("sensor_id"),
        ts_text.alias("ts_text"),
        vc_text.alias("vc_text"),
        ts.alias("ts"),
        vc.alias("vc"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def valid_readings(lines, with_ingest: bool = True):
    """Valid sensor readings of a ``(line_no, ingest_ts, line)`` DataFrame, typed.

    Output: ``line_no, sensor_id, event_ts, vc[, ingest_ts]``; invalid lines are dropped.
    Works on batch and streaming input alike.
    """
    p = lines.select("line_no", "ingest_ts", sensor_fields("line").alias("p"))
    cols = [F.col("line_no"), F.col("p.sensor_id").alias("sensor_id"),
            seconds_to_ntz("p.ts").alias("event_ts"), F.col("p.vc").alias("vc")]
    if with_ingest:
        cols.append(F.col("ingest_ts"))
    return p.where(F.col("p.valid")).select(*cols)


def login_status(status: str | Column) -> Column:
    """Normalised login status: trimmed and lower-cased; 'fail', 'success' or anything else."""
    return F.lower(F.trim(col_of(status)))


def parse_with_fallback(line: str | Column, fields: list[tuple[str, str]],
                        default: list[object], sep: str = ",") -> Column:
    """Parse a delimited line into a struct of typed, trimmed fields, or a whole default row.

    ``fields`` lists (name, type). When the field count differs or any field fails its cast, every
    field takes its value from ``default`` and ``is_malformed`` is true, so bad lines flow on
    instead of failing the job.
    """
    parts = F.split(col_of(line), sep, -1)
    typed = [F.trim(F.get(parts, i)).try_cast(t) for i, (_, t) in enumerate(fields)]
    ok = F.size(parts) == len(fields)
    for v in typed:
        ok = ok & v.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    cols = [F.when(ok, v).otherwise(F.lit(d).cast(t)).alias(n)
            for v, (n, t), d in zip(typed, fields, default)]
    return F.struct(*cols, (~ok).alias("is_malformed"))
