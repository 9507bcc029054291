"""Time conversions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a ``timestamp_ntz`` literal."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_ntz(seconds: str | Column) -> Column:
    """Epoch seconds to a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", col_of(seconds), epoch_ntz())


def millis_to_ntz(millis: str | Column) -> Column:
    """Epoch milliseconds to a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", col_of(millis), epoch_ntz())


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds (decimal, microsecond precision) for ``timestamp_ntz`` values.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval without consulting the
    session time zone (``timestamp_diff`` would convert both to the session zone first, which
    shifts wall-clock times that fall into a daylight-saving gap).
    """
    interval = col_of(end) - col_of(start)
    return interval.cast("interval second").cast("decimal(24,6)")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` (read as UTC wall clock)."""
    return (seconds_between(epoch_ntz(), ts) * F.lit(1_000_000)).cast("long")


def plus_seconds(ts: str | Column, seconds: float) -> Column:
    """``ts`` shifted by a (possibly fractional) number of seconds; keeps the column type."""
    return F.timestamp_add("MICROSECOND", F.lit(int(round(seconds * 1_000_000))), col_of(ts))


def time_bucket(ts: str | Column, width_seconds: int) -> Column:
    """Order-preserving coarse bucket of a timestamp: whole ``width_seconds`` since the epoch.

    Ordered per-key operators split each key by this bucket so that one hot key is spread over
    many tasks instead of landing in a single one.
    """
    return F.floor(epoch_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("long")


def window_start(ts: str | Column, width_seconds: int, offset_seconds: int = 0) -> Column:
    """Start of the tumbling window of ``width_seconds`` (aligned to the epoch) holding ``ts``."""
    us = width_seconds * 1_000_000
    start_us = F.floor((epoch_micros(ts) - F.lit(offset_seconds * 1_000_000)) / F.lit(us)) * F.lit(us)
    return F.timestamp_add("MICROSECOND", start_us.cast("long") + F.lit(offset_seconds * 1_000_000),
                           epoch_ntz())


def format_ntz(ts: str | Column, sep: str = " ", millis: bool = False) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.SSS]`` text of a ``timestamp_ntz`` built from its calendar fields.

    Unlike ``date_format``, this never passes through the session time zone, so wall-clock
    times inside a daylight-saving gap of that zone print as stored.
    """
    t = col_of(ts)
    sec = F.date_part(F.lit("SECOND"), t)
    whole = F.floor(sec).cast("int")
    fields = [F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), whole]
    pattern = "%04d-%02d-%02d" + sep + "%02d:%02d:%02d"
    if millis:
        fields.append(F.floor((sec - whole) * 1000).cast("int"))
        pattern += ".%03d"
    return F.when(t.isNotNull(), F.format_string(pattern, *fields))


def ntz_to_instant(ts: str | Column) -> Column:
    """A ``timestamp_ntz`` (UTC wall clock) as the ``timestamp`` of the same instant.

    Needed where Spark requires ``timestamp`` (watermarks); unlike a cast it ignores the session
    time zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def instant_to_ntz(ts: str | Column) -> Column:
    """A ``timestamp`` instant as its UTC wall-clock ``timestamp_ntz`` (the inverse of the above)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(ts)), epoch_ntz())
