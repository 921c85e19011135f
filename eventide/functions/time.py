"""Time arithmetic on event-time columns (all UTC, microsecond precision)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"ms": 1_000, "s": 1_000_000, "min": 60_000_000, "h": 3_600_000_000,
          "d": 86_400_000_000}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds(n: float) -> Column:
    """A day-time interval literal of ``n`` seconds."""
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(n)))


def bucket_of(ts: str | Column, width_seconds: float) -> Column:
    """Epoch-aligned bucket number of a timestamp for a bucket width."""
    width = int(width_seconds * MICROS["s"])
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(width)).cast("long")


def floor_time(ts: str | Column, width_seconds: float) -> Column:
    """Start of the epoch-aligned bucket holding ``ts``."""
    width = int(width_seconds * MICROS["s"])
    return F.timestamp_micros(F.floor(F.unix_micros(col_of(ts)) / F.lit(width)) * F.lit(width))


def epoch_ms(ts: str | Column) -> Column:
    return F.unix_millis(col_of(ts))


def millis_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))) / F.lit(1000)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS["d"])).cast("int"))
