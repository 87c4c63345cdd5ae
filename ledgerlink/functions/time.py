"""Time-bucket expressions aligned to the Unix epoch, independent of the session
time zone: an hour bucket is a UTC calendar hour, a day bucket a UTC day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
          "day": 86_400_000_000}


def bucket_start(ts: str | Column, micros: int) -> Column:
    """Start of the ``micros``-long epoch-aligned bucket holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def hour_start(ts: str | Column) -> Column:
    return bucket_start(ts, MICROS["hour"])


def day_start(ts: str | Column) -> Column:
    return bucket_start(ts, MICROS["day"])


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in seconds as DOUBLE, to the microsecond."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)
