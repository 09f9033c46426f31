"""UTC time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` precedes ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing a timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    width_micros = F.lit(to_micros(width))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, width_micros), width_micros
    )


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp of a bucket produced by :func:`time_bucket`."""
    return F.timestamp_micros(bucket * to_micros(width))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))
