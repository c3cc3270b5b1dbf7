"""Bucket timestamps by UTC day and hour, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(length: timedelta) -> int:
    """Convert a duration to microseconds."""
    return length // timedelta(microseconds=1)


def period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the number of periods of the given length from the epoch to a timestamp, rounded down."""
    micros = F.unix_micros(timestamp)
    period = F.lit(to_microseconds(length))
    return F.call_function("div", micros - F.pmod(micros, period), period)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, timedelta(days=1)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, timedelta(hours=1)) * 3600)
