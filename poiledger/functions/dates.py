"""Date and timestamp expressions that are independent of the session and system time zones."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def period_number(timestamp: str | Column, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: str | Column) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY_SECONDS).cast("int"))


def local_day(timestamp: str | Column, timezone: str) -> Column:
    """Return the calendar date in ``timezone``, accounting for daylight saving time."""
    return utc_day(F.from_utc_timestamp(timestamp, timezone))


def utc_hour(timestamp: str | Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def utc_midnight(day: date) -> Column:
    return F.lit(datetime.combine(day, time(), UTC))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)
