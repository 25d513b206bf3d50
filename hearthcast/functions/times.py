"""Bucket timestamps by UTC day, hour or other interval, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_millis,
    unix_millis,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def time_bucket(timestamp: Column | str, interval_ms: int) -> Column:
    """Return the index of the ``interval_ms`` bucket containing ``timestamp``, counted from the epoch."""
    return floor(unix_millis(timestamp) / interval_ms)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, DAY_MS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_millis(time_bucket(timestamp, HOUR_MS) * HOUR_MS)


def millis_between(start: Column | str, end: Column | str) -> Column:
    return unix_millis(end) - unix_millis(start)
