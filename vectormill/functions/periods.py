"""Truncate timestamps to the UTC day or hour, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def utc_day(column: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(column: str) -> Column:
    hours = floor(unix_seconds(column) / SECONDS_PER_HOUR)
    return timestamp_seconds(hours * SECONDS_PER_HOUR)
