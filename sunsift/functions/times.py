"""UTC date and time helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_seconds,
)


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / 3_600) * 3_600)
