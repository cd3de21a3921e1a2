"""Date and time expressions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark timestamps.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket(micros: Column, bucket_micros: int) -> Column:
    """Return the index, from the Unix epoch, of the fixed-width bucket containing ``micros``."""
    return ((micros - F.pmod(micros, F.lit(bucket_micros))) / bucket_micros).cast(
        "long"
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        time_bucket(F.unix_micros(timestamp), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the UTC date as days since the Unix epoch."""
    return time_bucket(F.unix_micros(timestamp), MICROS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(timestamp))
