"""Deterministic train/holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partkin.functions.utc import utc_day_number


def is_held_out(key: Column) -> Column:
    """Return true for about 20% of keys: those whose CRC-32 is divisible by 5."""
    return F.crc32(key.cast("binary")) % 5 == 0


def first_held_out_day(search_log: DataFrame, days: int) -> int:
    """Return the day number on which the log's last ``days`` UTC dates begin."""
    last_day = search_log.select(utc_day_number(F.max("search_ts"))).first()[0]
    return (last_day or 0) - days + 1
