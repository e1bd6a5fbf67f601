"""UTC date and hour functions that use epoch arithmetic, so results don't depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwright.functions.numbers import int_div
from slotwright.settings import DAY_SECONDS, HOUR_SECONDS


def hour_of_day(epoch_seconds: Column) -> Column:
    """Return the UTC hour (0 to 23) for epoch seconds of any magnitude or sign."""
    return int_div(F.pmod(epoch_seconds, F.lit(DAY_SECONDS)), HOUR_SECONDS)


def utc_hour(timestamp: Column | str) -> Column:
    return hour_of_day(F.unix_seconds(timestamp))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_day_name(timestamp: Column | str) -> Column:
    """Return the UTC date as a string, such as ``2025-03-12``."""
    return utc_date(timestamp).cast("string")


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the epoch."""
    return F.floor(F.unix_seconds(timestamp) / HOUR_SECONDS)


def from_epoch_hour(hours: Column) -> Column:
    return F.timestamp_seconds(hours * HOUR_SECONDS)
