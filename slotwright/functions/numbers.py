"""Arithmetic helpers with the rounding and null handling that plans rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def at_least_zero(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value between ``low`` and ``high``; null bounds are ignored."""
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero; ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def truncate_toward_zero(value: Column) -> Column:
    """Drop the fractional part of a double."""
    return value - value % 1
