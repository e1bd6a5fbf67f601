"""Compute the traffic supply of cells and zones, and filter out inactive zones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.keys import HOURLY_CELL, RULES, ZONE_HOUR
from slotwright.functions.numbers import at_least_zero, sum_or_zero
from slotwright.scale.joins import join_lookup
from slotwright.scale.ordering import exact_quantile
from slotwright.settings import DAY_HOURS, DAY_SECONDS
from slotwright.storage.scratch import materialize

BIG_ZONE_QUANTILE = 0.75
# Through this hour, it is too early in the day to treat a lack of requests as a zone outage.
LAST_OFF_PEAK_HOUR = 7


def compute_cell_caps(slices: DataFrame, cell_key: Sequence[str]) -> DataFrame:
    """Compute each cell's ``cell_cap``. The forecast is repeated on every slice of a cell, so it is never summed."""
    return slices.groupBy(*cell_key).agg(
        at_least_zero(F.max("forecast")).alias("cell_cap")
    )


def filter_real_inventory(slices: DataFrame) -> DataFrame:
    """Keep raw hourly slices with a real zone and valid hour, filling null country and region with ``'0'``."""
    is_real = (F.col("zone_id") > 0) & F.col("hour").between(0, DAY_HOURS - 1)
    return slices.filter(is_real).fillna("0", ["country", "region"])


def compute_zone_hour_forecasts(
    slices: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Sum the positive ``forecast`` values of raw slices per real zone and hour, counting each location once."""
    cells = compute_cell_caps(
        filter_real_inventory(slices).filter(F.col("forecast") > 0),
        [*scope, *HOURLY_CELL],
    )
    return cells.groupBy(*scope, *ZONE_HOUR).agg(F.sum("cell_cap").alias("forecast"))


def hourly_counts(feed: DataFrame) -> DataFrame:
    """Return ``requests`` per zone and hour. Counts are cumulative within an hour, so the maximum is the total."""
    return feed.groupBy("zone_id", "hour_start").agg(
        F.max("requests").alias("requests")
    )


def filter_feed_by_day(feed: DataFrame, day_start: int) -> DataFrame:
    start, end = (
        F.timestamp_seconds(F.lit(seconds))
        for seconds in (day_start, day_start + DAY_SECONDS)
    )
    return feed.filter((F.col("hour_start") >= start) & (F.col("hour_start") < end))


def flag_inactive_zones(
    window_slices: DataFrame, active_zones: DataFrame, current_hour: int
) -> DataFrame:
    """After off-peak hours, flag zones in the top forecast quartile as ``removed`` if not in ``active_zones``."""
    zones = materialize(
        window_slices.filter(F.col("zone_id") > 0)
        .groupBy("zone_id", "hour_window", *RULES, "forecast")
        .count()
        .groupBy("zone_id")
        .agg(
            sum_or_zero("forecast").alias("zone_forecast"),
            F.sum("count").alias("slice_rows"),
        )
    )
    threshold = F.lit(exact_quantile(zones, "zone_forecast", BIG_ZONE_QUANTILE)).cast(
        "double"
    )
    active_flags = active_zones.select(
        "zone_id", F.lit(True).alias("listed")
    ).distinct()
    is_big = F.col("zone_forecast") > threshold
    is_active = F.col("listed").isNotNull()
    return zones.join(active_flags, "zone_id", "left").select(
        "zone_id",
        "zone_forecast",
        threshold.alias("threshold"),
        is_big.alias("is_big"),
        is_active.alias("is_active"),
        (is_big & ~is_active & F.lit(current_hour > LAST_OFF_PEAK_HOUR)).alias(
            "removed"
        ),
        "slice_rows",
    )


def drop_removed_zones(slices: DataFrame, zone_activity: DataFrame) -> DataFrame:
    return join_lookup(
        slices,
        zone_activity.filter("removed").select("zone_id"),
        ["zone_id"],
        "left_anti",
    )
