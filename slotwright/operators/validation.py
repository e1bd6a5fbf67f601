"""Validation checks for a window plan against the open slices it was built from.

Each check has a function that returns its detail rows, and ``build_validation_report`` counts the violations.
"""

from __future__ import annotations

import calendar
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.clock import hour_of_day
from slotwright.functions.keys import WINDOW_CELL
from slotwright.functions.numbers import or_zero, sum_or_zero
from slotwright.operators.supply import compute_cell_caps
from slotwright.operators.windows import DELIVERY_SLACK
from slotwright.scale.tally import tally
from slotwright.settings import DAY_HOURS

PASSED = "Passed"
WARNING = "Warning"
FAILED = "Failed"
CHECKED_PLAN_COLUMNS = (
    "zone_id",
    "campaign_id",
    "start_time",
    "end_time",
    "forecast",
    "buy_at_most",
)


def find_missing_campaigns(open_slices: DataFrame, plan: DataFrame) -> DataFrame:
    """Return campaigns that have open slices but no rows in the plan."""
    campaigns = open_slices.groupBy("campaign_id").agg(
        F.count("*").alias("slice_rows"),
        F.count_distinct("zone_id").alias("zones"),
        F.max("needed_daily_quota").alias("quota"),
    )
    return campaigns.join(
        plan.select("campaign_id").distinct(), "campaign_id", "left_anti"
    )


def find_missing_zones(open_slices: DataFrame, plan: DataFrame) -> DataFrame:
    """Return zones that have open slices but no rows in the plan, with their unused supply."""
    zones = open_slices.groupBy("zone_id").agg(
        F.count("*").alias("slice_rows"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )
    supply = (
        compute_cell_caps(open_slices, WINDOW_CELL)
        .groupBy("zone_id")
        .agg(F.sum("cell_cap").alias("supply"))
    )
    return zones.join(plan.select("zone_id").distinct(), "zone_id", "left_anti").join(
        supply, "zone_id", "left"
    )


def check_unit_limits(open_slices: DataFrame, plan: DataFrame) -> DataFrame:
    """Flag planned campaigns that would exceed their ordered units by over 10%. Unknown campaigns have 0 units."""
    order_cols = ("lifetime_impressions", "units")
    orders = open_slices.groupBy("campaign_id").agg(
        F.lit(True).alias("known"), *[F.max(c).alias(c) for c in order_cols]
    )
    delivered, units = map(or_zero, order_cols)
    return (
        plan.groupBy("campaign_id")
        .agg(sum_or_zero("buy_at_most").alias("bought"))
        .join(orders, "campaign_id", "left")
        .select(
            "campaign_id",
            "bought",
            F.col("known").isNotNull().alias("in_input"),
            delivered.alias("lifetime_impressions"),
            units.alias("units"),
            (F.col("bought") + delivered > units * DELIVERY_SLACK).alias("over_limit"),
        )
    )


def find_invalid_dates(plan: DataFrame, year: int) -> DataFrame:
    """Return plan rows whose start or end time is ``missing``, or ``early`` or ``late`` for the given year (UTC)."""
    start, end = (calendar.timegm((y, 1, 1, 0, 0, 0)) for y in (year, year + 1))

    def classify(ts: Column) -> Column:
        return (
            F.when(ts.isNull(), "missing")
            .when(ts < start, "early")
            .when(ts >= end, "late")
            .otherwise("ok")
        )

    state_cols = {
        "start_state": classify(F.col("start_time")),
        "end_state": classify(F.col("end_time")),
    }
    return plan.withColumns(state_cols).filter(
        "start_state != 'ok' OR end_state != 'ok'"
    )


def compute_fill_rates(plan: DataFrame) -> DataFrame:
    """Compute each zone's fill rate (bought / forecast); ``zero_fill`` flags zones with entirely unsold supply."""
    bought = sum_or_zero("buy_at_most")
    forecast = sum_or_zero("forecast")
    return plan.groupBy("zone_id").agg(
        F.count("*").alias("plan_rows"),
        bought.alias("bought"),
        forecast.alias("forecast"),
        F.try_divide(bought, forecast).alias("fill_rate"),
        ((bought == 0) & (forecast != 0)).alias("zero_fill"),
    )


def compute_hour_coverage(plan: DataFrame) -> DataFrame:
    """Count the plan rows, zones and campaigns that can be served in each hour of the day."""
    hour_filters = {hour: _covers_hour(hour) for hour in range(DAY_HOURS)}
    return tally(
        _with_hours(plan),
        "hour",
        hour_filters,
        zones="zone_id",
        campaigns="campaign_id",
    ).select(
        F.col("hour").cast("long"),
        F.col("row_count").alias("plan_rows"),
        "zones",
        "campaigns",
        (F.col("row_count") > 0).alias("covered"),
    )


def build_validation_report(
    open_slices: DataFrame, plan: DataFrame, current_hour: int, year: int
) -> DataFrame:
    """Return one ``(position, check_name, result, offenders)`` row for each of the seven checks."""
    count = F.count("*")
    is_empty = (count == 0).cast("long")
    checks = [
        (
            "check_campaign_presence",
            WARNING,
            find_missing_campaigns(open_slices, plan),
            count,
        ),
        (
            "check_campaign_unit_limit",
            FAILED,
            check_unit_limits(open_slices, plan).filter("over_limit"),
            count,
        ),
        ("check_time", FAILED, find_invalid_dates(plan, year), count),
        ("check_zones", WARNING, compute_fill_rates(plan).filter("zero_fill"), count),
        ("check_zone_presence", WARNING, find_missing_zones(open_slices, plan), count),
        ("check_empty", FAILED, plan, is_empty),
        (
            "check_time_presence",
            FAILED,
            _with_hours(plan).filter(_covers_hour(current_hour)),
            is_empty,
        ),
    ]
    results = [
        df.agg(
            F.lit(position).cast("long").alias("position"),
            F.lit(name).alias("check_name"),
            F.when(violation_count > 0, severity).otherwise(PASSED).alias("result"),
            violation_count.alias("offenders"),
        )
        for position, (name, severity, df, violation_count) in enumerate(
            checks, start=1
        )
    ]
    return reduce(DataFrame.union, results)


def _with_hours(plan: DataFrame) -> DataFrame:
    return plan.withColumns(
        {
            "from_hour": hour_of_day(F.col("start_time")),
            "to_hour": hour_of_day(F.col("end_time")),
        }
    )


def _covers_hour(hour: int) -> Column:
    """Match rows that cover ``hour``. Dates are ignored, so a row ending at or after midnight covers no hours."""
    return F.expr(f"from_hour <= {hour} AND {hour} <= to_hour")
