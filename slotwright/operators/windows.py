"""Transformations for slices that span an hour window and use targeting rules instead of a single location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.keys import RULES, WINDOW_CELL, key_text
from slotwright.functions.numbers import at_least_zero, clamp, or_zero
from slotwright.functions.targeting import rules_or_any
from slotwright.operators.hourly import has_goal, effective_kpi_type
from slotwright.operators.supply import compute_cell_caps
from slotwright.settings import DAY_HOURS

WINDOW_PATTERN = r"\A[0-9]{1,2},[0-9]{1,2}\z"
# Overdelivery allowance, as a multiplier on a campaign's remaining impressions.
DELIVERY_SLACK = 1.1


def _parse_window_hours() -> dict[str, Column]:
    indexes = {"first_hour": 1, "last_hour": -1}
    return {
        name: F.substring_index("hour_window", ",", index).try_cast("long")
        for name, index in indexes.items()
    }


def _is_well_formed() -> Column:
    first, last = _parse_window_hours().values()
    return F.coalesce(
        F.col("hour_window").rlike(WINDOW_PATTERN)
        & (first <= last)
        & (last < DAY_HOURS),
        F.lit(False),
    )


def malformed_windows(slices: DataFrame) -> DataFrame:
    """Return slices whose window is not a ``first,last`` pair of valid hours with ``first <= last``."""
    return slices.filter(~_is_well_formed())


def count_malformed_windows(slices: DataFrame) -> DataFrame:
    """Count the excluded slices and their campaigns for each malformed ``hour_window`` value."""
    counts = F.count("*").alias("slice_rows"), F.count_distinct("campaign_id").alias(
        "campaigns"
    )
    return malformed_windows(slices).groupBy("hour_window").agg(*counts)


def filter_open_windows(slices: DataFrame, current_hour: int) -> DataFrame:
    """Keep slices whose window is well formed and has not ended, adding ``first_hour`` and ``last_hour``."""
    return (
        slices.filter(_is_well_formed())
        .withColumns({**_parse_window_hours(), **rules_or_any()})
        .filter(F.col("last_hour") >= current_hour)
    )


def prepare(slices: DataFrame, current_hour: int) -> DataFrame:
    """Prepare slices for the window planner, prorating the forecast of a started window to its remaining hours."""
    first = F.col("first_hour")
    last = F.col("last_hour")
    forecast = or_zero("forecast")
    open_fraction = (last - current_hour + 1) / (last - first + 1)
    remaining = F.when(
        ~F.col("skip_daily_goal"),
        F.col("needed_daily_quota") - F.col("today_impressions"),
    ).otherwise(F.col("units") - F.col("lifetime_impressions"))
    return filter_open_windows(slices.filter(has_goal()), current_hour).withColumns(
        {
            "features": key_text(RULES),
            "forecast": F.when(first > current_hour, forecast).otherwise(
                F.round(forecast * open_fraction).cast("long")
            ),
            "remaining": F.floor(at_least_zero(remaining) * DELIVERY_SLACK),
            "kpi_type": effective_kpi_type(),
        }
    )


def compute_hourly_supply(slices: DataFrame, current_hour: int) -> DataFrame:
    """Compute supply per zone (``zone_id > 0``) and open hour, spreading cell forecasts evenly over their windows."""
    first = F.col("first_hour")
    last = F.col("last_hour")
    cells = compute_cell_caps(
        filter_open_windows(slices.filter(F.col("zone_id") > 0), current_hour),
        WINDOW_CELL,
    )
    return (
        cells.withColumn(
            "hour", F.explode(F.sequence(F.greatest(first, F.lit(current_hour)), last))
        )
        .groupBy("zone_id", "hour")
        .agg(
            F.count("*").alias("cells"),
            F.sum(F.col("cell_cap") / (last - first + 1)).alias("supply"),
        )
    )


def compute_dynamic_goals(prepared: DataFrame) -> DataFrame:
    """Compute the click rate each CTR campaign needs from now on to meet its goal by campaign end and by end of day."""
    input_cols = (
        "kpi_goal",
        "units",
        "lifetime_impressions",
        "lifetime_metric_numerator",
        "remaining",
    )
    goal, units, delivered, clicks, remaining = (F.col(name) for name in input_cols)

    def required_ctr(
        final_impressions: Column, remaining_impressions: Column
    ) -> Column:
        rate = F.try_divide(goal * final_impressions - clicks, remaining_impressions)
        return F.when(rate.isNotNull(), clamp(rate, 0.0, 1.0))

    goal_cols = ("lifetime_goal", "daily_goal")
    return (
        prepared.filter(F.col("kpi_type") == "CTR")
        .groupBy("campaign_id")
        .agg(*[F.max(or_zero(name)).cast("double").alias(name) for name in input_cols])
        .select(
            "campaign_id",
            required_ctr(units, units - delivered).alias("lifetime_goal"),
            required_ctr(delivered + remaining, remaining).alias("daily_goal"),
        )
        .withColumns(
            {"goal_low": F.least(*goal_cols), "goal_high": F.greatest(*goal_cols)}
        )
    )
