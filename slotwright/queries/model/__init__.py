"""The allocation model as tables: variables, hard caps, soft targets and their penalties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.allocation.targets import compute_shortfalls
from slotwright.functions.keys import HOURLY_VARIABLE
from slotwright.operators import hourly, targets
from slotwright.operators.variables import (
    compute_campaign_hour_limits,
    compute_cell_competition,
    is_scored,
    kpi_aggs,
    compute_model_size,
    filter_regular_slices,
    build_window_variables,
)
from slotwright.queries.inputs import (
    DEFAULT_RUN,
    load_prepared_hourly_slices,
    load_prepared_window_slices,
    variables,
)
from slotwright.settings import PlanRun
from slotwright.sources.tables import load_table


def decision_variables(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return one decision variable per slice key, with its upper bound, caps and KPI score."""
    extra_aggs = [*kpi_aggs(is_scored()), F.count("*").alias("slice_rows")]
    return variables(spark, data_dir, run, *extra_aggs).select(
        *HOURLY_VARIABLE,
        "upper_bound",
        "kpi_score",
        "cell_cap",
        "campaign_cap",
        "slice_rows",
    )


def cell_supply_caps(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return the supply cap and number of competing campaigns for each zone, hour and location."""
    return compute_cell_competition(load_prepared_hourly_slices(spark, data_dir, run))


def zone_hour_caps_and_targets(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return the supply cap and soft 20% minimum fill target for each zone and hour."""
    slices = load_prepared_hourly_slices(spark, data_dir, run)
    return targets.compute_zone_hour_targets(
        slices, targets.compute_hourly_penalties(slices)
    )


def zone_fill_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a soft daily minimum fill target for each zone with sufficient traffic."""
    return targets.compute_daily_fill_targets(
        load_table(spark, data_dir, "hourly_slices")
    )


def campaign_caps_and_targets(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return each campaign's hard cap and soft pacing target for the rest of the day."""
    slices = load_prepared_hourly_slices(spark, data_dir, run)
    return targets.compute_campaign_targets(
        slices, targets.compute_hourly_penalties(slices)
    )


def campaign_hour_caps(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return each campaign's hourly cap and the supply available to it in that hour."""
    return compute_campaign_hour_limits(
        load_prepared_hourly_slices(spark, data_dir, run)
    )


def penalty_weights(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return the global penalty weights that balance fill, pacing and KPI targets."""
    return targets.compute_penalty_balances(
        load_prepared_hourly_slices(spark, data_dir, run)
    )


def kpi_goal_tiers(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Split each KPI campaign's goal into three increasing tiers, with the variables that qualify for each."""
    slices = load_prepared_hourly_slices(spark, data_dir, run)
    return targets.compute_goal_tiers(slices, targets.compute_hourly_penalties(slices))


def window_model_targets(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return the window planner's soft targets and penalties: 50% fill, daily quota and three CTR tiers."""
    window_vars = build_window_variables(
        load_prepared_window_slices(spark, data_dir, run)
    )
    shortfalls = compute_shortfalls(
        window_vars.withColumn("buy_at_most", F.lit(0)),
        targets.window_families(window_vars),
    )
    return shortfalls.select(
        "family", "key_text", "target", F.col("penalty").cast("long")
    )


def model_size_report(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Report the size and skew of each constraint family in the hourly model."""
    sellable_slices = hourly.filter_sellable_slices(
        load_table(spark, data_dir, "hourly_slices"), run.strict_goals
    )
    return compute_model_size(hourly.classify_slices(sellable_slices, run.current_hour))
