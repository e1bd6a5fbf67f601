"""Row-level results of each validation check on the submitted window plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwright.operators import validation
from slotwright.operators.windows import filter_open_windows
from slotwright.queries.inputs import DEFAULT_RUN
from slotwright.settings import PlanRun
from slotwright.sources.tables import load_table


def missing_campaigns(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return campaigns that still have open slices today but are missing from the plan."""
    return validation.find_missing_campaigns(
        _load_open_slices(spark, data_dir, run), _load_plan(spark, data_dir)
    )


def missing_zones(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return zones that still have open slices today but are missing from the plan, with their unused supply."""
    return validation.find_missing_zones(
        _load_open_slices(spark, data_dir, run), _load_plan(spark, data_dir)
    )


def campaign_unit_limits(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Check whether each planned campaign would exceed its ordered impressions by more than 10%."""
    return validation.check_unit_limits(
        _load_open_slices(spark, data_dir, run), _load_plan(spark, data_dir)
    )


def plan_date_faults(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return plan rows whose start or end time is not in the year of the run."""
    return validation.find_invalid_dates(
        _load_plan(spark, data_dir), run.plan_date.year
    ).select(
        "zone_id",
        "campaign_id",
        "banner_id",
        "start_time",
        "end_time",
        "buy_at_most",
        "start_state",
        "end_state",
    )


def zone_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's fill rate: the fraction of its forecast that the plan buys."""
    return validation.compute_fill_rates(_load_plan(spark, data_dir))


def plan_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether, and to what extent, the plan's slices cover each hour of the day."""
    return validation.compute_hour_coverage(_load_plan(spark, data_dir))


def _load_open_slices(spark: SparkSession, data_dir: str, run: PlanRun) -> DataFrame:
    return filter_open_windows(
        load_table(spark, data_dir, "window_slices"), run.current_hour
    )


def _load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "window_plan_rows")
