"""Queries that clean slices and report on their data quality."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slotwright.functions.keys import HOURLY_CELL, WINDOW_CELL
from slotwright.operators import hourly, windows
from slotwright.operators.supply import filter_feed_by_day
from slotwright.plans.preprocessing import remove_inactive_zones
from slotwright.queries.inputs import (
    DEFAULT_RUN,
    load_prepared_hourly_slices,
    load_prepared_window_slices,
)
from slotwright.settings import PlanRun
from slotwright.sources.schemas import COUNTER_COLUMNS
from slotwright.sources.tables import load_table
from slotwright.storage.scratch import scratch_path


def prepare_hourly_slices(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return cleaned hourly slices, classified as regular or default, with campaign totals and remaining impressions."""
    return load_prepared_hourly_slices(spark, data_dir, run).select(
        *(
            "slice_class",
            *HOURLY_CELL,
            "features",
            "campaign_id",
            "banner_id",
            "forecast",
            "kpi_forecast",
        ),
        *COUNTER_COLUMNS,
        *"needed_daily_quota skip_daily_goal units weight remaining kpi_type kpi_goal is_programmatic".split(),
    )


def prepare_daily_quota_slices(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Prepare hourly slices with ``strict_goals`` enabled, keeping only campaigns with a daily quota."""
    return prepare_hourly_slices(spark, data_dir, replace(run, strict_goals=True))


def malformed_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hour windows that no planner can parse, and the impact of each."""
    return windows.count_malformed_windows(load_table(spark, data_dir, "window_slices"))


def campaign_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's delivered totals, remaining impressions and double-counted banners."""
    return hourly.compute_campaign_metrics(
        hourly.filter_sellable_slices(load_table(spark, data_dir, "hourly_slices"))
    )


def expand_hour_windows(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Expand supply per hour window into supply per zone and remaining hour."""
    return windows.compute_hourly_supply(
        load_table(spark, data_dir, "window_slices"), run.current_hour
    )


def inactive_big_zones(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Remove large zones missing from today's request feed. Return one row per zone with the outcome and reason."""
    todays_requests = filter_feed_by_day(
        load_table(spark, data_dir, "zone_requests"), run.day_start
    )
    slices = load_table(spark, data_dir, "window_slices")
    return remove_inactive_zones(
        slices, todays_requests, scratch_path(spark, "active"), run.current_hour
    )


def dynamic_kpi_goals(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Compute the click-through rate each CTR campaign now needs to meet its goal today and by campaign end."""
    return windows.compute_dynamic_goals(
        load_prepared_window_slices(spark, data_dir, run)
    )
