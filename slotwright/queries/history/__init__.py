"""Queries over the history of published plans and archived runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwright.operators import history
from slotwright.plans.publishing import merge_effective_plan
from slotwright.plans.runs import extend_terms_history, upsert_slices
from slotwright.sources.tables import load_table
from slotwright.storage.scratch import scratch_path


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published plan's slice, zone and banner counts and total impressions bought."""
    return history.compute_plan_totals(load_table(spark, data_dir, "plan_archive"))


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each published plan against the previous one, reporting additions, removals and changes."""
    return history.diff_consecutive_plans(load_table(spark, data_dir, "plan_archive"))


def plan_in_force_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge replans into the day's effective plan, overwriting upcoming hours and keeping those already served."""
    return merge_effective_plan(
        load_table(spark, data_dir, "plan_archive"), scratch_path(spark, "in-force")
    )


def current_slices_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into one current row per slice, flagging slices that are no longer present."""
    return upsert_slices(
        load_table(spark, data_dir, "slice_runs"), scratch_path(spark, "slices")
    )


def campaign_terms_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each campaign's quota, units and KPI goal."""
    return extend_terms_history(
        load_table(spark, data_dir, "slice_runs"), scratch_path(spark, "terms")
    )


def plan_versus_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's current-hour allocation per banner with actual delivery as of the next run."""
    return history.compare_delivery_to_plan(
        load_table(spark, data_dir, "slice_runs"),
        load_table(spark, data_dir, "plan_archive"),
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's supply forecasts with actual requests, by forecast horizon."""
    runs, requests = (
        load_table(spark, data_dir, table) for table in ("slice_runs", "zone_requests")
    )
    return history.compute_forecast_errors(runs, requests)
