"""End-to-end jobs over the input tables. Each writes its outputs to scratch storage and returns its result."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.functions.keys import WINDOW_VARIABLE
from slotwright.plans.preprocessing import HOURLY_LAYOUT, preprocess
from slotwright.plans.publishing import publish_plans, read_published
from slotwright.plans.release import release_plan
from slotwright.plans.runs import backfill
from slotwright.plans.validation import validate
from slotwright.plans.windows import (
    BASIC_LAYOUT,
    plan_loaded_slices,
    plan_windows,
    publish_window_plan,
)
from slotwright.queries.inputs import DEFAULT_RUN
from slotwright.settings import PlanOutput, PlanRun
from slotwright.sources.tables import load_table
from slotwright.storage.scratch import scratch_path

logger = logging.getLogger(__name__)

WINDOW_COLUMNS = (
    *WINDOW_VARIABLE,
    "start_time",
    "end_time",
    "weight",
    "predicates",
    "buy_at_most",
    "slice_id",
)


def window_plan_job(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Build and publish the window plan. Return one row per allocated variable, with its predicates."""
    plan = plan_windows(load_table(spark, data_dir, "window_slices"), run)
    publish_window_plan(plan, _scratch_output(spark), run)
    return plan.slices.select(*WINDOW_COLUMNS)


def plan_validation_job(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Validate the submitted window plan against its input and write the report. Return one row per check."""
    return _run_validation(spark, data_dir, run, regular_zones=False)


def regular_zone_validation_job(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Validate regular zones only, for plans that also contain default and programmatic slices."""
    return _run_validation(spark, data_dir, run, regular_zones=True)


def gated_plan_release_job(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Build the window plan and release it unless a check fails. The returned rows list any failed checks."""
    slices = load_table(spark, data_dir, "window_slices")
    plan = plan_windows(slices, run)
    failed_checks = release_plan(
        plan, slices, scratch_path(spark, "release"), run
    ).failed
    return plan.slices.select(
        *WINDOW_VARIABLE,
        *("forecast", "start_time", "end_time", "buy_at_most"),
        F.lit(",".join(failed_checks)).alias("failed_checks"),
        F.lit(not failed_checks).alias("released"),
    )


def plan_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a plan for every archived run, as of that run's hour."""
    return backfill(
        load_table(spark, data_dir, "slice_runs"), scratch_path(spark, "backfill")
    )


def publish_current_and_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived plans and return the contents of the current and hourly directories."""
    output_dir = scratch_path(spark, "published")
    publish_plans(load_table(spark, data_dir, "plan_archive"), output_dir)
    return read_published(spark, output_dir)


def _scratch_output(spark: SparkSession) -> PlanOutput:
    return PlanOutput(scratch_path(spark, "plan"), format="tsv")


def _run_validation(
    spark: SparkSession, data_dir: str, run: PlanRun, regular_zones: bool
) -> DataFrame:
    slices, plan = (
        load_table(spark, data_dir, table)
        for table in ("window_slices", "window_plan_rows")
    )
    report = validate(slices, plan, run, regular_zones)
    report.write(spark, scratch_path(spark, "validation"), "checks")
    return report.as_table(spark)
