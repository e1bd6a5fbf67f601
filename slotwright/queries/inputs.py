"""Input loading and preparation helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from slotwright.allocation.model import HOURLY_MODEL, merge_slices, with_caps
from slotwright.operators import hourly, windows
from slotwright.operators.drafts import with_draft
from slotwright.operators.variables import build_hourly_variables, filter_regular_slices
from slotwright.settings import PlanRun
from slotwright.sources.tables import load_table

# Default run for queries: 2025-03-12 at 09:00 UTC.
DEFAULT_RUN = PlanRun.at(1741770000)


def load_prepared_hourly_slices(
    spark: SparkSession, data_dir: str, run: PlanRun
) -> DataFrame:
    return hourly.prepare_slices(
        load_table(spark, data_dir, "hourly_slices"), run.current_hour, run.strict_goals
    )


def load_prepared_window_slices(
    spark: SparkSession, data_dir: str, run: PlanRun
) -> DataFrame:
    return windows.prepare(
        load_table(spark, data_dir, "window_slices"), run.current_hour
    )


def variables(
    spark: SparkSession, data_dir: str, run: PlanRun, *extra_aggs: Column
) -> DataFrame:
    return build_hourly_variables(
        load_prepared_hourly_slices(spark, data_dir, run), *extra_aggs
    )


def load_draft_variables(
    spark: SparkSession, data_dir: str, run: PlanRun, *extra_aggs: Column
) -> DataFrame:
    """Load the hourly variables with their draft amounts, without caps."""
    merged = merge_slices(
        filter_regular_slices(load_prepared_hourly_slices(spark, data_dir, run)),
        HOURLY_MODEL,
        *extra_aggs,
    )
    return with_draft(merged, load_table(spark, data_dir, "draft_allocations"))


def drafted_variables(
    spark: SparkSession, data_dir: str, run: PlanRun, *extra_aggs: Column
) -> DataFrame:
    return with_caps(
        load_draft_variables(spark, data_dir, run, *extra_aggs), HOURLY_MODEL
    )
