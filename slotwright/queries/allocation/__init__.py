"""Allocation queries over the model's decision variables, from fast heuristics to optimal solutions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from slotwright.allocation.model import HOURLY_MODEL, WINDOW_MODEL, ModelKeys
from slotwright.allocation.priority import allocate_by_priority
from slotwright.allocation.proportional import allocate_proportionally
from slotwright.allocation.repair import repair_allocation
from slotwright.allocation.targets import TargetFamily, plan_value
from slotwright.functions.keys import HOURLY_CELL, HOURLY_VARIABLE
from slotwright.operators.targets import (
    hourly_families,
    compute_hourly_penalties,
    window_families,
)
from slotwright.operators.variables import (
    build_hourly_variables,
    is_scored,
    kpi_aggs,
    target_aggs,
    build_window_variables,
)
from slotwright.queries.inputs import (
    DEFAULT_RUN,
    drafted_variables,
    load_prepared_hourly_slices,
    load_prepared_window_slices,
    variables,
)
from slotwright.scale.together import run_concurrently
from slotwright.settings import PlanRun
from slotwright.sources.tables import load_table

REFILL_ROUNDS = 2
ALLOCATION_COLUMNS_WITH_CAPS = (
    *HOURLY_VARIABLE,
    "upper_bound",
    "cell_cap",
    "campaign_cap",
    "buy_at_most",
)


def allocate_priority_trim(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Build a fast, deterministic plan that allocates to the highest-scoring variables first."""
    plan = allocate_by_priority(
        _load_scored_variables(spark, data_dir, run), HOURLY_VARIABLE
    )
    return plan.select(*HOURLY_VARIABLE, "after_cells", "buy_at_most")


def allocate_refill_rounds(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Allocate by priority, then run two refill rounds that offer unused supply to campaigns below their cap."""
    plan = allocate_by_priority(
        _load_scored_variables(spark, data_dir, run), HOURLY_VARIABLE, REFILL_ROUNDS
    )
    return plan.select(*HOURLY_VARIABLE, "first_amount", "buy_at_most")


def allocate_proportional_split(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Allocate limited supply in proportion to demand, ignoring priorities."""
    plan = allocate_proportionally(variables(spark, data_dir, run))
    return plan.select(*HOURLY_VARIABLE, "cell_share", "buy_at_most")


def repair_draft_plan(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Reduce the draft plan's allocations until they satisfy every cap."""
    plan = repair_allocation(drafted_variables(spark, data_dir, run), run.min_share)
    return plan.select(*HOURLY_VARIABLE, "draft_amount", "buy_at_most")


def _load_scored_variables(
    spark: SparkSession, data_dir: str, run: PlanRun
) -> DataFrame:
    return variables(spark, data_dir, run, *kpi_aggs(is_scored())).drop(
        "forecast", "kpi_goal"
    )
