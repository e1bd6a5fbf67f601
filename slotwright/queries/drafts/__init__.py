"""Queries that audit and score the draft plan in ``draft_allocations``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from slotwright.allocation.targets import compute_shortfalls
from slotwright.operators.targets import (
    Penalties,
    compute_hourly_penalties,
    hourly_volume_families,
)
from slotwright.operators.variables import (
    hour_cap_agg,
    filter_regular_slices,
    target_aggs,
)
from slotwright.queries.inputs import (
    DEFAULT_RUN,
    load_draft_variables,
    drafted_variables,
    load_prepared_hourly_slices,
)
from slotwright.scale.together import run_concurrently
from slotwright.settings import PlanRun
from slotwright.sources.tables import load_table
from slotwright.storage.scratch import materialize

logger = logging.getLogger(__name__)


def target_shortfalls(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Compute the draft plan's shortfall against each zone-hour fill target and campaign pacing target."""
    allocation, penalties = _load_draft_with_penalties(spark, data_dir, run)
    shortfalls = compute_shortfalls(allocation, hourly_volume_families(penalties))
    return shortfalls.select(
        "family", "key_text", "target", "achieved", "shortfall", "cost"
    )


def _load_draft_with_penalties(
    spark: SparkSession, data_dir: str, run: PlanRun
) -> tuple[DataFrame, Penalties]:
    allocation, penalties = run_concurrently(
        spark,
        lambda: drafted_variables(spark, data_dir, run, *target_aggs()),
        lambda: compute_hourly_penalties(
            load_prepared_hourly_slices(spark, data_dir, run)
        ),
    )
    return allocation, penalties
