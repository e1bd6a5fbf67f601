"""Queries that assign IDs, compile targeting predicates and export plans for the ad server and the validator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwright.functions.keys import RULES
from slotwright.functions.targeting import build_predicates, rules_or_any
from slotwright.plans.publishing import read_bundles, write_bundles, write_window_table
from slotwright.queries.inputs import DEFAULT_RUN
from slotwright.settings import PlanRun
from slotwright.sources.tables import load_table
from slotwright.storage.scratch import scratch_path


def targeting_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON predicate tree for each distinct zone and targeting rule set in the window plan."""
    plan = load_table(spark, data_dir, "window_plan_rows")
    return (
        plan.withColumns(rules_or_any())
        .select("zone_id", *RULES)
        .distinct()
        .withColumn("predicates", build_predicates())
    )


def write_plan_bundles(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Write each archived plan as JSON Lines with up to ten slices per line, then read the slices back."""
    archive = load_table(spark, data_dir, "plan_archive")
    output_dir = scratch_path(spark, "bundles")
    write_bundles(archive, output_dir, run.strategy_id)
    leading_cols = (
        "slice_id",
        "published_at",
        "strategy_id",
        "bundle_id",
        "bundle_size",
    )
    return read_bundles(spark, output_dir).select(
        *leading_cols, *archive.drop(*leading_cols).columns
    )
