"""Plan, validate and release in a single job, so the ad server never loads an unvalidated plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwright.operators.validation import CHECKED_PLAN_COLUMNS
from slotwright.plans.common import CURRENT, TABLE, Plan, write_plan
from slotwright.plans.loading import load_folder
from slotwright.plans.validation import ValidationResult, validate
from slotwright.plans.windows import KPI_LAYOUT, plan_loaded_slices
from slotwright.settings import PlanRun
from slotwright.sources.bundles import WINDOW_FIELDS
from slotwright.sources.plan_files import read_plan
from slotwright.storage.folders import promote, recover_all, staging_path


def run_release_job(
    spark: SparkSession, input_path: str, output_dir: str, run: PlanRun
) -> Plan:
    """Build and release a plan from a directory of 24-column slice files. Raise if validation fails."""
    recover_all(spark, output_dir)
    loaded = load_folder(spark, input_path, KPI_LAYOUT, require_layout=True)
    plan = plan_loaded_slices(loaded, run)
    release_plan(plan, loaded.slices, output_dir, run).enforce()
    return plan


def release_plan(
    plan: Plan, slices: DataFrame, output_dir: str, run: PlanRun
) -> ValidationResult:
    """Stage a plan, validate the staged output, and promote it to ``<output_dir>/current`` unless a check fails.

    ``<output_dir>/checks.tsv`` is written either way, and a rejected plan stays in staging for inspection.
    """
    spark = slices.sparkSession
    recover_all(spark, output_dir)
    current_dir = f"{output_dir}/{CURRENT}"
    staging_dir = staging_path(current_dir)
    write_plan(plan, [staging_dir], WINDOW_FIELDS, run.strategy_id, with_table=True)
    result = validate(
        slices, read_plan(spark, f"{staging_dir}/{TABLE}", CHECKED_PLAN_COLUMNS), run
    )
    result.write(spark, output_dir, "checks")
    if not result.failed:
        promote(spark, staging_dir, current_dir)
    return result
