"""Window planning jobs that turn slices with hour windows and targeting rules into bundles with predicates."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.allocation.layout import lay_out
from slotwright.allocation.model import WINDOW_MODEL
from slotwright.functions.keys import RULES, WINDOW_VARIABLE, key_text
from slotwright.functions.targeting import build_predicates
from slotwright.operators import windows
from slotwright.operators.assembly import is_bought, with_slice_ids
from slotwright.operators.targets import window_families
from slotwright.operators.variables import build_window_variables
from slotwright.plans.common import Plan, allocate, outcome, write_plan
from slotwright.plans.loading import LoadedSlices, load_folder
from slotwright.scale.together import run_concurrently
from slotwright.settings import PlanOutput, PlanRun
from slotwright.sources.bundles import WINDOW_FIELDS
from slotwright.storage.folders import recover, replacing

KPI_LAYOUT, BASIC_LAYOUT = "w24", "w19"


def run_window_job(
    spark: SparkSession, input_path: str, output: PlanOutput, run: PlanRun
) -> Plan:
    """Build and publish a plan from 24-column slice files. A file with any other layout fails the job."""
    recover(spark, f"{output.folder}/{output.name}")
    plan = plan_loaded_slices(
        load_folder(spark, input_path, KPI_LAYOUT, require_layout=True), run
    )
    publish_window_plan(plan, output, run)
    return plan


def run_basic_job(
    spark: SparkSession, input_path: str, output: PlanOutput, run: PlanRun
) -> Plan:
    """Build and publish a plan from 19-column slice files, which have no KPI goals. Invalid lines are quarantined."""
    recover(spark, f"{output.folder}/{output.name}")
    plan = plan_loaded_slices(load_folder(spark, input_path, BASIC_LAYOUT), run)
    publish_window_plan(plan, output, run)
    return plan


def plan_loaded_slices(loaded: LoadedSlices, run: PlanRun) -> Plan:
    return plan_windows(loaded.slices, run).loaded_from(loaded)


def plan_windows(slices: DataFrame, run: PlanRun) -> Plan:
    """Allocate the open windows, then assign slice IDs to the bought variables and build their predicates."""
    spark = slices.sparkSession
    variables = build_window_variables(windows.prepare(slices, run.current_hour))
    get_families = cache(lambda: window_families(variables))
    malformed = windows.malformed_windows(slices)
    (allocation, solver_report), malformed_count, _ = run_concurrently(
        spark,
        lambda: allocate(lay_out(variables, WINDOW_MODEL), run, get_families),
        malformed.count,
        get_families,
    )
    bought = allocation.filter(is_bought()).select(
        *WINDOW_VARIABLE,
        key_text(RULES).alias("features"),
        "forecast",
        F.col("upper_bound").alias("remaining"),
        *("start_time", "end_time", "weight", "buy_at_most"),
    )
    plan_slices, metrics = run_concurrently(
        spark,
        lambda: with_slice_ids(bought, WINDOW_VARIABLE, run.run_time),
        lambda: outcome(allocation, get_families()),
    )
    report = {"malformed_windows": malformed_count, **solver_report, **metrics}
    return Plan(
        plan_slices.withColumn("predicates", build_predicates()),
        report,
        {"malformed_windows": malformed},
    )


def publish_window_plan(plan: Plan, output: PlanOutput, run: PlanRun) -> None:
    with replacing(plan.slices.sparkSession, f"{output.folder}/{output.name}") as path:
        write_plan(
            plan,
            [path],
            WINDOW_FIELDS,
            run.strategy_id,
            with_table=output.format == "tsv",
        )
