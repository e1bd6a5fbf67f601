"""Jobs that preprocess slices without running a planner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.functions.numbers import sum_or_zero
from slotwright.operators import hourly
from slotwright.operators.defaults import with_budgets
from slotwright.operators.supply import drop_removed_zones, flag_inactive_zones
from slotwright.plans.common import Plan, write_accounts
from slotwright.plans.loading import LoadedSlices, load_folder
from slotwright.settings import PlanRun
from slotwright.sources.active_zones import read_active_zones
from slotwright.sources.schemas import COUNTER_COLUMNS
from slotwright.sources.tables import read_table
from slotwright.storage.folders import replacing

HOURLY_LAYOUT = "h23"
PREPROCESSED_COLUMNS = (
    *"file_name line_no slice_class hour zone_id country region campaign_id banner_id forecast".split(),
    *COUNTER_COLUMNS,
    *("remaining", "kpi_type", "buy_at_most"),
)


def run_preprocess_job(
    spark: SparkSession, input_path: str, output_dir: str, run: PlanRun
) -> Plan:
    """Preprocess a directory of 23-column slice files into Parquet under ``<output_dir>/preprocessed``."""
    result = preprocess(load_folder(spark, input_path, HOURLY_LAYOUT), run)
    with replacing(spark, f"{output_dir}/preprocessed") as path:
        result.slices.write.parquet(f"{path}/slices")
        write_accounts(result, path)
    return result


def preprocess(loaded: LoadedSlices, run: PlanRun) -> Plan:
    """Prepare regular and budgeted default slices under the strict goal rule, one row per retained input line."""
    prepared = hourly.prepare_slices_strict(loaded.slices, run.current_hour)
    slices = with_budgets(prepared, run.default_share).select(*PREPROCESSED_COLUMNS)
    return Plan(
        slices, _count_rows_by_stage(loaded.slices, run.current_hour)
    ).loaded_from(loaded)


def run_inactive_zone_job(
    spark: SparkSession,
    slices_path: str,
    active_zones_path: str,
    output_dir: str,
    run: PlanRun,
) -> DataFrame:
    """Filter Parquet window slices by a comma-separated list of active zones."""
    slices = read_table(spark, slices_path, "window_slices")
    return remove_inactive_zones(
        slices,
        read_active_zones(spark, active_zones_path),
        output_dir,
        run.current_hour,
    )


def remove_inactive_zones(
    slices: DataFrame, active_zones: DataFrame, output_dir: str, current_hour: int
) -> DataFrame:
    """Write slices to ``<output_dir>/slices``, excluding large inactive zones, and return each zone's status."""
    zone_status = flag_inactive_zones(slices, active_zones, current_hour)
    with replacing(slices.sparkSession, f"{output_dir}/slices") as path:
        drop_removed_zones(slices, zone_status).write.parquet(path)
    return zone_status


def _count_rows_by_stage(slices: DataFrame, current_hour: int) -> dict:
    has_goal = hourly.has_goal(strict=True)
    is_eligible = has_goal & hourly.has_forecast_or_unknown()
    stage_filters = {
        "read": F.lit(True),
        "goal": has_goal,
        "forecast": is_eligible,
        **{
            name: is_eligible & (hourly.slice_class(current_hour) == name)
            for name in (hourly.REGULAR, hourly.DEFAULT)
        },
        "programmatic": is_eligible & F.col("is_programmatic"),
    }
    counts = (
        slices.groupBy("campaign_id")
        .agg(
            *[
                F.count_if(condition).alias(stage)
                for stage, condition in stage_filters.items()
            ]
        )
        .agg(
            *[sum_or_zero(stage) for stage in stage_filters],
            F.count_if(F.col("forecast") > 0),
        )
        .first()
    )
    return {"rows": dict(zip(stage_filters, counts)), "campaigns": counts[-1]}
