"""Validation job: run seven checks on a plan against its input, write a report, and raise on failure."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from slotwright.errors import CheckFailedError, InputError
from slotwright.operators.validation import (
    CHECKED_PLAN_COLUMNS,
    FAILED,
    build_validation_report,
)
from slotwright.operators.windows import filter_open_windows
from slotwright.plans.loading import load_folder, set_aside
from slotwright.settings import PlanRun
from slotwright.sources.literals import literal_rows
from slotwright.sources.plan_files import read_plan
from slotwright.storage import files
from slotwright.storage.folders import replacing

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The results of the seven checks, in order."""

    checks: list[Row]

    @property
    def failed(self) -> list[str]:
        return [check.check_name for check in self.checks if check.result == FAILED]

    def as_table(self, spark: SparkSession) -> DataFrame:
        return literal_rows(
            spark,
            self.checks,
            "position bigint, check_name string, result string, offenders bigint",
        )

    def write(self, spark: SparkSession, output_dir: str, name: str) -> None:
        """Write the report to ``<output_dir>/<name>.tsv``, overwriting any existing file."""
        if not name or "/" in name:
            raise ValueError(
                f"a report name must be non-empty and hold no slash: {name!r}"
            )
        lines = [
            "check\tresult",
            *[f"{check.check_name}\t{check.result}" for check in self.checks],
        ]
        with replacing(spark, f"{output_dir}/{name.removesuffix('.tsv')}.tsv") as path:
            files.write_text(spark, path, "\n".join(lines) + "\n")

    def enforce(self) -> None:
        """Log the check results in order, and raise on the first failure."""
        for check in self.checks:
            logger.info(
                "%s: %s (%d offenders)", check.check_name, check.result, check.offenders
            )
            if check.result == FAILED:
                raise CheckFailedError(
                    f"{check.check_name} failed with {check.offenders} offenders"
                )


def run_validation_job(
    spark: SparkSession,
    input_path: str,
    plan_path: str,
    output_dir: str,
    report_name: str,
    run: PlanRun,
    regular_zones: bool = False,
) -> ValidationResult:
    """Validate a TSV plan against its 19-column input files, or 25-column files if ``regular_zones`` is set.

    Input lines with an unparsable number or a missing ID are quarantined in ``<output_dir>/<report_name>_bad_lines``.

    Raises:
        InputError: An input line has the wrong number of columns, or the plan can't be read.
        CheckFailedError: A check failed. The report is written before this is raised.
    """
    layout = "w25" if regular_zones else "w19"
    loaded = load_folder(spark, input_path, layout, require_layout=True)
    if mismatch_count := loaded.counts["width"]:
        first_mismatch = (
            loaded.rejected.filter(F.col("reason") == "width")
            .orderBy("file_name", "line_no")
            .first()
        )
        location = f"line {first_mismatch.line_no} of {first_mismatch.file_name}"
        raise InputError(
            f"{mismatch_count} lines don't have the columns of layout {layout}, such as {location}"
        )
    result = validate(
        loaded.slices,
        read_plan(spark, plan_path, CHECKED_PLAN_COLUMNS),
        run,
        regular_zones,
    )
    result.write(spark, output_dir, report_name)
    set_aside(
        loaded.rejected, f"{output_dir}/{report_name.removesuffix('.tsv')}_bad_lines"
    )
    if rejected_count := loaded.counts["number"] + loaded.counts["id"]:
        logger.warning(
            "%d unreadable input lines were not checked against the plan",
            rejected_count,
        )
    result.enforce()
    return result


def validate(
    slices: DataFrame, plan: DataFrame, run: PlanRun, regular_zones: bool = False
) -> ValidationResult:
    """Run the checks. With ``regular_zones``, only input zone IDs above 0 and plan zone IDs above 1 are included."""
    if regular_zones:
        slices = slices.filter(F.col("zone_id") > 0)
        plan = plan.filter(F.col("zone_id") > 1)
    report = build_validation_report(
        filter_open_windows(slices, run.current_hour),
        plan,
        run.current_hour,
        run.plan_date.year,
    )
    return ValidationResult(sorted(report.collect()))
