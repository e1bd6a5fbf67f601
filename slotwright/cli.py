"""Command-line interface: ``python -m slotwright <job> ...``."""

from __future__ import annotations

import argparse
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from slotwright.errors import InputError, PlanningError
from slotwright.operators.families import DELIVERY_FAMILIES
from slotwright.plans import (
    hourly,
    preprocessing,
    publishing,
    release,
    runs,
    validation,
    windows,
    zone_hours,
)
from slotwright.plans.common import Plan
from slotwright.plans.configured import run_configured_job
from slotwright.plans.export import run_export_job
from slotwright.queries.catalog import QUERIES
from slotwright.session import build_session
from slotwright.settings import DAY_SECONDS, OUTPUT_FORMATS, PlanOutput, PlanRun
from slotwright.sources.tables import read_stream, read_table
from slotwright.storage import files
from slotwright.storage.folders import replacing
from slotwright.streaming.base import TableKeeper
from slotwright.streaming.ingest import start_ingest
from slotwright.streaming.runs import CampaignRemaining, HourlyReplanner
from slotwright.streaming.traffic import ActiveZones, PlanVersusTraffic, ZoneOutages

OPTIONS = {
    "--name": {
        "default": PlanOutput.name,
        "help": "name of the plan, without dot or slash",
    },
    "--format": {
        "choices": OUTPUT_FORMATS,
        "default": PlanOutput.format,
        "help": "tsv adds a table to the bundles",
    },
    "--strategy-id": {
        "type": int,
        "help": "buying strategy named in the bundles (default: -1)",
    },
    "--run-time": {"type": int, "help": "epoch seconds of the run (default: now)"},
    "--date": {
        "type": date.fromisoformat,
        "help": "day of the run (default: that of the run time)",
    },
    "--hour": {
        "type": int,
        "dest": "current_hour",
        "help": "current UTC hour (default: that of the run time)",
    },
    "--default-share": {
        "type": float,
        "help": "share kept for default slices (default: 0.2)",
    },
    "--min-share": {
        "type": float,
        "help": "share of the best plan to reach; 1 is exact (default: 0.95)",
    },
    "--strict-goals": {
        "action": "store_true",
        "help": "plan only campaigns with a daily quota",
    },
    "--soft-targets": {
        "action": "store_true",
        "help": "trade volume against fill, pacing and KPI targets",
    },
    "--gzip": {"action": "store_true", "help": "compress the parts of the model"},
    "--families": {
        "help": "JSON file with a list of constraint families (default: the delivery families)"
    },
    "--runs-per-commit": {
        "type": int,
        "default": runs.RUNS_PER_COMMIT,
        "help": "runs that a stop may have to redo",
    },
    "--plan": {"required": True, "help": "tab-separated plan file or folder"},
    "--report-name": {"default": "checks", "help": "name of the written report"},
    "--regular-zones": {
        "action": "store_true",
        "help": "read 25 columns and check real zones only",
    },
    "--active": {
        "required": True,
        "help": "comma-separated list of zone_id and requests",
    },
    "--plans": {
        "required": True,
        "help": "folder in which published plans arrive as Parquet",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: catch up and stop)"
    },
    "--query": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}
TIME_OPTIONS = ("--run-time", "--date", "--hour")
SEARCH_OPTIONS = ("--min-share", "--soft-targets")
PLANNER_OPTIONS = (
    "--name",
    "--format",
    "--strategy-id",
    *TIME_OPTIONS,
    *SEARCH_OPTIONS,
)
SHARE_OPTIONS = ("--default-share", "--min-share")

COMMANDS: dict[str, tuple[Callable, Sequence[str], dict]] = {}


def command(*options: str, **defaults) -> Callable:
    """Register a job as a subcommand named after its function. Every job also takes ``--input`` and ``--output``."""

    def register(job: Callable) -> Callable:
        COMMANDS[job.__name__.replace("_", "-")] = (job, options, defaults)
        return job

    return register


@command(*PLANNER_OPTIONS, "--default-share", "--strict-goals")
def plan_hours(spark, args):
    """Build a plan from hourly slice files with headers."""
    return hourly.run_hourly_job(spark, args.input, args.plan_output, args.run)


@command(*PLANNER_OPTIONS)
def plan_windows(spark, args):
    """Build a plan from 24-column window slice files."""
    return windows.run_window_job(spark, args.input, args.plan_output, args.run)


@command(*PLANNER_OPTIONS, format="tsv")
def plan_basic(spark, args):
    """Build a plan from 19-column window slice files, which have no KPI goals; writes TSV by default."""
    return windows.run_basic_job(spark, args.input, args.plan_output, args.run)


@command(*SEARCH_OPTIONS)
def plan_zone_hours(spark, args):
    """Build a full-day plan from slice files with headers, subject to zone-hour and campaign caps."""
    return zone_hours.run_zone_hour_job(spark, args.input, args.output, args.run)


@command("--families", *TIME_OPTIONS, "--min-share", "--strict-goals")
def plan_configured(spark, args):
    """Build a plan from hourly slice files with headers, subject to configured constraint families."""
    return run_configured_job(
        spark,
        args.input,
        args.output,
        _read_target_families(spark, args.families),
        args.run,
    )


@command(*TIME_OPTIONS, "--strict-goals", "--gzip")
def export_model(spark, args):
    """Export the model for hourly slice files with headers in LP format for an external solver."""
    run_export_job(spark, args.input, args.output, args.run, args.gzip)


@command(*TIME_OPTIONS, "--default-share")
def preprocess(spark, args):
    """Convert 23-column slice files into regular and budgeted default slices."""
    return preprocessing.run_preprocess_job(spark, args.input, args.output, args.run)


@command("--active", *TIME_OPTIONS)
def drop_inactive_zones(spark, args):
    """Drop large zones with no traffic from Parquet window slices."""
    preprocessing.run_inactive_zone_job(
        spark, args.input, args.active, args.output, args.run
    )


@command("--plan", "--report-name", "--regular-zones", *TIME_OPTIONS)
def validate(spark, args):
    """Validate a plan against its 19-column input files; exits with an error if a check fails."""
    validation.run_validation_job(
        spark,
        args.input,
        args.plan,
        args.output,
        args.report_name,
        args.run,
        args.regular_zones,
    )


@command("--strategy-id", *TIME_OPTIONS, *SEARCH_OPTIONS)
def plan_and_release(spark, args):
    """Build a plan from 24-column slice files and replace the current plan unless a check fails."""
    return release.run_release_job(spark, args.input, args.output, args.run)


@command(*SHARE_OPTIONS, "--runs-per-commit")
def backfill(spark, args):
    """Backfill plans for archived runs that do not have one yet."""
    runs.backfill(
        read_table(spark, args.input, "slice_runs"),
        args.output,
        args.runs_per_commit,
        **_share_settings(args.run),
    )


@command("--runs-per-commit")
def upsert_slices(spark, args):
    """Upsert archived runs into the table of current slices."""
    runs.upsert_slices(
        read_table(spark, args.input, "slice_runs"), args.output, args.runs_per_commit
    )


@command("--runs-per-commit")
def merge_terms(spark, args):
    """Merge archived runs into the campaign terms history."""
    runs.extend_terms_history(
        read_table(spark, args.input, "slice_runs"), args.output, args.runs_per_commit
    )


@command()
def merge_plans(spark, args):
    """Merge published plans into the effective plan table."""
    publishing.merge_effective_plan(
        read_table(spark, args.input, "plan_archive"), args.output
    )


@command()
def publish(spark, args):
    """Publish plans to the current folder and to hourly archive folders."""
    publishing.publish_plans(read_table(spark, args.input, "plan_archive"), args.output)


@command("--every")
def follow_lines(spark, args):
    """Stream incoming slice lines into a typed table, quarantining invalid lines."""
    _await_queries(
        spark,
        args,
        *start_ingest(
            read_stream(spark, args.input, "slice_lines"), args.output, args.every
        ),
    )


@command("--every")
def follow_campaigns(spark, args):
    """Update each campaign's remaining impressions from incoming runs."""
    _run_streaming_job(spark, args, CampaignRemaining(spark, args.output), "slice_runs")


@command("--every", *SHARE_OPTIONS)
def follow_and_replan(spark, args):
    """Replan whenever slices arrive for the latest run."""
    _run_streaming_job(
        spark,
        args,
        HourlyReplanner(spark, args.output, **_share_settings(args.run)),
        "slice_runs",
    )


@command("--every")
def follow_active_zones(spark, args):
    """Update the daily lists of active zones from the request stream."""
    _run_streaming_job(spark, args, ActiveZones(spark, args.output), "zone_requests")


@command("--every")
def follow_outages(spark, args):
    """Update the zone outage table from the request stream."""
    _run_streaming_job(spark, args, ZoneOutages(spark, args.output), "zone_requests")


@command("--plans", "--every")
def follow_bookings(spark, args):
    """Match incoming plans against the request stream and flag overbooked zones."""
    job = PlanVersusTraffic(spark, args.output)
    combined_stream = job.combine(
        read_stream(spark, args.plans, "plan_archive"),
        read_stream(spark, args.input, "zone_requests"),
    )
    _await_queries(spark, args, job.start(combined_stream, args.every))


@command("--query")
def query(spark, args):
    """Run a predefined query on a folder of Parquet tables and write its result as Parquet."""
    with replacing(spark, f"{args.output}/{args.query}") as path:
        QUERIES[args.query](spark, args.input).write.parquet(path)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="slotwright", description="Plan and check ad-inventory allocations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options, defaults) in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("--input", required=True, help="file or folder to read")
        job_parser.add_argument("--output", required=True, help="folder to write to")
        for option in options:
            job_parser.add_argument(option, **OPTIONS[option])
        job_parser.set_defaults(job=job, **defaults)
    args = parser.parse_args(argv)
    try:
        args.run = _build_plan_run(vars(args))
        if "format" in args:
            args.plan_output = PlanOutput(args.output, args.name, args.format)
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job. Planning jobs print their report; a failed check or invalid input returns exit status 1."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slotwright").setLevel(logging.INFO)
    try:
        result = args.job(spark or build_session(), args)
    except PlanningError as error:
        print(f"slotwright: {error}", file=sys.stderr)
        return 1
    if isinstance(result, Plan):
        print(json.dumps(result.report, indent=2))
    return 0


def _build_plan_run(cli_args: dict) -> PlanRun:
    settings = {
        field.name: cli_args[field.name]
        for field in fields(PlanRun)
        if cli_args.get(field.name) is not None
    }
    run = PlanRun.at(settings.pop("run_time", int(time.time())))
    if cli_args.get("date"):
        settings["run_time"] = (
            run.run_time + (cli_args["date"] - run.plan_date).days * DAY_SECONDS
        )
    return replace(run, **settings)


def _read_target_families(spark: SparkSession, path: str | None) -> Sequence[dict]:
    if path is None:
        return DELIVERY_FAMILIES
    if not files.exists(spark, path):
        raise InputError(f"there is no configuration at {path}")
    try:
        return json.loads(files.read_text(spark, path))
    except ValueError as error:
        raise InputError(f"cannot read {path}: {error}") from error


def _share_settings(run: PlanRun) -> dict[str, float]:
    return {"default_share": run.default_share, "min_share": run.min_share}


def _run_streaming_job(
    spark: SparkSession, args: argparse.Namespace, job: TableKeeper, table: str
) -> None:
    _await_queries(
        spark, args, job.start(read_stream(spark, args.input, table), args.every)
    )


def _await_queries(
    spark: SparkSession, args: argparse.Namespace, *queries: StreamingQuery
) -> None:
    """Wait for the queries. With ``--every`` they only terminate on failure, and the first failure must end the job."""
    if args.every:
        spark.streams.awaitAnyTermination()
    for streaming_query in queries:
        streaming_query.awaitTermination()
