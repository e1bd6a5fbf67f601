"""Incremental jobs over archived runs. Each processes only pending runs, so it can be stopped and resumed."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwright.allocation.market import clear_market
from slotwright.allocation.model import ModelKeys, build_variables
from slotwright.errors import InputError
from slotwright.functions.clock import utc_day_name, utc_hour
from slotwright.functions.keys import HOURLY_CELL, HOURLY_VARIABLE
from slotwright.operators import hourly
from slotwright.operators.assembly import is_bought
from slotwright.operators.defaults import DEFAULT_SLICE, default_slices
from slotwright.operators.timeline import (
    filter_by_timestamps,
    paginate_timestamps,
    format_timestamp,
)
from slotwright.operators.variables import filter_regular_slices
from slotwright.settings import PlanRun
from slotwright.sources.schemas import schema_of
from slotwright.storage.scratch import materialize, scratch_scope
from slotwright.storage.table import StoredTable

RUN_KEY = ("run_ts",)
RUN_MODEL = ModelKeys(HOURLY_CELL, scope=RUN_KEY)
RUN_PLAN_SCHEMA = schema_of([*RUN_KEY, *DEFAULT_SLICE, "buy_at_most"])
RUN_NAME_FORMAT = "%Y_%m_%d_%H%M%S_%f"
# At most this many runs need reprocessing after an interruption.
RUNS_PER_COMMIT = 4
# Names used alongside the per-run ones: the daily partition prefix, the versions partition, and a progress key.
DAY = "day_"
VERSIONS = "versions"
LATEST = "latest"

SLICE_VALUE_COLUMNS = ("forecast", "kpi_forecast", "weight")
TERM_COLUMNS = ("needed_daily_quota", "units", "kpi_goal")


def plan_runs(
    runs: DataFrame,
    default_share: float = PlanRun.default_share,
    min_share: float = PlanRun.min_share,
) -> DataFrame:
    """Plan each run as of its own hour. Runs share one set of Spark jobs but have independent counters and caps."""
    prepared = hourly.prepare_slices(runs, utc_hour("run_ts"), scope=RUN_KEY)
    market = clear_market(
        build_variables(filter_regular_slices(prepared), RUN_MODEL), min_share, RUN_KEY
    )
    regular = market.allocation().withColumn("is_programmatic", F.lit(False))
    budgeted = default_slices(prepared, default_share, scope=RUN_KEY)
    return (
        regular.select(*RUN_PLAN_SCHEMA.names)
        .union(budgeted.select(*RUN_PLAN_SCHEMA.names))
        .filter(is_bought())
    )


def backfill(
    runs: DataFrame,
    table_path: str,
    runs_per_commit: int = RUNS_PER_COMMIT,
    **shares: float,
) -> DataFrame:
    """Plan each pending run into its own partition, and return the plans for all runs."""
    table = StoredTable(runs.sparkSession, table_path, RUN_PLAN_SCHEMA)
    for batch in _iter_pending_batches(runs, table, runs_per_commit):
        with scratch_scope(runs.sparkSession):
            table.replace_partitions(
                plan_runs(batch.rows, **shares),
                batch.name_of("run_ts"),
                batch.marks,
                batch.marks,
            )
    return table.read()


def upsert_slices(
    runs: DataFrame, table_path: str, runs_per_commit: int = RUNS_PER_COMMIT
) -> DataFrame:
    """Upsert runs into a stored table with one row per slice ever seen, and return that table.

    Each slice holds the values from its latest run, and ``is_live`` is true if that is the latest run overall.
    Slices are partitioned by that run's date, and only affected partitions are rewritten. Each run's updates
    are also stored in their own partition, read only when the run is reprocessed, to avoid double counting.
    """
    day_partition = F.concat(F.lit(DAY), utc_day_name("last_run"))
    join_keys = list(HOURLY_VARIABLE)
    table = StoredTable(
        runs.sparkSession, table_path, _build_slice_updates(runs).schema
    )

    def read_slices() -> DataFrame:
        return table.read(name for name in table.partitions if name.startswith(DAY))

    for batch in _iter_pending_batches(runs, table, runs_per_commit):
        with scratch_scope(runs.sparkSession):
            updates, applied = materialize(
                _build_slice_updates(batch.rows)
            ), table.read(batch.marks)
            unapplied = updates.join(applied, [*join_keys, "last_run"], "left_anti")
            matched = read_slices().join(updates, join_keys, "left_semi")
            days = [
                name
                for (name,) in matched.unionByName(updates)
                .select(day_partition)
                .distinct()
                .collect()
            ]
            merged = _merge_slice_records(
                table.read(days)
                .unionByName(unapplied)
                .unionByName(updates.withColumn("runs", F.lit(0)))
            )
            update_log = applied.unionByName(unapplied).withColumn(
                "home", batch.name_of("last_run")
            )
            rows = merged.withColumn("home", day_partition).unionByName(update_log)
            table.replace_partitions(
                rows, F.col("home"), [*days, *batch.marks], batch.progress_of(table)
            )
    return read_slices().withColumn(
        "is_live", F.unix_micros("last_run") == table.progress.get(LATEST, 0)
    )


def extend_terms_history(
    runs: DataFrame, table_path: str, runs_per_commit: int = RUNS_PER_COMMIT
) -> DataFrame:
    """Update the SCD Type 2 history of each campaign's quota, units and KPI goal, and return its versions.

    Each run's terms are also stored in their own partition. These are read only when late-arriving rows
    change an earlier run, which may split or merge versions.
    """
    table = StoredTable(
        runs.sparkSession, table_path, _extract_campaign_terms(runs).schema
    )
    for batch in _iter_pending_batches(runs, table, runs_per_commit):
        with scratch_scope(runs.sparkSession):
            stored_terms = table.read(batch.marks).withColumnRenamed(
                "valid_from", "run_ts"
            )
            terms = materialize(
                _extract_campaign_terms(
                    batch.rows.unionByName(stored_terms, allowMissingColumns=True)
                )
            )
            is_late = batch.times[0] <= table.progress.get(LATEST, -math.inf)
            history = table.read(
                table.partitions - {VERSIONS, *batch.marks} if is_late else [VERSIONS]
            )
            versions = _merge_adjacent_versions(history.unionByName(terms)).withColumn(
                "home", F.lit(VERSIONS)
            )
            rows = versions.unionByName(
                terms.withColumn("home", batch.name_of("valid_from"))
            )
            table.replace_partitions(
                rows, F.col("home"), [VERSIONS, *batch.marks], batch.progress_of(table)
            )
    window_spec = Window.partitionBy("campaign_id").orderBy("valid_from")
    version_no = F.row_number().over(window_spec).cast("long")
    valid_to = F.lead("valid_from").over(window_spec)
    return table.read([VERSIONS]).select(
        "campaign_id",
        version_no.alias("version_no"),
        "valid_from",
        valid_to.alias("valid_to"),
        *TERM_COLUMNS,
        "runs",
    )


def _build_slice_updates(runs: DataFrame) -> DataFrame:
    """Build one update record per slice and run, each with a run count of 1."""
    return (
        runs.fillna({"hour": 0, "country": "0", "region": "0"})
        .groupBy(
            *HOURLY_VARIABLE,
            F.col("run_ts").alias("first_run"),
            F.col("run_ts").alias("last_run"),
        )
        .agg(
            F.lit(1).cast("long").alias("runs"),
            *[F.max(name).alias(name) for name in SLICE_VALUE_COLUMNS],
        )
    )


def _merge_slice_records(records: DataFrame) -> DataFrame:
    return records.groupBy(*HOURLY_VARIABLE).agg(
        F.min("first_run").alias("first_run"),
        F.max("last_run").alias("last_run"),
        F.sum("runs").alias("runs"),
        *[
            F.max(F.struct("last_run", name))[name].alias(name)
            for name in SLICE_VALUE_COLUMNS
        ],
    )


def _extract_campaign_terms(runs: DataFrame) -> DataFrame:
    """Extract each campaign's terms per run as single-run versions."""
    per_run = runs.groupBy("campaign_id", F.col("run_ts").alias("valid_from"))
    return per_run.agg(
        *[F.max(name).alias(name) for name in TERM_COLUMNS],
        F.lit(1).cast("long").alias("runs"),
    )


def _merge_adjacent_versions(versions: DataFrame) -> DataFrame:
    """Merge consecutive versions with equal terms. Window partitions hold at most one row per run, not per slice."""
    window_spec = Window.partitionBy("campaign_id").orderBy("valid_from")
    terms = F.struct(*TERM_COLUMNS)
    return (
        versions.withColumn("is_new", ~terms.eqNullSafe(F.lag(terms).over(window_spec)))
        .withColumn("version_no", F.count_if("is_new").over(window_spec))
        .groupBy("campaign_id", "version_no", *TERM_COLUMNS)
        .agg(F.min("valid_from").alias("valid_from"), F.sum("runs").alias("runs"))
        .drop("version_no")
    )


@dataclass(frozen=True)
class _RunBatch:
    """A batch of runs committed together: their rows, sorted timestamps, and progress markers by run name."""

    rows: DataFrame
    times: list[int]
    marks: dict[str, list]

    def name_of(self, ts_col: str) -> Column:
        return F.map_from_arrays(F.lit(self.times), F.lit(list(self.marks)))[
            F.unix_micros(ts_col)
        ]

    def progress_of(self, table: StoredTable) -> dict:
        return {
            **self.marks,
            LATEST: max(self.times[-1], table.progress.get(LATEST, self.times[-1])),
        }


def _iter_pending_batches(
    runs: DataFrame, table: StoredTable, size: int
) -> Iterator[_RunBatch]:
    """Yield batches of runs not yet committed to the table.

    A run's progress marker is its row count and latest arrival time, so a run changed by late-arriving
    rows becomes pending again.
    """
    if size < 1:
        raise InputError(f"a commit must hold at least one run, not {size}")
    committed = table.progress
    for page in paginate_timestamps(
        runs, "run_ts", F.max(F.unix_micros("received_at"))
    ):
        pending = [
            ts
            for ts, marker in page.items()
            if committed.get(format_timestamp(ts, RUN_NAME_FORMAT)) != marker
        ]
        for start in range(0, len(pending), size):
            timestamps = pending[start : start + size]
            markers = {
                format_timestamp(ts, RUN_NAME_FORMAT): page[ts] for ts in timestamps
            }
            yield _RunBatch(
                filter_by_timestamps(runs, "run_ts", timestamps), timestamps, markers
            )
