"""Streaming jobs that consume the slices of successive runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.operators.hourly import compute_campaign_metrics, filter_sellable_slices
from slotwright.operators.timeline import filter_by_timestamps
from slotwright.plans.runs import RUN_KEY, RUN_PLAN_SCHEMA, plan_runs
from slotwright.scale.joins import join_lookup
from slotwright.sources.schemas import COUNTER_COLUMNS, RUN_COLUMNS, schema_of
from slotwright.storage.scratch import scratch_scope
from slotwright.streaming.base import TableKeeper

_CAMPAIGN_RUN_KEY = ("campaign_id", "run_ts")


class CampaignRemaining(TableKeeper):
    """Maintains each campaign's totals and remaining impressions as of the latest run it appears in."""

    FACTS = schema_of(
        [
            *_CAMPAIGN_RUN_KEY,
            "banner_id",
            *COUNTER_COLUMNS,
            "skip_daily_goal",
            "units",
            "needed_daily_quota",
        ]
    )
    CAMPAIGNS = "campaign_id bigint, run_ts timestamp, " + ", ".join(
        f"{name} bigint" for name in ("banners", *COUNTER_COLUMNS, "remaining")
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.facts = self._table("banner_facts", self.FACTS)
        self.campaigns = self._table("campaigns", self.CAMPAIGNS)

    def absorb(self, batch_df: DataFrame) -> None:
        facts_df = (
            self.facts.read()
            .union(filter_sellable_slices(batch_df).select(*self.FACTS.names))
            .distinct()
        )
        latest_runs_df = facts_df.groupBy("campaign_id").agg(
            F.max("run_ts").alias("run_ts")
        )
        self.facts.replace(
            join_lookup(facts_df, latest_runs_df, _CAMPAIGN_RUN_KEY, "left_semi")
        )
        self.campaigns.replace(compute_campaign_metrics(self.facts.read(), RUN_KEY))

    def result(self) -> DataFrame:
        return self.campaigns.read()


class HourlyReplanner(TableKeeper):
    """Maintains the plan for the latest run, recomputing it in full whenever that run receives new rows."""

    SLICES = schema_of(name for name in RUN_COLUMNS if name != "received_at")

    def __init__(self, spark: SparkSession, folder: str, **shares: float) -> None:
        super().__init__(spark, folder)
        self.shares = shares
        self.slices = self._table("newest_run", self.SLICES)
        self.plan = self._table("plan", RUN_PLAN_SCHEMA)

    def absorb(self, batch_df: DataFrame) -> None:
        latest_run = batch_df.agg(F.max(F.unix_micros("run_ts"))).first()[0]
        if latest_run is None or latest_run < self.slices.progress.get(
            "run", latest_run
        ):
            return
        slices_df = self.slices.read().union(batch_df.select(*self.SLICES.names))
        self.slices.replace(
            filter_by_timestamps(slices_df, "run_ts", [latest_run]).distinct(),
            {"run": latest_run},
        )
        with scratch_scope(self.spark):
            self.plan.replace(plan_runs(self.slices.read(), **self.shares))

    def result(self) -> DataFrame:
        return self.plan.read()
