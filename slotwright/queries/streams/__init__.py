"""Queries that run a streaming job until all available input is processed, then return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwright.sources.tables import stream_table
from slotwright.storage.scratch import scratch_path
from slotwright.streaming.ingest import summarize_ingest, start_ingest
from slotwright.streaming.runs import CampaignRemaining, HourlyReplanner
from slotwright.streaming.traffic import ActiveZones, PlanVersusTraffic, ZoneOutages


def stream_slice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest headerless slice lines into a typed table and a quarantine table. Return one summary row per file."""
    output_dir = scratch_path(spark, "ingest")
    for query in start_ingest(stream_table(spark, data_dir, "slice_lines"), output_dir):
        query.awaitTermination()
    return summarize_ingest(spark, output_dir)


def stream_campaign_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's delivered totals and remaining impressions as of its latest run."""
    job = CampaignRemaining(spark, scratch_path(spark, "remaining"))
    return job.catch_up(stream_table(spark, data_dir, "slice_runs"))


def stream_hourly_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current plan, computed from the latest run."""
    job = HourlyReplanner(spark, scratch_path(spark, "replan"))
    return job.catch_up(stream_table(spark, data_dir, "slice_runs"))


def stream_active_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's requests and active hours per day."""
    job = ActiveZones(spark, scratch_path(spark, "active"))
    return job.catch_up(stream_table(spark, data_dir, "zone_requests"))


def stream_zone_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's outages (consecutive hours with no traffic), including ongoing ones."""
    job = ZoneOutages(spark, scratch_path(spark, "outages"))
    return job.catch_up(stream_table(spark, data_dir, "zone_requests"))


def stream_plan_versus_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plan's current-hour bookings with actual requests and flag overbooked zones."""
    job = PlanVersusTraffic(spark, scratch_path(spark, "matches"))
    plans, requests = (
        stream_table(spark, data_dir, table)
        for table in ("plan_archive", "zone_requests")
    )
    return job.catch_up(job.combine(plans, requests))
