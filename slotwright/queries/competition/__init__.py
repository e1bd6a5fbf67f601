"""Queries on competition between campaigns for supply, and on potentially double-counted supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwright.operators import competition
from slotwright.operators.overlaps import count_overlapping_cells
from slotwright.operators.rivals import find_top_competitors
from slotwright.queries.inputs import (
    DEFAULT_RUN,
    load_prepared_hourly_slices,
    load_prepared_window_slices,
)
from slotwright.settings import PlanRun
from slotwright.sources.tables import load_table


def campaign_supply_outlook(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Classify each campaign's supply as safe, contested or insufficient before planning."""
    return competition.classify_campaign_supply(
        load_prepared_hourly_slices(spark, data_dir, run)
    )


def campaign_competitors(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Return each campaign's top five competitors for the same supply."""
    return find_top_competitors(load_prepared_hourly_slices(spark, data_dir, run))


def independent_subproblems(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Find groups of campaigns that share no supply with other groups and can be planned independently."""
    return competition.find_independent_subproblems(
        load_prepared_hourly_slices(spark, data_dir, run)
    )


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of campaigns whose booked inventory largely overlaps."""
    return competition.find_similar_inventories(
        load_table(spark, data_dir, "hourly_slices")
    )


def overlapping_window_cells(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Find zones with overlapping windows and targeting rules, where the same traffic may be sold twice."""
    return count_overlapping_cells(load_prepared_window_slices(spark, data_dir, run))
