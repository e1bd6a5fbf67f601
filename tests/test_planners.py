"""Tests for which parts of an allocation the planners retain."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F
from slotwright.allocation.targets import (
    TargetFamily,
    _with_target_rates,
    compute_shortfalls,
)


def test_target_rates_join_only_to_scored_variables_with_positive_allocation(spark):
    plan_df = spark.sql(
        """VALUES (1, 0.25D, 0.5D, 8), (1, 0.5D, 0.75D, 0), (1, NULL, NULL, 3), (2, 0.25D, 0.5D, NULL)
        AS plan(campaign_id, kpi_score, kpi_goal, buy_at_most)"""
    )
    family = TargetFamily("kpi", ("campaign_id",), F.max("kpi_goal"), 2, is_rate=True)
    assert (
        _with_target_rates(plan_df, family.key, [family])
        .filter("kpi_rate IS NOT NULL")
        .count()
        == 1
    )
    shortfalls_df = compute_shortfalls(plan_df, [family]).select(
        "target", "achieved", "shortfall", "cost"
    )
    assert sorted(shortfalls_df.collect()) == [(0.5, 0, 0, 0), (0.75, 8, 4, 8)]
