"""Tests for campaign totals that are too large to broadcast."""

from __future__ import annotations

import pytest

from slotwright.operators import hourly
from slotwright.queries.catalog import QUERIES
from tests.guarantees import check
from tests.helpers import changed_settings, get_executed_plan, collect_rows


@pytest.mark.parametrize(
    "name", ["prepare_hourly_slices", "prepare_daily_quota_slices"]
)
def test_campaign_totals_avoid_sort_when_broadcast_is_disabled(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(hourly, "FEW_BANNERS", 4)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prepared_df = QUERIES[name](spark, sample_dir)
        assert "Sort" not in get_executed_plan(prepared_df)
        check(name, collect_rows(prepared_df), sample_dir)
