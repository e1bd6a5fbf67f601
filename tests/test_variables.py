"""Tests for assigning caps to model variables."""

from __future__ import annotations

from slotwright.allocation.model import ModelKeys, build_variables
from slotwright.functions.keys import ZONE_HOUR
from slotwright.scale import sizing
from slotwright.scale.groups import MAX_GROUP_ROWS_SETTING
from tests.helpers import assert_same_rows, changed_settings, count_joins, collect_rows

KEYS = ModelKeys(ZONE_HOUR)


def bookings(spark):
    key_exprs = (
        "nullif(id % 7, 3) AS zone_id",
        "id % 3 AS hour",
        "id % 5 AS campaign_id",
        "id % 2 AS banner_id",
    )
    return spark.range(300).selectExpr(
        *key_exprs, "nullif(id % 21 - 4, 5) AS forecast", "id % 11 AS remaining"
    )


def test_variables_are_numbered_in_key_order_and_materialized_with_cell_caps(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    variables_df = build_variables(bookings(spark), KEYS)
    assert count_joins(variables_df.select("cell_node", "cell_cap", "cell_size")) == 0
    assert (
        variables_df.orderBy("variable_no").collect()
        == variables_df.orderBy(*KEYS.variable).collect()
    )


def test_splitting_hot_cells_preserves_caps(spark):
    def collect_variables() -> list[dict]:
        return collect_rows(
            build_variables(bookings(spark), KEYS).drop(
                "variable_no", "cell_node", "campaign_node"
            )
        )

    expected = collect_variables()
    with changed_settings(spark, {MAX_GROUP_ROWS_SETTING: "4"}):
        assert_same_rows(collect_variables(), expected)


def test_splitting_hot_cells_preserves_variable_order(spark, monkeypatch, tiny_groups):
    monkeypatch.setattr(sizing, "TASK_ROWS", 50)
    variables_df = build_variables(bookings(spark), KEYS)
    assert (
        variables_df.orderBy("variable_no").collect()
        == variables_df.orderBy(*KEYS.variable).collect()
    )
