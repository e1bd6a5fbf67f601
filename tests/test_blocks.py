"""Tests that keeping large tables block-partitioned across iterations preserves results."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

from pyspark.sql import functions as F
from slotwright.scale import blocks
from slotwright.scale.blocks import (
    BLOCK,
    MIN_ROWS_SETTING,
    PLACE,
    Blocks,
    partition_into_blocks,
)
from slotwright.scale.groups import Groups
from tests.helpers import (
    assert_same_rows,
    changed_settings,
    get_executed_plan,
    collect_rows,
)
from tests.test_allocation import total

NEAR, FAR = ("near",), ("far",)


@contextmanager
def tiny_blocks(spark):
    """Force block partitioning regardless of table size, with about eight rows per block."""
    with changed_settings(spark, {MIN_ROWS_SETTING: "0"}), mock.patch.object(
        blocks, "BLOCK_BITS", 3
    ):
        yield


def build_blocks(spark) -> Blocks:
    df = spark.range(60).selectExpr(
        "id", "id div 5 AS near", "nullif(id % 7, 3) AS far"
    )
    with tiny_blocks(spark):
        return Blocks.of(partition_into_blocks(df, F.col("id"), 3), 3, [NEAR], [FAR])


def test_adds_group_aggregates_without_shuffling_rows(spark):
    partitioned = build_blocks(spark)
    for groups in (Groups(NEAR, None), Groups(FAR, None)):
        aggregated_df = partitioned.groups(groups).with_aggregates(
            partitioned.rows, total=F.sum("id")
        )
        assert "Exchange" not in get_executed_plan(aggregated_df)
        assert_same_rows(
            collect_rows(aggregated_df),
            collect_rows(groups.with_aggregates(partitioned.rows, total=F.sum("id"))),
        )
    assert not spark.catalog.listTables(pattern="slotwright_*")


def test_deliver_updates_only_matching_rows(spark):
    partitioned = build_blocks(spark)
    messages_df = partitioned.rows.filter("id % 11 = 4").select(
        BLOCK, PLACE, (-F.col("id")).alias("near")
    )
    updated_df = partitioned.deliver(partitioned.rows, messages_df).select("id", "near")
    assert dict(updated_df.collect()) == {
        row_id: -row_id if row_id % 11 == 4 else row_id // 5 for row_id in range(60)
    }
