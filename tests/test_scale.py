"""Tests for the skew-handling utilities that distribute hot keys across tasks."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from slotwright.operators import competition, hourly
from slotwright.operators.overlaps import count_overlapping_cells
from slotwright.operators.rivals import find_top_competitors
from slotwright.scale.groups import Groups
from slotwright.scale.joins import join_lookup, join_in_blocks
from slotwright.scale.ordering import with_position
from slotwright.sources.tables import load_table
from tests.guarantees import check
from tests.helpers import changed_settings, get_executed_plan, collect_rows
from tests.odd_tables import BASE_SLICE, write_tables

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark, size: int):
    return spark.range(size, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )


def test_join_lookup_allows_aqe_skew_join_optimization(spark):
    df = make_skewed_df(spark, 30_000).withColumn("payload", F.expr("md5(string(id))"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with changed_settings(spark, settings):
        assert "skew=true" in get_executed_plan(
            join_lookup(df, df.groupBy("key").count(), ["key"])
        )


def test_unused_lookup_join_is_eliminated(spark):
    df = make_skewed_df(spark, 10)
    assert "Join" not in get_executed_plan(
        join_lookup(df, df.groupBy("key").count(), ["key"]).select("id")
    )


def test_join_in_blocks_distributes_hot_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(n).selectExpr(f"id AS id_{n}", "0 AS key", "9000 AS size")
        for n in (9000, 3)
    )
    partition_counts_df = (
        join_in_blocks(left_df, right_df, ["key"], "size", by="id_9000")
        .groupBy(F.spark_partition_id())
        .count()
    )
    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == 27_000
    assert max(counts) < 27_000 / 2


@pytest.mark.parametrize("part", [None, "id div 7"])
def test_running_sums_match_with_and_without_group_splitting(spark, part):
    groups = Groups(["key"], part and F.expr(part))
    df = groups.with_sums_before(make_skewed_df(spark, 100), ["id"], before=F.col("id"))
    for row in collect_rows(groups.with_aggregates(df, total=F.sum("id"))):
        members = range(0, 100, 3) if row["key"] == 0 else [row["id"]]
        assert row["before"] == sum(member for member in members if member < row["id"])
        assert row["total"] == sum(members)


def test_positions_are_consecutive_across_partitions(spark):
    with changed_settings(spark, NO_COALESCE_CONF):
        rows = collect_rows(with_position(spark.range(500), [F.desc("id")], "position"))
    assert sorted((row["position"], row["id"]) for row in rows) == list(
        enumerate(range(499, -1, -1))
    )


def test_top_competitors_are_exact_when_all_cells_are_treated_as_hot(spark, larger_dir):
    prepared_df = hourly.prepare_slices(
        load_table(spark, larger_dir, "hourly_slices"), 9
    )
    check(
        "campaign_competitors",
        collect_rows(find_top_competitors(prepared_df, quiet_cell=1)),
        larger_dir,
    )


def test_top_competitors_are_exact_in_dense_cells_with_ties(
    spark, tmp_path, tiny_groups
):
    rng = random.Random(3)
    slices = [
        BASE_SLICE
        | {
            "campaign_id": campaign,
            "zone_id": zone,
            "hour": hour,
            "forecast": 10 + hour % 2 * 10,
        }
        for campaign in range(150)
        for zone, hour in [
            (rng.randint(2, 60), 9),
            *[(1, hour) for hour in range(9, 17) if rng.random() < 0.4],
        ]
    ]
    data_dir = write_tables(tmp_path, {"hourly_slices": slices})
    prepared_df = hourly.prepare_slices(load_table(spark, data_dir, "hourly_slices"), 9)
    check(
        "campaign_competitors",
        collect_rows(find_top_competitors(prepared_df)),
        data_dir,
    )


def make_campaigns_with_shared_cell(spark, num_campaigns: int):
    """Build campaigns that all share one hot cell in zone 1. Each pair (2n, 2n + 1) also shares four small cells."""
    return (
        spark.range(num_campaigns)
        .selectExpr("id AS campaign_id", "explode(sequence(9L, 13L)) AS hour")
        .selectExpr(
            "*",
            "if(hour = 9, 1, 2 + campaign_id div 2) AS zone_id",
            "'XA' AS country",
            "'north' AS region",
            "10L AS forecast",
            "5L AS remaining",
            "'regular' AS slice_class",
        )
    )


def test_top_competitors_handle_cell_too_large_for_self_join(spark):
    competitors_df = find_top_competitors(
        make_campaigns_with_shared_cell(spark, 40_000)
    )
    actual = (
        competitors_df.filter("campaign_id = 3000")
        .orderBy("rival_rank")
        .select("rival_id", "shared_supply")
        .collect()
    )
    assert actual == [(3001, 50), (0, 10), (1, 10), (2, 10), (3, 10)]


def test_inventory_similarity_handles_cell_too_large_for_self_join(spark):
    pairs = competition.find_similar_inventories(
        make_campaigns_with_shared_cell(spark, 40_000)
    ).collect()
    assert sorted(pairs) == [
        (campaign, campaign + 1, 1.0) for campaign in range(0, 40_000, 2)
    ]


def make_window_cells(spark, size: int, dma_expr: str, region_expr: str):
    targeting_exprs = (
        f"{dma_expr} AS dma",
        f"{region_expr} AS region",
        "'-1' AS country",
    )
    return spark.range(size).selectExpr(
        "1L AS zone_id", "9 AS first_hour", "11 AS last_hour", *targeting_exprs
    )


def test_overlap_count_avoids_pairwise_join_for_lists_sharing_one_item(spark):
    cells_df = make_window_cells(
        spark, 5000, "concat('501,d', id)", "concat('north,r', id)"
    )
    assert count_overlapping_cells(cells_df).collect() == [(1, 5000, 12_497_500, 5000)]


def test_overlap_count_avoids_cross_product_of_exceptions_on_two_features(spark):
    cells_df = make_window_cells(
        spark,
        400,
        "concat('501,d', id, ',d', id + 1)",
        "concat('north,r', id, ',r', id + 1)",
    )
    assert count_overlapping_cells(cells_df).collect() == [(1, 400, 79_800, 400)]
