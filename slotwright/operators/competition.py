"""Identify campaigns that compete for the same supply and measure their contention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.allocation.model import is_allocatable
from slotwright.functions.keys import CAMPAIGN, HOURLY_CELL
from slotwright.functions.numbers import sum_or_zero
from slotwright.operators.supply import filter_real_inventory
from slotwright.operators.variables import build_campaign_cells
from slotwright.scale.components import connected_components
from slotwright.scale.groups import Groups
from slotwright.scale.joins import join_lookup, join_many_to_many
from slotwright.scale.ordering import with_rank
from slotwright.storage.scratch import materialize

# Inventories of up to 2**12 cells are compared exactly, larger ones with an error of about 0.01. The
# threshold is lowered by the error margin, so that estimation error doesn't drop qualifying pairs.
HLL_LG_CONFIG_K = 12
HLL_ERROR_MARGIN = 0.04
# A cell counts as small if it has at most this many campaigns.
MAX_SMALL_CELL_CAMPAIGNS = 32
# MinHash values are grouped into sets. Each band takes four values of a set, at these offsets from each start.
# Two campaigns collide in some band with probability above 99% at Jaccard similarity 0.3, and about 1% at 0.05.
HASH_SETS, SET_SIZE = 16, 32
LSH_BANDS = [(0, 1, 3, 7), (0, 5, 13, 22)]


def classify_campaign_supply(prepared: DataFrame) -> DataFrame:
    """Classify campaigns as ``safe`` (exclusive supply >= cap), ``short`` (reachable supply < cap) or ``contested``."""
    campaign_cells = build_campaign_cells(prepared).filter(F.col("upper_bound") > 0)
    supply = F.col("cell_cap")
    cap = F.col("campaign_cap")
    reachable = F.sum(supply)
    exclusive = sum_or_zero(F.when(F.col("crowd") == 1, supply))
    return (
        with_cell_campaign_count(campaign_cells, HOURLY_CELL)
        .groupBy("campaign_id", "campaign_cap")
        .agg(
            F.count("*").alias("cells"),
            reachable.alias("reachable_supply"),
            exclusive.alias("exclusive_supply"),
            F.sum(supply / F.col("crowd")).alias("fair_supply"),
            F.when(reachable < cap, "short")
            .when(exclusive >= cap, "safe")
            .otherwise("contested")
            .alias("outlook"),
        )
    )


def find_independent_subproblems(prepared: DataFrame) -> DataFrame:
    """Group campaigns into connected components by shared cells; each component can be planned independently."""
    banner_count = F.count_distinct(F.when(F.col("remaining") > 0, F.col("banner_id")))
    allocatable = build_campaign_cells(prepared, banner_count.alias("count")).filter(
        is_allocatable()
    )
    # Linking a cell's campaigns to its lowest campaign id gives the same components as linking every pair.
    representatives = allocatable.groupBy(*HOURLY_CELL).agg(
        F.min("campaign_id").alias("neighbour")
    )
    edges = materialize(
        join_lookup(allocatable, representatives, HOURLY_CELL)
        .groupBy("campaign_id", "neighbour")
        .agg(
            F.count_if(F.col("campaign_id") == F.col("neighbour")).alias("cells"),
            F.sum("count").alias("variables"),
        )
    )
    components = connected_components(
        edges.select(F.col("campaign_id").alias("node"), "neighbour")
    )
    campaigns = materialize(
        edges.groupBy("campaign_id")
        .agg(F.sum("cells").alias("cells"), F.sum("variables").alias("variables"))
        .join(
            components.withColumnRenamed("node", "campaign_id"), "campaign_id", "left"
        )
        .withColumn("component", F.coalesce("component", "campaign_id"))
    )
    component_stats = campaigns.groupBy("component").agg(
        F.min("campaign_id").alias("group_id"),
        F.count("*").alias("group_campaigns"),
        F.sum("cells").alias("group_cells"),
        F.sum("variables").alias("group_variables"),
    )
    return join_lookup(campaigns, component_stats, ["component"]).drop(
        "component", "cells", "variables"
    )


def find_similar_inventories(slices: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Find campaign pairs whose cell sets have a Jaccard similarity of at least ``threshold``, plus some just below.

    Candidates come from prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008): with cells in ascending order of
    campaign count, a pair's intersection is bounded by the cells either has from the first shared cell onward.
    Only small cells are joined. Campaigns that could reach the threshold in large cells alone are paired by
    MinHash LSH instead. Fixed-size sketches then estimate each candidate pair's similarity.
    """
    inventory = materialize(
        filter_real_inventory(slices)
        .select("campaign_id", F.xxhash64(*HOURLY_CELL).alias("cell_node"))
        .distinct()
    )
    sketches = materialize(
        inventory.groupBy("campaign_id").agg(
            F.count("*").alias("size"),
            F.theta_sketch_agg("cell_node", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    candidates = join_lookup(
        _prefix_filter_candidates(inventory, sketches.drop("sketch"), threshold),
        sketches,
        CAMPAIGN,
    )
    pairs = join_lookup(
        candidates, sketches.toDF("rival_id", "rival_size", "rival"), ["rival_id"]
    )
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("sketch", "rival")),
        "size",
        "rival_size",
    )
    return (
        pairs.withColumn(
            "overlap_share",
            intersection_size
            / (F.col("size") + F.col("rival_size") - intersection_size),
        )
        .filter(F.col("overlap_share") >= threshold - HLL_ERROR_MARGIN)
        .select("campaign_id", "rival_id", "overlap_share")
    )


def _prefix_filter_candidates(
    inventory: DataFrame, sizes: DataFrame, threshold: float
) -> DataFrame:
    """Find pairs sharing a cell at which both have enough remaining cells (``reach``) to meet the threshold."""
    shared_cells = with_cell_campaign_count(inventory, ["cell_node"]).filter(
        F.col("crowd") > 1
    )
    side = F.struct("size", "campaign_id", (F.col("before") + 1).alias("reach")).alias(
        "side"
    )
    # Similarity t requires an intersection of this fraction of the summed sizes, and a size ratio of at least t.
    min_fraction = threshold / (1 + threshold) * (1 - 1e-9)
    size = F.col("side.size")
    suffix_size = F.col("side.reach")
    is_small_cell = F.col("crowd") <= MAX_SMALL_CELL_CAMPAIGNS
    prefix_cells = materialize(
        join_lookup(
            with_sums_over_larger_cells(shared_cells, before=F.lit(1)), sizes, CAMPAIGN
        )
        .select("cell_node", "crowd", side)
        .filter(suffix_size >= min_fraction * (1 + threshold) * size)
    )
    small_cells = prefix_cells.filter(is_small_cell).drop("crowd")
    small_cell_pairs = (
        small_cells.filter(suffix_size >= min_fraction * 2 * size)
        .withColumnRenamed("side", "small")
        .join(small_cells.withColumnRenamed("side", "large"), "cell_node")
        .filter(F.col("small") < F.col("large"))
        .filter(
            F.least("small.reach", "large.reach")
            >= min_fraction * (F.col("small.size") + F.col("large.size"))
        )
        .select("small.campaign_id", "large.campaign_id")
    )
    lsh_inventory = join_lookup(
        inventory,
        prefix_cells.filter(~is_small_cell).select("side.campaign_id").distinct(),
        CAMPAIGN,
        "left_semi",
    )
    pairs = small_cell_pairs.union(find_lsh_candidates(lsh_inventory)).toDF(
        "one", "other"
    )
    return pairs.selectExpr(
        "least(one, other) AS campaign_id", "greatest(one, other) AS rival_id"
    ).distinct()


def find_lsh_candidates(inventory: DataFrame) -> DataFrame:
    """Find campaign pairs that match on all MinHash values of a band, returning one row per matching band."""
    minhashes = [
        F.expr(f"min(xxhash64(seed, {index})) AS lowest_{index}")
        for index in range(SET_SIZE)
    ]
    bands = [
        f"xxhash64({', '.join(f'lowest_{(start + offset) % SET_SIZE}' for offset in band)})"
        for band in LSH_BANDS
        for start in range(SET_SIZE)
    ]
    buckets = materialize(
        inventory.selectExpr("*", f"explode(sequence(1, {HASH_SETS})) AS hash_set")
        .withColumn("seed", F.xxhash64("cell_node", "hash_set"))
        .groupBy("campaign_id", "hash_set")
        .agg(*minhashes)
        .selectExpr("campaign_id", f"explode(array({', '.join(bands)})) AS bucket")
    )
    collisions = join_many_to_many(
        buckets, buckets.toDF("rival_id", "bucket"), ["bucket"], by="campaign_id"
    )
    return collisions.filter("campaign_id < rival_id").select("campaign_id", "rival_id")


def with_cell_campaign_count(
    campaign_cells: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Add each cell's campaign count as ``crowd``. Expects distinct (cell, campaign) rows."""
    return join_lookup(
        campaign_cells,
        campaign_cells.groupBy(*cell_keys).agg(F.count("*").alias("crowd")),
        cell_keys,
    )


def with_sums_over_larger_cells(
    campaign_cells: DataFrame, **values: Column
) -> DataFrame:
    """Add an exclusive running sum of each value per campaign, over cells in descending order of campaign count."""
    sizes = campaign_cells.groupBy("campaign_id").agg(F.count("*").alias("seats"))
    order = [F.desc("crowd"), "cell_node"]
    [campaign_groups] = Groups.ranked(sizes, "rank", (CAMPAIGN, "seats"))
    if campaign_groups.is_split:
        campaign_cells = with_rank(
            join_lookup(campaign_cells, sizes, CAMPAIGN),
            ["campaign_id", *order],
            "rank",
        )
    return campaign_groups.with_sums_before(campaign_cells, order, **values)
