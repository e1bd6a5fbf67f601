"""Find each campaign's exact top competitors for supply without a full self-join on hot cells.

Cells with the same set of eligible campaigns are merged. Campaigns are compared pairwise only in small
cells. Hot cells, those with many campaigns, are searched in two steps:

1. Compare each campaign with the few campaigns that have the highest ``reach`` in each of its cells. The
   lowest-ranked of its top competitors so far sets a pruning threshold.
2. Compare the remaining candidates only if they could still beat that threshold.

A campaign-cell row's ``reach`` is the cell's supply plus that of the campaign's larger cells (by campaign
count). Either campaign's reach in their smallest common cell is an upper bound on their shared supply,
which prunes most pairs, especially in the hottest cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwright.allocation.model import is_allocatable
from slotwright.functions.keys import CAMPAIGN
from slotwright.operators.competition import (
    MAX_SMALL_CELL_CAMPAIGNS,
    with_sums_over_larger_cells,
)
from slotwright.operators.variables import build_campaign_cells
from slotwright.scale.joins import join_lookup, join_in_blocks, join_many_to_many
from slotwright.storage.scratch import materialize

PAIR_KEY = ["campaign_id", "rival_id"]
OVERLAP_COLUMNS = ["shared_cells", "shared_supply"]


def find_top_competitors(
    prepared: DataFrame, top_n: int = 5, quiet_cell: int = MAX_SMALL_CELL_CAMPAIGNS
) -> DataFrame:
    """Return each campaign's ``top_n`` competitors by shared supply, breaking ties by lowest id."""
    campaign_cells = materialize(
        build_campaign_cells(prepared)
        .filter(is_allocatable())
        .select("cell_node", "cell_cap", "campaign_id")
    )
    campaign_cells = materialize(_merge_equivalent_cells(campaign_cells))
    small_cells = campaign_cells.filter(F.col("crowd") <= quiet_cell)
    hot_cells = campaign_cells.filter(F.col("crowd") > quiet_cell)
    pairs = _aggregate_overlap(
        small_cells.join(_alias_as_competitors(small_cells), "cell_node")
    )
    if not hot_cells.isEmpty():
        pairs = _add_hot_cell_overlap(materialize(pairs), hot_cells, top_n)
    return _top_by_shared_supply(pairs, top_n).selectExpr(
        "campaign_id", "bigint(place) AS rival_rank", "rival_id", *OVERLAP_COLUMNS
    )


def _merge_equivalent_cells(campaign_cells: DataFrame) -> DataFrame:
    """Merge cells with the same set of campaigns into one representative, with their count and total supply."""
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(salt), "campaign_id")).alias(salt)
        for salt in ("high", "low")
    ]
    merged_cells = (
        campaign_cells.groupBy("cell_node", "cell_cap")
        .agg(*fingerprint, F.count("*").alias("crowd"))
        .groupBy("high", "low", "crowd")
        .agg(
            F.min("cell_node").alias("cell_node"),
            F.sum("cell_cap").alias("cell_cap"),
            F.count("*").alias("cells"),
        )
    )
    return join_lookup(
        campaign_cells.drop("cell_cap"),
        merged_cells.drop("high", "low"),
        ["cell_node"],
        "inner",
    )


def _add_hot_cell_overlap(
    small_cell_pairs: DataFrame, hot_cells: DataFrame, top_n: int
) -> DataFrame:
    """Compute the total overlap for a set of pairs that includes every campaign's top competitors."""
    cell_hash = F.xxhash64("cell_node").cast("decimal(20,0)")
    campaign_cells = with_sums_over_larger_cells(
        hot_cells, before=F.col("cell_cap"), route=cell_hash
    )
    campaign_cells = materialize(
        campaign_cells.withColumn("reach", F.col("before") + F.col("cell_cap"))
    )

    top_by_reach = _top_n_per_key(
        campaign_cells, top_n + 1, ["cell_node"], F.desc("reach"), "campaign_id"
    )
    seed_pairs = (
        join_lookup(campaign_cells, _alias_as_competitors(top_by_reach), ["cell_node"])
        .select(*PAIR_KEY)
        .union(small_cell_pairs.select(*PAIR_KEY))
    )
    seed_overlap = materialize(
        small_cell_pairs.union(_look_up(seed_pairs, campaign_cells))
        .groupBy(*PAIR_KEY)
        .agg(*[F.sum(name).alias(name) for name in OVERLAP_COLUMNS])
    )
    thresholds = _top_by_shared_supply(seed_overlap, top_n).filter(
        F.col("place") == top_n
    )
    return seed_overlap.union(
        _look_up(
            _find_candidate_pairs(campaign_cells, thresholds, top_n).join(
                seed_overlap, PAIR_KEY, "left_anti"
            ),
            campaign_cells,
        )
    )


def _find_candidate_pairs(
    campaign_cells: DataFrame, thresholds: DataFrame, top_n: int
) -> DataFrame:
    """Find pairs whose shared supply in hot cells alone could beat the campaign's threshold."""

    def beats_threshold(supply_expr: str) -> str:
        return f"bar IS NULL OR {supply_expr} > bar OR ({supply_expr} = bar AND rival_id < bar_id)"

    with_thresholds = join_lookup(
        campaign_cells,
        thresholds.selectExpr(
            "campaign_id", "shared_supply AS bar", "rival_id AS bar_id"
        ),
        CAMPAIGN,
    )
    probes = with_thresholds.filter("bar IS NULL OR reach >= bar")
    # Campaigns with the same set of larger cells tie with each other, so only the lowest few ids can rank.
    competitors = _alias_as_competitors(
        _top_n_per_key(
            campaign_cells, top_n + 1, ["cell_node", "route"], "campaign_id"
        ),
        "crowd",
        "before AS rival_before",
    )
    return (
        join_in_blocks(probes, competitors, ["cell_node"], "crowd", by="campaign_id")
        .filter(beats_threshold("cell_cap + least(before, rival_before)"))
        .groupBy(*PAIR_KEY, "bar", "bar_id")
        .agg(F.expr("sum(cell_cap) + min(least(before, rival_before)) AS at_most"))
        .filter(beats_threshold("at_most"))
        .select(*PAIR_KEY)
    )


def _look_up(pairs: DataFrame, campaign_cells: DataFrame) -> DataFrame:
    """Return each pair's overlap in both directions, probing from the campaign with fewer cells."""
    cell_counts = campaign_cells.groupBy("campaign_id").count()
    pairs_with_counts = join_lookup(
        pairs.filter("campaign_id != rival_id"), cell_counts, CAMPAIGN
    )
    pairs_with_counts = join_lookup(
        pairs_with_counts, cell_counts.toDF("rival_id", "other"), ["rival_id"]
    )
    sides = F.sort_array(
        F.array(F.array("count", "campaign_id"), F.array("other", "rival_id"))
    )
    canonical_pairs = materialize(
        pairs_with_counts.select(sides[0][1], sides[1][1]).toDF(*PAIR_KEY).distinct()
    )
    probes = join_many_to_many(canonical_pairs, campaign_cells, CAMPAIGN, by="rival_id")
    overlap = _aggregate_overlap(
        join_lookup(
            probes,
            _alias_as_competitors(campaign_cells),
            ["cell_node", "rival_id"],
            "left_semi",
        )
    )
    symmetric_pairs_expr = "stack(2, campaign_id, rival_id, rival_id, campaign_id) AS (campaign_id, rival_id)"
    return overlap.selectExpr(symmetric_pairs_expr, *OVERLAP_COLUMNS)


def _top_by_shared_supply(pairs: DataFrame, top_n: int) -> DataFrame:
    return _top_n_per_key(pairs, top_n, CAMPAIGN, F.desc("shared_supply"), "rival_id")


def _top_n_per_key(
    df: DataFrame, top_n: int, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first ``top_n`` rows per key, ranked in ``place``. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def _alias_as_competitors(campaign_cells: DataFrame, *extra_exprs: str) -> DataFrame:
    return campaign_cells.selectExpr(
        "cell_node", "campaign_id AS rival_id", *extra_exprs
    )


def _aggregate_overlap(pair_cells: DataFrame) -> DataFrame:
    return (
        pair_cells.filter("campaign_id != rival_id")
        .groupBy(*PAIR_KEY)
        .agg(
            F.sum("cells").alias("shared_cells"),
            F.sum("cell_cap").alias("shared_supply"),
        )
    )
