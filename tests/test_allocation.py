"""Tests comparing the allocators with brute-force results on small handwritten and random models."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F
from slotwright.allocation.model import ModelKeys
from slotwright.allocation.targets import TargetFamily
from slotwright.queries.catalog import QUERIES
from tests.brute_force import sum_by_key
from tests.guarantees import check
from tests.helpers import get_values, collect_rows

KEYS = ModelKeys(("zone_id", "place"))
SLICES = """
    zone_id bigint, place bigint, campaign_id bigint, banner_id bigint, forecast bigint, remaining bigint, score double
"""


def make_skewed_slices(seed: int) -> list[tuple]:
    """Generate skewed slices, with about a third in one cell and about a third in one campaign."""
    rng = random.Random(seed)
    slices = []
    for _ in range(90):
        place, campaign_id = (
            rng.choice([0, rng.randrange(cardinality), rng.randrange(cardinality)])
            for cardinality in (25, 20)
        )
        remaining = rng.choice([3, 60, 60] if campaign_id == 0 else [2, 9, 14])
        slices.append(
            (
                1,
                place,
                campaign_id,
                rng.randrange(3),
                45 if place == 0 else rng.randrange(12),
                remaining,
                None,
            )
        )
    return slices


def total(rows) -> int:
    return sum(row["buy_at_most"] for row in rows)


@pytest.mark.parametrize(
    "name",
    [
        "allocate_refill_rounds",
        "allocate_proportional_split",
        "approx_campaign_overlap",
    ],
)
def test_splitting_skewed_groups_preserves_results(spark, tiny_groups, odd_dir, name):
    check(name, collect_rows(QUERIES[name](spark, odd_dir)), odd_dir)


def make_target_families(rate_penalty: float) -> list[TargetFamily]:
    return [
        TargetFamily("fill", ("zone_id",), F.max("cell_cap") / 2, 4),
        TargetFamily(
            "pacing",
            ("campaign_id",),
            F.when(F.col("campaign_id") == 1, F.max("campaign_cap")),
            10,
        ),
        TargetFamily(
            "rate",
            ("campaign_id",),
            F.when(F.count("kpi_score") > 0, 3.0),
            rate_penalty,
            is_rate=True,
        ),
    ]


def brute_force_best_gain(
    variables: list[dict], rate_penalty: float, step: int
) -> float:
    """Return the maximum gain under ``make_target_families`` over feasible allocations in multiples of ``step``."""
    gains = []
    choices = [
        range(0, min(row["upper_bound"], row["cell_cap"]) + 1, step)
        for row in variables
    ]
    for amounts in itertools.product(*choices):
        rows = [
            {**row, "buy_at_most": amount} for row, amount in zip(variables, amounts)
        ]
        zone_totals, campaign_totals = sum_by_key(rows, ["zone_id"]), sum_by_key(
            rows, ["campaign_id"]
        )
        if any(
            zone_totals[(r["zone_id"],)] > r["cell_cap"]
            or campaign_totals[(r["campaign_id"],)] > r["campaign_cap"]
            for r in rows
        ):
            continue
        capped_fill = sum(
            min(zone_totals[(zone,)], cap / 2)
            for zone, cap in {get_values(row, ["zone_id", "cell_cap"]) for row in rows}
        )
        rate_shortfall = sum(
            (3 - row["kpi_score"]) * row["buy_at_most"]
            for row in rows
            if row["kpi_score"] is not None
        )
        gains.append(
            sum(amounts)
            + 4 * capped_fill
            + 10 * campaign_totals[(1,)]
            - rate_penalty * max(0, rate_shortfall)
        )
    return max(gains)
