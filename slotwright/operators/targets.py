"""Soft targets for each planner (minimum fill, pacing and KPI tiers) and their penalty weights."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.allocation.model import is_group_representative
from slotwright.allocation.targets import TargetFamily
from slotwright.functions.keys import (
    CAMPAIGN,
    CAMPAIGN_HOUR,
    HOURLY_CELL,
    HOURLY_VARIABLE,
    ZONE_HOUR,
    ZONE_WINDOW,
)
from slotwright.functions.numbers import (
    at_least_zero,
    int_div,
    sum_or_zero,
    truncate_toward_zero,
)
from slotwright.operators.hourly import REGULAR, fill_missing
from slotwright.operators.variables import (
    TIERS,
    is_scored,
    kpi_aggs,
    filter_regular_slices,
)
from slotwright.scale.joins import join_lookup

# A zone should sell at least 1 / FILL_DIVISOR of its forecast.
FILL_DIVISOR = 5
# Hourly fill targets and zone forecasts at or below these thresholds are too small to optimize for.
NEGLIGIBLE_FILL_TARGET = 25
NEGLIGIBLE_ZONE_FORECAST = 100
FILL_WEIGHT = 0.2
# Pacing targets the daily quota multiplied by this factor.
PACING_HEADROOM = 1.1


class Penalties(NamedTuple):
    """The cost per unit of shortfall for each target type, or None where the input doesn't define it."""

    fill: float | None
    pacing: int | None
    kpi: int | None


def compute_penalty_balances(prepared: DataFrame) -> DataFrame:
    """Return one row with the KPI and programmatic demand ratios and the derived penalties."""
    is_regular = F.col("slice_class") == REGULAR
    segments = {
        "regular": is_regular,
        "scored": is_regular & is_scored(),
        "daily": is_regular & ~F.col("skip_daily_goal"),
        "programmatic": F.col("is_programmatic"),
    }
    demand = (
        prepared.groupBy("campaign_id", "remaining")
        .agg(
            F.max(F.when(is_regular, F.col("needed_daily_quota"))).alias("quota"),
            *[
                F.bool_or(condition).alias(segment)
                for segment, condition in segments.items()
            ],
        )
        .agg(
            F.max("quota").alias("max_goal"),
            *[
                sum_or_zero(F.when(F.col(segment), F.col("remaining"))).alias(segment)
                for segment in segments
            ],
        )
    )
    kpi_balance = F.try_divide("scored", "daily")
    return demand.select(
        kpi_balance.alias("kpi_balance"),
        (kpi_balance * F.try_divide("programmatic", "regular")).alias(
            "programmatic_balance"
        ),
        "max_goal",
        (F.col("max_goal") * kpi_balance * FILL_WEIGHT).alias("fill_penalty"),
        (F.col("max_goal") * kpi_balance / len(TIERS))
        .cast("long")
        .alias("kpi_penalty"),
    )


def compute_hourly_penalties(prepared: DataFrame) -> Penalties:
    return Penalties(
        *compute_penalty_balances(prepared)
        .select("fill_penalty", "max_goal", "kpi_penalty")
        .first()
    )


def fill_target(supply: Column) -> Column:
    """Return one fifth of the supply, rounded to the nearest integer."""
    return int_div(supply + FILL_DIVISOR // 2, FILL_DIVISOR)


def pacing_target(quota: Column, delivered: Column) -> Column:
    return F.ceil(at_least_zero(quota * PACING_HEADROOM - delivered))


def untruncated_goal(goal: Column, tier: int) -> Column:
    return goal if tier == len(TIERS) else goal * tier / len(TIERS)


def tier_goal(goal: Column, tier: int) -> Column:
    """Return a tier's goal. Lower tiers are truncated to integers, which only matters for percentage goals."""
    return (
        goal
        if tier == len(TIERS)
        else truncate_toward_zero(untruncated_goal(goal, tier))
    )


def hourly_cap_families() -> list[TargetFamily]:
    """Return the cap constraints for hourly variables. The cell and campaign caps imply the other two."""
    caps = {
        "cell": (HOURLY_CELL, at_least_zero(F.max("forecast"))),
        "zone_hour": (ZONE_HOUR, _supply_agg()),
        "campaign": (CAMPAIGN, F.max("upper_bound")),
        "campaign_hour": (CAMPAIGN_HOUR, F.sum("remaining_sum")),
    }
    return [
        TargetFamily(name, key, cap, penalty=None, sense="<=")
        for name, (key, cap) in caps.items()
    ]


def hourly_volume_families(penalties: Penalties) -> list[TargetFamily]:
    """Return the fill and pacing targets for hourly variables. Targets without a positive penalty are disabled."""
    fill = fill_target(_supply_agg())
    pacing = pacing_target(F.max("quota"), F.max("today_impressions"))
    return [
        _penalized_family(
            "fill",
            ZONE_HOUR,
            F.when(fill > NEGLIGIBLE_FILL_TARGET, fill),
            penalties.fill,
        ),
        _penalized_family("pacing", CAMPAIGN, pacing, penalties.pacing),
    ]


def hourly_families(penalties: Penalties) -> list[TargetFamily]:
    """Return the fill, pacing and KPI tier targets for hourly variables."""
    goal = F.max("kpi_goal")
    tiers = [
        _penalized_family(
            f"kpi_{tier}", CAMPAIGN, tier_goal(goal, tier), penalties.kpi, is_rate=True
        )
        for tier in TIERS
    ]
    return [*hourly_volume_families(penalties), *tiers]


def window_families(variables: DataFrame) -> list[TargetFamily]:
    """Return the targets for window variables: 50% fill per zone window, the daily quota and three CTR tiers."""
    max_quota, max_ctr_quota = variables.agg(F.max("quota"), F.max("ctr_quota")).first()
    ctr_penalty = int(int((max_ctr_quota or 0) * 0.5) / len(TIERS))
    goal = F.max("kpi_goal")
    return [
        TargetFamily("fill", ZONE_WINDOW, int_div(_supply_agg() + 1, 2), 1),
        TargetFamily("pacing", CAMPAIGN, F.max("quota"), max_quota or 0),
        *[
            TargetFamily(
                f"ctr_{tier}",
                CAMPAIGN,
                tier_goal(goal, tier),
                ctr_penalty,
                is_rate=True,
            )
            for tier in TIERS
        ],
    ]


def zone_fill_family() -> TargetFamily:
    """Return the daily fill target family. Variables must include their zone's ``fill_target`` column."""
    return TargetFamily(
        "zone_fill",
        ("zone_id",),
        F.max("fill_target"),
        lambda target: target * FILL_WEIGHT,
    )


def compute_daily_fill_targets(slices: DataFrame) -> DataFrame:
    """Compute a daily fill target from raw hourly slices for each real zone with enough traffic."""
    target = F.col("zone_forecast") / FILL_DIVISOR
    return (
        fill_missing(
            slices.filter(F.col("zone_id") > 0).select(*HOURLY_CELL, "forecast")
        )
        .distinct()
        .groupBy("zone_id")
        .agg(F.sum("forecast").alias("zone_forecast"))
        .filter(F.col("zone_forecast") > NEGLIGIBLE_ZONE_FORECAST)
        .withColumns({"fill_target": target, "penalty": target * FILL_WEIGHT})
    )


def compute_zone_hour_targets(prepared: DataFrame, penalties: Penalties) -> DataFrame:
    """Compute the cap and fill target per zone and hour. ``row_sum_cap`` sums forecasts without deduplication."""
    target = fill_target(F.col("cap"))
    return (
        filter_regular_slices(prepared)
        .groupBy(*HOURLY_CELL)
        .agg(
            at_least_zero(F.max("forecast")).alias("cap"),
            F.sum("forecast").alias("row_sum_cap"),
        )
        .groupBy(*ZONE_HOUR)
        .agg(F.sum("cap").alias("cap"), F.sum("row_sum_cap").alias("row_sum_cap"))
        .withColumns(
            {
                "fill_target": target,
                "penalty": F.lit(penalties.fill).cast("double"),
                "target_active": (target > NEGLIGIBLE_FILL_TARGET)
                & _has_penalty(penalties.fill),
            }
        )
    )


def compute_campaign_targets(prepared: DataFrame, penalties: Penalties) -> DataFrame:
    """Compute each campaign's cap and pacing target. ``row_sum_target`` counts today's delivery once per slice."""
    quota = F.max("needed_daily_quota")
    delivered = F.max("today_impressions")
    return (
        filter_regular_slices(prepared)
        .groupBy("campaign_id")
        .agg(
            F.max("remaining").alias("campaign_cap"),
            quota.alias("quota"),
            delivered.alias("today_impressions"),
            pacing_target(quota, delivered).alias("pacing_target"),
            pacing_target(quota, delivered.cast("double") * F.count("*")).alias(
                "row_sum_target"
            ),
            F.lit(penalties.pacing).cast("long").alias("penalty"),
            _has_penalty(penalties.pacing).alias("target_active"),
        )
    )


def explode_tiers(goal: Column) -> Column:
    """Explode a goal into three rows with columns ``tier``, ``tier_goal`` and ``untruncated_goal``."""
    tiers = [
        F.struct(
            F.lit(tier).cast("long").alias("tier"),
            tier_goal(goal, tier).alias("tier_goal"),
            untruncated_goal(goal, tier).alias("untruncated_goal"),
        )
        for tier in TIERS
    ]
    return F.inline(F.array(*tiers))


def compute_goal_tiers(prepared: DataFrame, penalties: Penalties) -> DataFrame:
    """Compute each KPI campaign's three tiers and count the variables whose score meets each tier's goal."""
    scored_slices = filter_regular_slices(prepared).filter(is_scored())
    goals = scored_slices.groupBy("campaign_id").agg(F.max("kpi_goal").alias("goal"))
    scores = scored_slices.groupBy(*HOURLY_VARIABLE).agg(*kpi_aggs(is_scored()))
    return (
        join_lookup(scores, goals, CAMPAIGN)
        .select("campaign_id", "kpi_score", explode_tiers(F.col("goal")))
        .groupBy("campaign_id", "tier", "tier_goal", "untruncated_goal")
        .agg(
            F.lit(penalties.kpi).cast("long").alias("penalty"),
            F.count("*").alias("scored_variables"),
            F.count_if(F.col("kpi_score") >= F.col("tier_goal")).alias(
                "meeting_variables"
            ),
        )
    )


def _supply_agg() -> Column:
    """Sum the cell caps over a group of variables, counting each cell once."""
    return F.sum(F.when(is_group_representative("cell"), F.col("cell_cap")))


def _has_penalty(penalty: float | None) -> Column:
    return F.lit((penalty or 0) > 0)


def _penalized_family(
    name: str,
    key: tuple[str, ...],
    target: Column,
    penalty: float | None,
    is_rate: bool = False,
) -> TargetFamily:
    return TargetFamily(
        name, key, F.when(_has_penalty(penalty), target), penalty or 0, is_rate
    )
