"""Soft targets, which a plan may miss for a penalty, and functions that score a plan against them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.keys import key_text
from slotwright.functions.numbers import at_least_zero, or_zero, sum_or_zero
from slotwright.scale.joins import join_lookup

SENSES = ("<=", ">=", "=")


@dataclass(frozen=True)
class TargetFamily:
    """A set of targets, one for each group of variables with the same ``key``.

    Attributes:
        target: Aggregate expression that computes a group's target; null if the group has none.
        penalty: Cost per unit of shortfall, as a constant or a function of the target. None makes the
            target a hard cap.
        is_rate: Whether the target is a mean ``kpi_score`` rather than an impression count. Its shortfall
            is the sum of (target - score) * amount, so high-scoring slices offset low-scoring ones.
        sense: Constraint direction: at least (``>=``), at most (``<=``) or equal to (``=``) the target.
        band: Penalty-free tolerance, as a fraction of the target.
        coefficient: Column holding the weight per impression, with null treated as 0. The default weight is 1.
    """

    name: str
    key: tuple[str, ...]
    target: Column
    penalty: float | Callable[[Column], Column] | None
    is_rate: bool = False
    sense: str = ">="
    band: float = 0
    coefficient: str | None = None

    @property
    def is_hard(self) -> bool:
        return self.penalty is None

    def penalty_of(self, target: Column) -> Column:
        if self.is_hard:
            return F.lit(None).cast("double")
        return self.penalty(target) if callable(self.penalty) else F.lit(self.penalty)


def group_by_key(families: Sequence) -> dict[tuple[str, ...], list]:
    """Group families by key so that each group can share one aggregation."""
    grouped = defaultdict(list)
    for family in families:
        grouped[family.key].append(family)
    return grouped


def compute_shortfalls(
    allocation: DataFrame, families: Sequence[TargetFamily]
) -> DataFrame:
    """Return one row per target: ``family``, ``key_text``, ``sense``, ``target``, ``penalty`` and plan metrics.

    ``achieved`` counts the impressions that the target applies to. Outperforming a target earns no credit.
    """
    reports = [
        _with_target_rates(allocation, key_cols, key_families)
        .groupBy(*key_cols)
        .agg(F.array(*[_score(family) for family in key_families]).alias("scores"))
        .select(key_text(key_cols).alias("key_text"), F.inline("scores"))
        for key_cols, key_families in group_by_key(families).items()
    ]
    return (
        reduce(DataFrame.union, reports)
        .filter(F.col("target").isNotNull())
        .withColumn("cost", F.col("shortfall").cast("double") * F.col("penalty"))
    )


def shortfall_summary(
    allocation: DataFrame, families: Sequence[TargetFamily]
) -> dict[str, dict]:
    """Return the target count, missed target count, total shortfall and total cost for each family."""
    summary = {
        family.name: {"targets": 0, "missed": 0, "shortfall": 0, "cost": 0.0}
        for family in families
    }
    totals = (
        compute_shortfalls(allocation, families)
        .groupBy("family")
        .agg(
            F.count("*").alias("targets"),
            F.count_if(F.col("shortfall") > 0).alias("missed"),
            F.sum("shortfall").alias("shortfall"),
            F.sum("cost").alias("cost"),
        )
    )
    for row in totals.collect():
        summary[row.family] = {name: row[name] for name in summary[row.family]}
    return summary


def plan_value(allocation: DataFrame, families: Sequence[TargetFamily]) -> float:
    """Return the objective value: total allocated impressions minus total shortfall cost."""
    costs = compute_shortfalls(allocation, families).select(-F.col("cost"))
    return float(
        allocation.select("buy_at_most")
        .union(costs)
        .agg(sum_or_zero("buy_at_most"))
        .first()[0]
    )


def _with_target_rates(
    allocation: DataFrame, key_cols: tuple[str, ...], families: Sequence[TargetFamily]
) -> DataFrame:
    """Join each group's target rates to its variables, to avoid losing precision by subtracting two large sums.

    Only variables with a score and a nonzero allocation contribute to a shortfall, so the rest bypass the join.
    """
    rates = [
        family.target.alias(f"{family.name}_rate")
        for family in families
        if family.is_rate
    ]
    if not rates:
        return allocation
    affects_rate = F.col("kpi_score").isNotNull() & (or_zero("buy_at_most") != 0)
    with_rates = join_lookup(
        allocation.filter(affects_rate),
        allocation.groupBy(*key_cols).agg(*rates),
        key_cols,
    )
    return with_rates.unionByName(
        allocation.filter(~affects_rate), allowMissingColumns=True
    )


def _score(family: TargetFamily) -> Column:
    amount = F.col("buy_at_most")
    target = family.target
    if family.is_rate:
        achieved = sum_or_zero(F.when(F.col("kpi_score").isNotNull(), amount))
        shortfall = F.sum((F.col(f"{family.name}_rate") - F.col("kpi_score")) * amount)
    else:
        achieved = sum_or_zero(
            amount * F.col(family.coefficient) if family.coefficient else amount
        )
        deviation = {
            ">=": target - achieved,
            "<=": achieved - target,
            "=": F.abs(achieved - target),
        }[family.sense]
        shortfall = deviation - family.band * target
    return F.struct(
        F.lit(family.name).alias("family"),
        F.lit(family.sense).alias("sense"),
        target.alias("target"),
        family.penalty_of(target).alias("penalty"),
        achieved.alias("achieved"),
        at_least_zero(shortfall).alias("shortfall"),
    )
