"""Fast, deterministic greedy allocation in descending score order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.allocation.model import CAP_COLUMNS, CapGroups, is_allocatable
from slotwright.allocation.saturation import rooms_left
from slotwright.functions.numbers import or_zero
from slotwright.scale.groups import Groups
from slotwright.scale.joins import LOOKUP_RANGE_BITS, lookup_by_index
from slotwright.scale.ordering import with_rank
from slotwright.scale.sizing import get_task_count
from slotwright.storage.scratch import materialize

NUMBER, RANK = "variable_no", "priority_rank"
ORDER = [RANK]


def allocate_by_priority(
    variables: DataFrame, key_cols: Sequence[str], num_refills: int = 0
) -> DataFrame:
    """Trim each variable's upper bound to its cell cap, then its campaign cap, in descending KPI score order.

    Trimming a campaign releases supply that its cells had already allocated. Each refill pass redistributes
    it to campaigns with remaining capacity. Adds ``after_cells``, ``first_amount`` (before any refill)
    and ``buy_at_most``. Ties are broken by ``key_cols``.
    """
    order_by = [F.col("kpi_score").desc_nulls_last(), *key_cols]
    groups = CapGroups.of(variables, rank=RANK)
    # Each step only processes the variables that can still receive an allocation in that step.
    model = variables.filter(is_allocatable()).select(
        NUMBER, "kpi_score", *key_cols, "upper_bound", *CAP_COLUMNS
    )
    model = materialize(model) if num_refills else model
    # Adjacent cells have similar values, so they compress well when the shuffle co-locates them.
    by_cell_range = model.withColumn(
        "_run", F.shiftright("cell_node", LOOKUP_RANGE_BITS)
    )
    if not groups.cells.is_split:
        by_cell_range = by_cell_range.repartition(
            get_task_count(variables.sparkSession, variables.count()), "_run"
        )
    allocated = _trim_to_cap(
        by_cell_range,
        replace(groups.cells, keys=["_run", "cell_node"]),
        order_by,
        "upper_bound",
        "cell_cap",
    )
    allocated = allocated.filter("kept > 0").withColumnRenamed("kept", "after_cells")
    allocated = allocated.drop(
        "_run", "upper_bound", "cell_node", "cell_cap", "cell_size"
    )
    allocated = _trim_to_cap(
        allocated, groups.campaigns, order_by, "after_cells", "campaign_cap"
    )
    amounts = allocated.selectExpr(
        NUMBER, "after_cells", "kept AS first_amount", "kept AS buy_at_most"
    )
    amount_cols = amounts.drop(NUMBER).columns
    if num_refills:
        amounts = materialize(amounts)
        initial_plan = lookup_by_index(
            model,
            amounts.filter("buy_at_most > 0").select(NUMBER, "buy_at_most"),
            NUMBER,
        )
        residual = rooms_left(
            materialize(initial_plan.fillna(0, "buy_at_most")),
            F.expr("buy_at_most < upper_bound"),
        )
        residual = (
            with_rank(residual, order_by, RANK)
            .drop("kpi_score", *key_cols)
            .withColumn("buy_at_most", F.lit(0).cast("long"))
        )
        for _ in range(num_refills):
            residual = _refill(residual, groups)
        refill_amounts = residual.filter("buy_at_most > 0").select(
            NUMBER, "buy_at_most"
        )
        combined = amounts.unionByName(refill_amounts, allowMissingColumns=True)
        amounts = combined.groupBy(NUMBER).agg(
            *[F.sum(name).alias(name) for name in amount_cols]
        )
    return lookup_by_index(variables, amounts, NUMBER).withColumns(
        {name: or_zero(name) for name in amount_cols}
    )


def _trim_to_cap(
    df: DataFrame,
    groups: Groups,
    order_by: Sequence[Column | str],
    amount_col: str,
    cap_col: str,
) -> DataFrame:
    """Add each trimmed amount as ``kept``. Only skewed groups need ranks, which are used to split them."""

    def trim(df: DataFrame, groups: Groups) -> DataFrame:
        if not groups.is_split:
            return groups.trim(df, F.col(amount_col), F.col(cap_col), order_by, "kept")
        return groups.trim(
            with_rank(df, order_by, RANK),
            F.col(amount_col),
            F.col(cap_col),
            ORDER,
            "kept",
        ).drop(RANK)

    return groups.apart(df, trim)


def _refill(plan: DataFrame, groups: CapGroups) -> DataFrame:
    amount = F.col("buy_at_most")
    cell_remaining = F.col("cell_cap") - F.col("cell_sold")
    campaign_remaining = F.col("campaign_cap") - F.col("campaign_bought")
    max_increment = F.least(
        F.col("upper_bound") - amount, cell_remaining, campaign_remaining
    )

    def propose_increments(df: DataFrame, campaigns: Groups) -> DataFrame:
        df = campaigns.with_aggregates(df, campaign_bought=F.sum(amount))
        return campaigns.trim(df, max_increment, campaign_remaining, ORDER, "extra")

    plan = groups.cells.with_aggregates(plan, cell_sold=F.sum(amount))
    plan = groups.campaigns.apart(
        plan.filter((amount > 0) | (cell_remaining > 0)), propose_increments
    )
    plan = groups.cells.trim(
        plan.filter((amount > 0) | (campaign_remaining > 0)),
        F.col("extra"),
        cell_remaining,
        ORDER,
        "extra",
    )
    return plan.withColumn("buy_at_most", amount + F.col("extra")).drop(
        "cell_sold", "campaign_bought", "extra"
    )
