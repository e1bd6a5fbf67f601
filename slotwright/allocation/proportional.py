"""Allocation of limited supply in proportion to demand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.allocation.model import CapGroups
from slotwright.functions.numbers import int_div
from slotwright.scale.groups import Groups
from slotwright.storage.scratch import materialize


def allocate_proportionally(variables: DataFrame) -> DataFrame:
    """Scale upper bounds down to each cell's cap (``cell_share``), then to each campaign's (``buy_at_most``).

    Shares are rounded down, and the remainder is not redistributed.
    """
    variables = materialize(variables)
    groups = CapGroups.of(variables)
    shares = _scale_to_cap(
        variables, groups.cells, "upper_bound", "cell_cap", "cell_share"
    )
    return _scale_to_cap(
        shares, groups.campaigns, "cell_share", "campaign_cap", "buy_at_most"
    )


def _scale_to_cap(
    variables: DataFrame, groups: Groups, demand_col: str, cap_col: str, output_col: str
) -> DataFrame:
    # Use decimals to multiply two 64-bit integers without overflow or loss of precision.
    decimal_demand = F.col(demand_col).cast("decimal(19,0)")
    total = F.col("group_demand")
    share = F.when(total <= F.col(cap_col), F.col(demand_col)).otherwise(
        int_div(decimal_demand * F.col(cap_col), total)
    )
    return (
        groups.with_aggregates(variables, group_demand=F.sum(decimal_demand))
        .withColumn(output_col, share)
        .drop("group_demand")
    )
