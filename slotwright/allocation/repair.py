"""Reduce an externally proposed allocation to a feasible plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.allocation.links import with_link_allocations
from slotwright.allocation.market import clear_market
from slotwright.allocation.model import MODEL_COLUMNS, CapGroups
from slotwright.storage.scratch import materialize


def repair_allocation(draft_plan: DataFrame, min_share: float) -> DataFrame:
    """Reduce ``buy_at_most`` until no cap is violated, keeping the proposed value in ``draft_amount``.

    Amounts not involved in a cap violation are unchanged. The rest are reallocated by market clearing and
    never exceed their proposed values.
    """
    draft_plan = draft_plan.withColumnRenamed("buy_at_most", "draft_amount")
    clipped = draft_plan.withColumn(
        "upper_bound", F.least("draft_amount", "upper_bound")
    )
    proposed = materialize(clipped.filter("upper_bound > 0").select(*MODEL_COLUMNS))
    groups = CapGroups.of(proposed)
    proposed = groups.cells.with_aggregates(proposed, cell_asked=F.sum("upper_bound"))
    proposed = groups.campaigns.with_aggregates(
        proposed, campaign_asked=F.sum("upper_bound")
    )

    exceeds_cap = F.expr("cell_asked > cell_cap OR campaign_asked > campaign_cap")
    reallocated = clear_market(proposed.filter(exceeds_cap), min_share).holdings()
    within_caps = proposed.filter(~exceeds_cap).select("variable_no", "upper_bound")
    return with_link_allocations(draft_plan, reallocated.union(within_caps))
