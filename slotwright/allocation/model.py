"""The allocation model as a denormalized table: one row per variable, with its cell and campaign caps.

An allocation assigns each variable an integer ``buy_at_most`` from 0 to its ``upper_bound``. It is feasible
if no cell's total exceeds its ``cell_cap`` and no campaign's total exceeds its ``campaign_cap``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwright.functions.keys import CAMPAIGN, HOURLY_CELL, WINDOW_CELL
from slotwright.functions.numbers import at_least_zero, sum_or_zero
from slotwright.scale.groups import Groups, get_max_group_rows
from slotwright.scale.joins import join_lookup, hashed
from slotwright.scale.sizing import TASK_ROWS, get_task_count
from slotwright.storage.scratch import materialize


@dataclass(frozen=True)
class ModelKeys:
    """The key columns of a model.

    Attributes:
        cell: Columns that identify a supply pool.
        member: Columns that distinguish variables within the same campaign and cell.
        scope: Columns that identify independent models solved in parallel, such as archived runs.
    """

    cell: tuple[str, ...]
    member: tuple[str, ...] = ("banner_id",)
    scope: tuple[str, ...] = ()

    @property
    def variable(self) -> tuple[str, ...]:
        return (*self.scope, *self.cell, "campaign_id", *self.member)


HOURLY_MODEL = ModelKeys(HOURLY_CELL)
WINDOW_MODEL = ModelKeys(WINDOW_CELL)

CAP_COLUMNS = (
    "cell_node",
    "cell_cap",
    "cell_size",
    "campaign_node",
    "campaign_cap",
    "campaign_size",
)
# The only variable columns that an allocator requires.
MODEL_COLUMNS = ("variable_no", "draw", "upper_bound", *CAP_COLUMNS)
# Columns not needed to score or publish a plan. Dropping them lets Spark eliminate the campaign join.
SEARCH_COLUMNS = ("draw", "cell_size", "campaign_node", "campaign_cap", "campaign_size")
# A hash bucket's row count bounds the size of its cells, and counting by bucket needs very little shuffle.
CELL_BUCKETS = 2**15


def merge_slices(slices: DataFrame, keys: ModelKeys, *agg_exprs: Column) -> DataFrame:
    """Aggregate slices to one row per variable, applying ``agg_exprs`` and taking the maximum of each bound."""
    return slices.groupBy(*keys.variable).agg(
        F.max("remaining").alias("upper_bound"),
        F.max("forecast").alias("forecast"),
        *agg_exprs,
    )


def build_variables(
    slices: DataFrame, keys: ModelKeys, *agg_exprs: Column
) -> DataFrame:
    """Build the variable table from prepared slices, applying ``agg_exprs`` to each variable's slices.

    A single shuffle merges the slices, numbers the variables in key order and computes the cell aggregates.
    These are materialized with the variables, so later steps only join aggregates for the few skewed cells.
    """
    spark = slices.sparkSession
    cell_cols = [*keys.scope, *keys.cell]
    bucket = F.pmod(F.xxhash64(*cell_cols), F.lit(CELL_BUCKETS))
    skewed_buckets_expr = F.collect_list(
        F.when(F.col("count") > get_max_group_rows(spark), F.col("bucket"))
    )
    row_count, skewed_buckets = (
        slices.groupBy(bucket.alias("bucket"))
        .count()
        .agg(sum_or_zero("count"), skewed_buckets_expr)
        .first()
    )
    # A skewed cell can be split across partitions at any variable boundary.
    is_split = bucket.isin(skewed_buckets)
    split_keys = {
        f"_apart_{name}": F.when(is_split, F.col(name))
        for name in (*CAMPAIGN, *keys.member)
        if skewed_buckets
    }

    partitioned = slices.withColumns(split_keys).repartitionByRange(
        get_task_count(spark, row_count), *cell_cols, *split_keys
    )
    merged = merge_slices(
        partitioned, replace(keys, member=(*keys.member, *split_keys)), *agg_exprs
    )
    has_cell = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in cell_cols))
    cell_window = Window.partitionBy(*cell_cols, *split_keys)
    cell_aggs = {
        name: F.when(has_cell, expr.over(cell_window))
        for name, expr in cap_aggregates("cell").items()
    }
    sorted_variables = merged.sortWithinPartitions(
        *cell_cols, *split_keys, *CAMPAIGN, *keys.member
    )
    variables = materialize(
        _with_variable_no(sorted_variables).withColumns(cell_aggs).drop(*split_keys)
    )
    if skewed_buckets:
        variables = _with_split_cell_totals(variables, cell_cols, is_split)
    return _with_cap_aggregates(
        variables, keys, ["campaign"], is_large=row_count > TASK_ROWS
    )


def with_caps(merged: DataFrame, keys: ModelKeys) -> DataFrame:
    """Materialize the variables and add their cell and campaign caps.

    Also adds the columns that allocators need: a size and compact node id for each cell and campaign, and
    a ``draw`` for each variable, which is a hash of its key used as a deterministic tie-breaker.
    """
    return _with_cap_aggregates(
        materialize(_with_variable_no(merged)), keys, ["cell", "campaign"]
    )


def _with_variable_no(merged: DataFrame) -> DataFrame:
    return merged.withColumn("variable_no", F.monotonically_increasing_id())


def cap_aggregates(family: str) -> dict[str, Column]:
    cap = {"cell": at_least_zero(F.col("forecast")), "campaign": F.col("upper_bound")}[
        family
    ]
    return {
        f"{family}_cap": F.max(cap),
        f"{family}_size": F.count("*"),
        f"{family}_node": F.min("variable_no"),
    }


def _with_split_cell_totals(
    variables: DataFrame, cell_cols: list[str], is_split: Column
) -> DataFrame:
    """Replace split cells' partial aggregates with totals, materialized so that Spark knows the lookup is small."""
    agg_exprs = cap_aggregates("cell")
    cell_totals = (
        variables.filter(is_split)
        .groupBy(*cell_cols)
        .agg(*[expr.alias(f"_{name}") for name, expr in agg_exprs.items()])
    )
    return (
        join_lookup(variables, materialize(cell_totals), cell_cols)
        .withColumns({name: F.coalesce(f"_{name}", name) for name in agg_exprs})
        .drop(*[f"_{name}" for name in agg_exprs])
    )


def _with_cap_aggregates(
    variables: DataFrame, keys: ModelKeys, families: list[str], is_large: bool = False
) -> DataFrame:
    joined = variables
    for family in families:
        join_keys = [*keys.scope, *{"cell": keys.cell, "campaign": CAMPAIGN}[family]]
        aggregates = variables.groupBy(*join_keys).agg(
            *[expr.alias(name) for name, expr in cap_aggregates(family).items()]
        )
        joined = join_lookup(
            joined, hashed(aggregates) if is_large else aggregates, join_keys
        )
    return with_draw(joined, keys)


def with_draw(variables: DataFrame, keys: ModelKeys) -> DataFrame:
    """Add the ``draw`` tie-breaker hash. It is incompressible, so recomputing it is cheaper than storing it."""
    return variables.withColumn("draw", F.xxhash64(*keys.variable))


def is_allocatable() -> Column:
    """Return whether a variable can receive a positive allocation."""
    return (F.col("upper_bound") > 0) & (F.col("cell_cap") > 0)


def is_group_representative(family: str) -> Column:
    """Return true for exactly one variable per ``cell`` or ``campaign``, so that each cap is counted once."""
    return F.col("variable_no") == F.col(f"{family}_node")


@dataclass(frozen=True)
class CapGroups:
    """The cell and campaign groups of a variable table, split where they are too large for one task."""

    cells: Groups
    campaigns: Groups

    @classmethod
    def of(cls, variables: DataFrame, rank: str | None = None) -> CapGroups:
        """Build from the group sizes of materialized variables. With ``rank``, splits preserve that column's order."""
        groupings = [
            ([f"{name}_node"], f"{name}_size") for name in ("cell", "campaign")
        ]
        return cls(
            *(
                Groups.ranked(variables, rank, *groupings)
                if rank
                else Groups.hashed(variables, *groupings)
            )
        )
