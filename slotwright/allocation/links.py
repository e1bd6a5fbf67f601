"""Links: the variable table reduced to the rows and columns that an allocator needs.

All variables with the same campaign and cell count against the same two caps. Their own upper bounds are
usually not binding, in which case they can be collapsed into one representative variable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.allocation.model import CAP_COLUMNS, is_allocatable
from slotwright.functions.numbers import or_zero
from slotwright.scale import blocks
from slotwright.scale.joins import lookup_by_index

# Source block and position of a link's variable, when the variables are block-partitioned.
HOME_BLOCK = "home_block"
HOME_PLACE = "home_place"


def select_links(
    variables: DataFrame,
    *extra_cols: str,
    merit: str | None = None,
    own: Sequence[str] = (),
) -> DataFrame:
    """Return the representative allocatable variables, each with its maximum allocation as ``link_cap``.

    Args:
        extra_cols: Additional columns to return; they must be constant within a campaign and cell.
        merit: Score column, where higher is better. Variables with a null score are grouped separately.
        own: Additional columns to take from the representative variable.
    """
    bounded_variable_no = F.expr(
        "if(upper_bound < least(cell_cap, campaign_cap), variable_no, NULL)"
    )
    split_keys: list[Column] = [bounded_variable_no.alias("_limited")]
    representative_cols = ["variable_no", *own]
    agg_exprs = [F.min_by(name, "draw").alias(name) for name in representative_cols]
    if merit:
        split_keys.append(F.col(merit).isNull().alias("_unrated"))
        agg_exprs = [
            *(
                F.max_by(name, F.struct(merit, "draw")).alias(name)
                for name in representative_cols
            ),
            F.max(merit).alias(merit),
        ]
    return (
        variables.filter(is_allocatable())
        .groupBy(*CAP_COLUMNS, *extra_cols, *split_keys)
        .agg(
            *agg_exprs,
            F.expr("least(max(upper_bound), cell_cap) AS link_cap"),
            F.min("draw").alias("draw"),
        )
        .drop("_limited", "_unrated")
    )


def partition_by_cell(
    links: DataFrame, num_tasks: int, campaign_cols: Sequence[str] = ("campaign_node",)
) -> DataFrame:
    """Partition links or variables into blocks by cell. Cells larger than a block are salted by campaign."""
    is_large = F.col("cell_size") > 2**blocks.BLOCK_BITS
    salt = F.when(is_large, F.pmod(F.xxhash64(*campaign_cols), "cell_size")).otherwise(
        0
    )
    return blocks.partition_into_blocks(
        links, F.coalesce("cell_node", "variable_no") + salt, num_tasks
    )


def select_partitioned_links(
    variables: DataFrame, num_tasks: int, *extra_cols: str, merit: str | None = None
) -> DataFrame:
    """Run ``select_links`` and partition into blocks in one shuffle. Block-partitioned input needs no shuffle."""
    if not blocks.has_block_column(variables):
        return select_links(
            partition_by_cell(variables, num_tasks),
            blocks.BLOCK,
            *extra_cols,
            merit=merit,
        )
    links = select_links(
        variables, blocks.BLOCK, *extra_cols, merit=merit, own=[blocks.PLACE]
    )
    return links.withColumnRenamed(blocks.PLACE, HOME_PLACE).withColumn(
        HOME_BLOCK, F.col(blocks.BLOCK)
    )


def with_link_allocations(variables: DataFrame, links: DataFrame) -> DataFrame:
    """Set each variable's ``buy_at_most`` to its link's ``held`` amount, defaulting to 0.

    Block partitioning is preserved if the links carry their source block and position.
    """
    allocated_links = links.filter("held > 0")
    amount = F.col("held").alias("buy_at_most")
    if HOME_PLACE in links.columns and (
        num_tasks := blocks.get_block_task_count(variables)
    ):
        amounts = allocated_links.select(
            F.col(HOME_BLOCK).alias(blocks.BLOCK),
            F.col(HOME_PLACE).alias(blocks.PLACE),
            amount,
        )
        joined = blocks.Blocks(variables, num_tasks, {}).deliver(
            variables.drop("buy_at_most"), amounts
        )
    else:
        joined = lookup_by_index(
            blocks.drop_block_columns(variables),
            allocated_links.select("variable_no", amount),
            "variable_no",
        )
    return joined.withColumn("buy_at_most", or_zero("buy_at_most"))
