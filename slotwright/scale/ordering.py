"""Global ranks, row numbers and exact quantiles without a single-partition sort."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.storage.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits and the partition id above them.
ROW_NUMBER_BITS = 33


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a unique, non-consecutive rank in ``order_by`` order. The result is materialized to keep ranks stable."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number in ``order_by`` order."""
    ranked_df = with_rank(df, order_by, output_col)
    partition_id = F.shiftright(output_col, ROW_NUMBER_BITS).cast("int")
    # Collects only one count per shuffle partition, regardless of table size.
    counts = dict(ranked_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=0
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return ranked_df.withColumn(
        output_col, offset + F.col(output_col) % 2**ROW_NUMBER_BITS
    )


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return the linearly interpolated quantile of the non-null values, or None if there are none."""
    # Sorting by the other columns too spreads a skewed value across several partitions.
    indexed_df = with_position(
        df.dropna(subset=column), [column, *df.drop(column).columns], "position"
    )
    count = indexed_df.count()
    if not count:
        return None
    position = probability * (count - 1)
    lower = math.floor(position)
    upper = math.ceil(position)
    bounds = dict(
        indexed_df.filter(F.col("position").isin(lower, upper))
        .select("position", column)
        .collect()
    )
    return bounds[lower] + (bounds[upper] - bounds[lower]) * (position - lower)
