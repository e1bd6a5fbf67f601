"""Helpers for run and plan publication timestamps, represented in Python as epoch microseconds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.scale.ordering import with_position
from slotwright.settings import utc_time
from slotwright.storage.scratch import materialize

# Number of timestamps collected to the driver per page.
TIMESTAMPS_PER_PAGE = 1_000
MICROS_PER_SECOND = 1_000_000


def build_timeline(df: DataFrame, time_col: str) -> DataFrame:
    """Return the column's distinct timestamps as ``time``, each with its zero-based ``position``."""
    return with_position(
        df.select(F.col(time_col).alias("time")).distinct(), ["time"], "position"
    )


def build_intervals(timeline: DataFrame) -> DataFrame:
    """Pair consecutive timestamps as ``earlier`` and ``later``, keeping the earlier one's ``position``."""
    next_timestamps = timeline.selectExpr("time AS later", "position - 1 AS position")
    return timeline.withColumnRenamed("time", "earlier").join(
        next_timestamps, "position"
    )


def paginate_timestamps(
    df: DataFrame, time_col: str, *aggs: Column
) -> Iterator[dict[int, list]]:
    """Yield pages of distinct timestamps in order, each mapped to its row count and the given aggregates."""
    aliased_aggs = [
        agg.alias(f"figure_{index}") for index, agg in enumerate([F.count("*"), *aggs])
    ]
    summary = remaining = materialize(
        df.groupBy(F.unix_micros(time_col).alias("time")).agg(*aliased_aggs)
    )
    while page := remaining.orderBy("time").take(TIMESTAMPS_PER_PAGE):
        yield {row.time: list(row[1:]) for row in page}
        remaining = summary.filter(F.col("time") > page[-1].time)


def filter_by_timestamps(
    df: DataFrame, time_col: str, timestamps: Iterable[int]
) -> DataFrame:
    """Keep rows with the given timestamps. The predicate is pushed down to the scan."""
    return df.filter(
        F.col(time_col).isin(
            [F.timestamp_micros(F.lit(timestamp)) for timestamp in timestamps]
        )
    )


def format_timestamp(timestamp: int, pattern: str) -> str:
    return (
        utc_time(timestamp // MICROS_PER_SECOND)
        .replace(microsecond=timestamp % MICROS_PER_SECOND)
        .strftime(pattern)
    )
