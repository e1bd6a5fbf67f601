"""Skew-aware group aggregates and prefix sums that never process a large group in a single task.

A window is the cheapest way to compute them, but it sorts each group in a single task. Group sizes are
therefore checked first, and groups larger than ``spark.slotwright.maxGroupRows`` are split into salt buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwright.functions.numbers import clamp, int_div, or_zero
from slotwright.scale.joins import join_lookup, hashed
from slotwright.storage.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.slotwright.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is considered skewed."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def salt_bucket_count(size: Column, limit: int) -> Column:
    """Return a group's salt bucket count, capped at ``ceil(sqrt(size))`` to keep it low for very large groups."""
    return F.least(F.ceil(size / limit), F.ceil(F.sqrt(size)))


def hashed_part(size: Column, draw: Column, limit: int) -> Column:
    """Return a row's salt bucket within its group. Buckets preserve the order of the hash ``draw``."""
    return F.floor((draw / 2.0**64 + 0.5) * salt_bucket_count(size, limit))


def ranked_part(size: Column, rank: Column, limit: int) -> Column:
    """Return a row's salt bucket within its group. Buckets preserve the order of ``rank``."""
    return F.when(size > limit, int_div(rank, limit)).otherwise(0)


@dataclass(frozen=True)
class Groups:
    """A grouping by ``keys``. ``part`` is the salt expression for skewed groups, or None if there are none.

    ``is_crowded`` flags the rows of skewed groups; if it is omitted, the salt applies to all groups.
    """

    keys: Sequence[str]
    part: Column | None
    is_crowded: Column | None = None

    @classmethod
    def hashed(
        cls, rows: DataFrame, *groupings: tuple[Sequence[str], str]
    ) -> list[Groups]:
        """Check each (keys, size column) of materialized rows for skew. Salt skewed groups by the ``draw`` column."""
        return cls._checked(rows, groupings, hashed_part, "draw")

    @classmethod
    def ranked(
        cls, rows: DataFrame, rank: str, *groupings: tuple[Sequence[str], str]
    ) -> list[Groups]:
        """Like ``hashed``, but salt by the consecutive numbers in the ``rank`` column."""
        return cls._checked(rows, groupings, ranked_part, rank)

    @classmethod
    def _checked(
        cls, rows: DataFrame, groupings, salt_fn: Callable, order_col: str
    ) -> list[Groups]:
        limit = get_max_group_rows(rows.sparkSession)
        max_sizes = rows.agg(*[F.max(size) for _, size in groupings]).first()
        return [
            cls(
                keys,
                (
                    salt_fn(F.col(size), F.col(order_col), limit)
                    if (max_size or 0) > limit
                    else None
                ),
                or_zero(size) > limit,
            )
            for (keys, size), max_size in zip(groupings, max_sizes)
        ]

    @property
    def is_split(self) -> bool:
        return self.part is not None

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, Groups], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to skewed and non-skewed groups separately, so that only skewed groups are salted."""
        if not self.is_split or self.is_crowded is None:
            return transform(rows, self)
        rows = materialize(rows)
        non_skewed_df = transform(
            rows.filter(~self.is_crowded), Groups(self.keys, None)
        )
        return non_skewed_df.unionByName(
            transform(rows.filter(self.is_crowded), Groups(self.keys, self.part))
        )

    def with_aggregates(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the named group aggregates to every row."""
        if not self.is_split:
            window = Window.partitionBy(*self.keys)
            return rows.withColumns(
                {name: value.over(window) for name, value in aggregates.items()}
            )
        rows = materialize(rows)
        aggregates_df = rows.groupBy(*self.keys).agg(
            *[value.alias(name) for name, value in aggregates.items()]
        )
        return join_lookup(rows.drop(*aggregates), hashed(aggregates_df), self.keys)

    def with_derived(
        self, rows: DataFrame, aggregates: Mapping[str, Column], **derived: Column
    ) -> DataFrame:
        """Add columns derived from group aggregates and from columns that are constant within the group."""
        return (
            self.with_aggregates(rows, **aggregates)
            .withColumns(derived)
            .drop(*aggregates)
        )

    def with_sums_before(
        self, rows: DataFrame, order_by: Sequence[Column | str], **values: Column
    ) -> DataFrame:
        """Add the exclusive prefix sum of each named value within its group.

        ``order_by`` must be unique within a group. Salted groups are ordered by salt bucket first.
        """
        return self.apart(
            rows, lambda df, groups: groups._with_sums_before(df, order_by, values)
        )

    def _with_sums_before(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        values: dict[str, Column],
    ) -> DataFrame:
        if not self.is_split:
            return rows.withColumns(_exclusive_prefix_sums(self.keys, order_by, values))
        rows = materialize(rows.withColumn("_part", self.part))
        salted_keys = [*self.keys, "_part"]
        offsets = {f"_offset_{name}": F.col(name) for name in values}
        bucket_offsets_df = (
            rows.groupBy(*salted_keys)
            .agg(*[F.sum(value).alias(name) for name, value in values.items()])
            .withColumns(_exclusive_prefix_sums(self.keys, ["_part"], offsets))
            .drop(*values)
        )
        return (
            join_lookup(rows, hashed(bucket_offsets_df), salted_keys)
            .withColumns(_exclusive_prefix_sums(salted_keys, order_by, values))
            .withColumns(
                {name: F.col(name) + F.col(f"_offset_{name}") for name in values}
            )
            .drop("_part", *offsets)
        )

    def trim(
        self,
        rows: DataFrame,
        amount: Column,
        limit: Column,
        order_by: Sequence[Column | str],
        output_col: str,
    ) -> DataFrame:
        """Allocate each group's amounts in order up to a cumulative ``limit``, storing the result in ``output_col``."""
        return (
            self.with_sums_before(rows, order_by, _before=amount)
            .withColumn(output_col, clamp(limit - F.col("_before"), 0, amount))
            .drop("_before")
        )


def _exclusive_prefix_sums(
    keys: Sequence[str], order_by: Sequence[Column | str], values: dict[str, Column]
) -> dict[str, Column]:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: F.coalesce(F.sum(value).over(preceding_window), F.lit(0))
        for name, value in values.items()
    }
