"""Iterative processing of a large table without reshuffling its rows.

Rows are partitioned into small blocks once and bucketed by block. Later updates are packed into one array per
block, written to the same buckets and joined back without a shuffle. A row looks up its own entry by its row
index within the block (``PLACE``), and its group's entry by the block-local group index. Each iteration therefore
shuffles one value per group and block instead of every row, and writes only the columns that it changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwright.scale.groups import Groups
from slotwright.scale.joins import join_lookup, hashed
from slotwright.scale.sizing import TASK_ROWS, get_task_count
from slotwright.storage.scratch import materialize_in_buckets

MIN_ROWS_SETTING = "spark.slotwright.minRowsForBlocks"
BLOCK, PLACE = "_block", "_block_place"
# Rows whose numbers differ only in this many low-order bits share a block.
BLOCK_BITS = 10

Key = tuple[str, ...]


def get_block_task_count(rows: DataFrame) -> int:
    """Return the task count for block processing, or 0 if the input is small enough that shuffling is faster."""
    spark, row_count = rows.sparkSession, rows.count()
    return (
        get_task_count(spark, row_count)
        if row_count > int(spark.conf.get(MIN_ROWS_SETTING, str(TASK_ROWS)))
        else 0
    )


def partition_into_blocks(rows: DataFrame, number: Column, num_tasks: int) -> DataFrame:
    """Assign rows to blocks by contiguous ranges of ``number`` and repartition by block."""
    return (
        drop_block_columns(rows)
        .withColumn(BLOCK, F.shiftright(number, BLOCK_BITS))
        .repartition(num_tasks, BLOCK)
    )


def has_block_column(rows: DataFrame) -> bool:
    return BLOCK in rows.columns


def drop_block_columns(rows: DataFrame) -> DataFrame:
    return rows.drop(*[name for name in rows.columns if name.startswith(BLOCK)])


@dataclass(frozen=True)
class GroupLayout:
    """Distribution of one grouping key's groups across blocks.

    Attributes:
        column: Name of the column holding the block-local group index.
        shared: Block and group index of each group whose aggregates must be shuffled across blocks, bucketed
            by key; None if there are no such groups.
        flag: Name of the column that is true for rows in shared groups; None if all groups are treated as shared.
    """

    column: str
    shared: DataFrame | None
    flag: str | None

    @property
    def leader(self) -> str:
        """Name of the column in which ``Blocks.with_leaders`` flags one leader row per group."""
        return f"{self.column}_leader"


@dataclass(frozen=True)
class Blocks:
    """A table bucketed by block. ``rows`` holds the static columns; DataFrames derived from it keep its bucketing."""

    rows: DataFrame
    tasks: int
    seats: Mapping[Key, GroupLayout]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        num_tasks: int,
        local_keys: Sequence[Key],
        global_keys: Sequence[Key] = (),
        order_by: Key = (),
    ) -> Blocks:
        """Index and materialize ``df``, which must already be partitioned into blocks.

        Groups of ``local_keys`` mostly fall within one block, while groups of ``global_keys`` span many.
        Within a block, rows are ordered by ``order_by``, which defaults to the last local key.
        """
        index_cols = {
            key: f"{BLOCK}_seat_{number}"
            for number, key in enumerate([*global_keys, *local_keys])
        }
        block_window = Window.partitionBy(BLOCK)
        for key, index_col in index_cols.items():
            df = df.withColumn(
                index_col, F.dense_rank().over(block_window.orderBy(*key)) - 1
            )
        indexed = df.withColumn(
            PLACE,
            F.row_number().over(block_window.orderBy(*(order_by or local_keys[-1])))
            - 1,
        )
        bucketed = materialize_in_buckets(indexed, BLOCK, num_tasks)

        blocks = cls(bucketed, num_tasks, {})
        rows = bucketed
        layouts = {}
        for key, index_col in index_cols.items():
            group_index = (
                bucketed.select(BLOCK, index_col, *key)
                .distinct()
                .select(BLOCK, index_col, F.struct(*key).alias("_key"))
            )
            group_index = group_index.repartition(num_tasks, "_key")
            if key in local_keys:
                block_counts = group_index.withColumn(
                    "_blocks", F.count("*").over(Window.partitionBy("_key"))
                )
                group_index = block_counts.filter("_blocks > 1").drop("_blocks")
            shared = materialize_in_buckets(group_index, "_key", num_tasks)
            flag_col = f"{index_col}_shared" if key in local_keys else None
            if flag_col and shared.isEmpty():
                shared = None
            elif flag_col:
                rows = blocks.deliver(
                    rows,
                    shared.select(BLOCK, index_col, F.lit(True).alias(flag_col)),
                    index_col,
                )
            layouts[key] = GroupLayout(index_col, shared, flag_col)
        return cls(rows, num_tasks, layouts)

    def fixing(self, rows: DataFrame) -> Blocks:
        """Return a copy that uses ``rows`` as its static columns. ``rows`` should be cheap to recompute."""
        return replace(self, rows=rows)

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Materialize all columns of ``rows`` with the same bucketing."""
        return materialize_in_buckets(rows, BLOCK, self.tasks)

    def store(self, rows: DataFrame, path: str | None = None) -> DataFrame:
        """Like ``materialize``, but write only the non-static columns. ``rows`` must include every row."""
        mutable_cols = [name for name in rows.columns if name not in self.rows.columns]
        return self._joined(
            self.rows, rows.select(BLOCK, PLACE, *mutable_cols), PLACE, path
        ).select(*rows.columns)

    def deliver(
        self, rows: DataFrame, updates: DataFrame, index_col: str = PLACE
    ) -> DataFrame:
        """Apply ``updates`` by block and ``index_col``. Unmatched rows keep their values, with nulls in new columns."""
        return self._joined(rows, updates.repartition(self.tasks, BLOCK), index_col)

    def attach(self, rows: DataFrame, lookup: DataFrame, key: Key) -> DataFrame:
        """Left join the columns of ``lookup`` onto ``rows`` by ``key``."""
        if not self.seats[key].flag:
            return self.send(rows, lookup.dropna(subset=key), key)
        index_col = self.seats[key].column
        group_index = self.rows.select(BLOCK, index_col, *key).distinct()
        return self.deliver(
            rows, join_lookup(group_index, hashed(lookup), key).drop(*key), index_col
        )

    def send(self, rows: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
        """Join the columns of ``lookup`` onto the rows of shared groups. The join on ``key`` is null-safe."""
        layout = self.seats[tuple(key)]
        keyed_lookup = (
            lookup.withColumn("_key", F.struct(*key))
            .drop(*key)
            .repartition(self.tasks, "_key")
        )
        return self.deliver(
            rows,
            layout.shared.join(hashed(keyed_lookup), "_key").drop("_key"),
            layout.column,
        )

    def with_leaders(self, rows: DataFrame, number: str) -> DataFrame:
        """Flag the row with the lowest ``number`` in each global-key group. These rows must not be filtered out."""
        for key, layout in self.seats.items():
            if not layout.flag:
                with_min = self.send(
                    rows,
                    rows.groupBy(*key).agg(F.min(number).alias(layout.leader)),
                    key,
                )
                rows = with_min.withColumn(
                    layout.leader, F.col(layout.leader) == F.col(number)
                )
        return rows

    def groups(self, groups: Groups) -> BlockGroups:
        """Return the block-aware equivalent of ``groups`` for rows in these blocks."""
        layout = self.seats[tuple(groups.keys)]
        return BlockGroups(
            groups.keys, groups.part, groups.is_crowded, blocks=self, seats=layout
        )

    def _joined(
        self,
        rows: DataFrame,
        updates: DataFrame,
        index_col: str,
        path: str | None = None,
    ) -> DataFrame:
        value_cols = updates.drop(BLOCK, index_col).columns
        sorted_entries = F.sort_array(F.collect_list(F.struct(index_col, *value_cols)))
        # Repeat each entry to fill any gap before it, so that its array position matches its index.
        gap_expr = f"entry.{index_col} - coalesce(get(_entries, i - 1).{index_col}, -1)"
        padded_expr = f"flatten(transform(_entries, (entry, i) -> array_repeat(entry, {gap_expr})))"
        is_dense = f"element_at(_entries, -1).{index_col} < size(_entries)"
        packed = materialize_in_buckets(
            updates.groupBy(BLOCK).agg(sorted_entries.alias("_entries")),
            BLOCK,
            self.tasks,
            path,
        )
        arrays = packed.selectExpr(
            BLOCK, f"if({is_dense}, _entries, {padded_expr}) AS _entries"
        )
        joined = rows.join(hashed(arrays), BLOCK, "left").withColumn(
            "_own", F.get("_entries", index_col)
        )
        fallbacks = {
            name: f"`{name}`" if name in rows.columns else "NULL" for name in value_cols
        }
        values = {
            name: F.expr(
                f"if(_own.{index_col} = {index_col}, _own.`{name}`, {fallbacks[name]})"
            )
            for name in value_cols
        }
        return joined.withColumns(values).drop("_entries", "_own")


@dataclass(frozen=True, kw_only=True)
class BlockGroups(Groups):
    """Groups whose aggregates are joined back to their rows without shuffling the rows."""

    blocks: Blocks
    seats: GroupLayout

    def with_aggregates(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the named group aggregates to every row. ``rows`` is evaluated twice if any group is shared."""
        layout = self.seats
        if layout.flag:
            group_window = Window.partitionBy(BLOCK, layout.column)
            result = rows.withColumns(
                {name: value.over(group_window) for name, value in aggregates.items()}
            )
        else:
            result = rows.drop(*aggregates)
        if layout.shared is None:
            return result
        per_group = (
            (rows.filter(layout.flag) if layout.flag else rows)
            .groupBy(*self.keys)
            .agg(*[value.alias(name) for name, value in aggregates.items()])
        )
        return self.blocks.send(result, per_group, self.keys)

    def with_derived(
        self, rows: DataFrame, aggregates: Mapping[str, Column], **derived: Column
    ) -> DataFrame:
        """Add columns derived from the group aggregates.

        If leader rows are flagged, read group-level values from them, compute ``derived`` once per group and
        join back only the results.
        """
        if self.seats.leader not in rows.columns:
            return super().with_derived(rows, aggregates, **derived)
        # Spark prunes the columns that no derived expression references.
        leader_values = {
            name: F.expr(f"max(if({self.seats.leader}, `{name}`, NULL))")
            for name in rows.columns
        }
        agg_exprs = [
            value.alias(name)
            for name, value in {**leader_values, **aggregates}.items()
            if name not in self.keys
        ]
        per_group = rows.groupBy(*self.keys).agg(*agg_exprs).withColumns(derived)
        return self.blocks.send(
            rows.drop(*derived), per_group.select(*self.keys, *derived), self.keys
        )
