"""Joins that stay parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of left-side rows per key and salt bucket in a salted join.
BLOCK_ROWS = 512
# Indexes that differ only in this many low-order bits share a lookup range.
LOOKUP_RANGE_BITS = 7


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of ``lookup_df`` to ``df`` by joining on ``keys``.

    Spark eliminates the join if those columns are unused, and broadcasts ``lookup_df`` if its measured size
    is small. Otherwise adaptive execution splits skewed keys across tasks, but only when both sides come
    directly from a shuffle, which an aggregate joined on its own grouping keys does not. A redundant
    comparison on one key makes the join keys differ from the grouping keys, which forces that shuffle.
    """
    key_aliases = {key: f"_attached_{key}" for key in keys}
    comparisons = [f"{key} = {alias}" for key, alias in key_aliases.items()]
    condition = F.expr(" AND ".join([*comparisons, comparisons[0].replace("=", "<=>")]))
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def hashed(lookup_df: DataFrame) -> DataFrame:
    """Mark the build side of a shuffle hash join, so that the other side is streamed without a sort."""
    return lookup_df.hint("shuffle_hash")


def join_nested_lookups(
    df: DataFrame, lookups: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Apply ``join_lookup`` to several lookup tables. Each must contain every value of its key found in ``df``.

    A lookup whose key is a subset of another's is joined to that lookup first, which saves a shuffle of ``df``.
    """
    lookups, keys = dict(lookups), sorted(lookups, key=len)
    for key in keys:
        if superset_key := next(
            (other for other in keys if set(key) < set(other)), None
        ):
            lookups[superset_key] = join_lookup(
                lookups[superset_key], hashed(lookups[key]), key
            )
        else:
            df = join_lookup(df, hashed(lookups[key]), key)
    return df


def lookup_by_index(df: DataFrame, lookup_df: DataFrame, index_col: str) -> DataFrame:
    """Left join ``lookup_df`` on ``index_col``, which must be unique in ``lookup_df``.

    The join key is a range of consecutive indexes. Adjacent rows, which are very similar, therefore stay
    together in the shuffle and compress well.
    """
    range_id = F.shiftright(index_col, LOOKUP_RANGE_BITS)
    value_cols = [name for name in lookup_df.columns if name != index_col]
    entries = F.map_from_entries(
        F.collect_list(F.struct(index_col, F.struct(*value_cols)))
    )
    ranges_df = (
        lookup_df.repartition(range_id)
        .groupBy(range_id.alias("_run"))
        .agg(entries.alias("_entries"))
    )
    matched_entry = F.try_element_at("_entries", index_col)
    joined_df = df.join(hashed(ranges_df), range_id == F.col("_run"), "left")
    return joined_df.withColumns(
        {name: matched_entry[name] for name in value_cols}
    ).drop("_run", "_entries")


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size: str, by: Column | str
) -> DataFrame:
    """Run a salted many-to-many join that distributes its output evenly across tasks.

    Spark sizes and splits tasks by input size, so a key with few rows but high fan-out would run in a
    single task. Both sides must have the key's ``size`` column. Left rows are assigned to salt buckets by
    the hash of ``by``, and right rows are replicated to every bucket.
    """
    num_buckets = F.ceil(F.col(size) / BLOCK_ROWS)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "_block"]
    salted_df = left.withColumn("_block", F.pmod(F.xxhash64(by), num_buckets))
    replicated_df = right.withColumn(
        "_block", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop(size)
    return (
        salted_df.repartition(num_partitions, *join_keys)
        .join(replicated_df.repartition(num_partitions, *join_keys), join_keys)
        .drop("_block")
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by: Column | str
) -> DataFrame:
    """Count the left rows per key, then call ``join_in_blocks``. ``left`` is read twice."""
    key_counts_df = left.groupBy(*keys).agg(F.count("*").alias("_size"))
    sides_with_counts = [
        join_lookup(side, key_counts_df, keys, "inner") for side in (left, right)
    ]
    return join_in_blocks(*sides_with_counts, keys, "_size", by).drop("_size")
