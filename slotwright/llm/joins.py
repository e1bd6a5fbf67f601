"""Join predictions back to input rows, avoiding shuffle skew and unbounded broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.storage.scratch import materialize

# A hot key accounts for more than 1 / MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 10_000
MIN_HOT_ROWS = 100
# Broadcast threshold for key sets. The size estimate is each key's string length plus its hash table slot.
MAX_BROADCAST_BYTES = 32 << 20
SLOT_BYTES = 32


def join_skewed_groups(
    rows: DataFrame, groups: DataFrame, key: str, size: str
) -> DataFrame:
    """Join each row to its group on ``key``. ``size`` names the column with each group's row count.

    Both inputs should be materialized. Rows with hot keys use a broadcast join and are never shuffled.
    """
    total_rows = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > max(total_rows // MAX_HOT_KEYS, MIN_HOT_ROWS)
    hot_groups = F.broadcast(groups.filter(is_hot))
    non_skewed_rows = rows.join(hot_groups, key, "left_anti").join(
        groups.filter(~is_hot), key
    )
    return rows.join(hot_groups, key).unionByName(non_skewed_rows)


def anti_join(rows: DataFrame, excluded_keys: DataFrame, key: Column) -> DataFrame:
    """Return the rows whose ``key`` is not in the single column of ``excluded_keys``. ``key`` must be non-null.

    The excluded keys are materialized to estimate their size. A small set is broadcast to avoid shuffling
    the wide rows; otherwise both sides are shuffled by key.
    """
    keys = materialize(excluded_keys.toDF("key").distinct())
    size_bytes = (
        keys.agg(F.sum(F.length(F.col("key").cast("string")) + SLOT_BYTES)).first()[0]
        or 0
    )
    # Nest the input columns in a struct to avoid a name collision with the join key.
    nested = rows.select(key.alias("key"), F.struct("*").alias("row"))
    return nested.join(
        F.broadcast(keys) if size_bytes <= MAX_BROADCAST_BYTES else keys,
        "key",
        "left_anti",
    ).select("row.*")


def document_key(*extra_cols: Column | str) -> Column:
    """Build a join key that distinguishes documents even when their ids are duplicated or null.

    The key combines the id with a hash of the text and any ``extra_cols`` that a prediction depends on.
    It is never null and sorts by id, with null ids last.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text", *extra_cols).alias("content"),
    )
