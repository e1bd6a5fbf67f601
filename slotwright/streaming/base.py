"""Base class and helpers for streaming jobs that maintain stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from slotwright.functions.clock import utc_day_name
from slotwright.storage.table import StoredTable


class TableKeeper(ABC):
    """Merges a stream into stored tables under ``folder``.

    Arbitrarily late rows are accepted, so no watermark could evict them from a state store; state is
    kept in tables instead. Every ``absorb`` takes a maximum or a set union, so merges are independent
    of arrival order and idempotent when a micro-batch is replayed after a restart.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the stored tables."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Without a trigger interval, it processes the available data and stops."""
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: self.absorb(batch_df)
        )
        return start_query(writer, f"{self.folder}/_checkpoint", trigger_interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last checkpoint and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(self, name: str, schema: StructType | str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", schema)


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def merge_by_day(
    table: StoredTable,
    updates_df: DataFrame,
    timestamp_col: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> list[str]:
    """Merge updates into their UTC day partitions and return the affected days. Other partitions are unchanged."""
    day = utc_day_name(timestamp_col)
    days = [row[0] for row in updates_df.select(day).distinct().collect()]
    if days:
        table.replace_partitions(
            merge_fn(table.read(days).union(updates_df.select(*table.schema.names))),
            day,
            days,
        )
    return days
