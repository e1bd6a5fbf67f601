"""Helpers for running this package's Python code on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotwright.llm.arrays import text_batch_slices
from slotwright.scale.shipping import ship_package

# Texts are processed in batches of about this many bytes to bound the size of a task's temporary arrays.
TEXT_BATCH_BYTES = 1 << 20
# Several copies of each Arrow batch are held off-heap, so default to a small size unless the session sets one.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit(""))).alias(column)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each output batch as a dict of columns."""
    _configure_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    spark: SparkSession,
    column: str,
    func: Callable[[pa.Array], dict],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Build a struct column with an Arrow UDF. ``func`` maps a batch of non-null texts to a dict of fields."""
    _configure_batch_size(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_texts(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(texts[batch_slice]), arrow_schema)
            for batch_slice in text_batch_slices(texts, batch_bytes)
        ]
        _release_memory()
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(arrow_schema)
        ).combine_chunks()

    return F.arrow_udf(process_texts, spark_schema)(text_or_empty(column))


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as columns, replacing existing columns with the same names."""
    return df.withColumns(
        {name: struct[name] for name in df.select(struct).schema[0].dataType.names}
    )


def _configure_batch_size(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which reused workers would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()
