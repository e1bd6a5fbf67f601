"""Batch and streaming readers for the Parquet tables in a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from slotwright.sources.schemas import TABLE_SCHEMAS
from slotwright.storage import files


def table_path(data_dir: str, table: str) -> str:
    return posixpath.join(str(data_dir), f"{table}.parquet")


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the declared schema of ``table``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return read_table(spark, table_path(data_dir, table), table)


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder; a single file is read as one micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` as a stream."""
    return read_stream(spark, table_path(data_dir, table), table)
