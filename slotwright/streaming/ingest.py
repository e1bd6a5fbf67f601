"""Streaming ingestion of headerless slice lines into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwright.functions.numbers import sum_or_zero
from slotwright.sources.schemas import schema_of
from slotwright.sources.slice_files import (
    SLICE_COLUMNS,
    get_invalid_lines,
    get_valid_slices,
    parse_positional_lines,
)
from slotwright.streaming.base import start_query

SLICES = schema_of(["file_name", "line_no", "layout", *SLICE_COLUMNS])
QUARANTINE_SCHEMA = (
    "file_name string, line_no bigint, layout string, reason string, line_text string"
)


def start_ingest(
    lines_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append valid lines to ``<folder>/slices`` and invalid lines to ``<folder>/quarantine``.

    Spark's file sink commits each batch exactly once, so a restart neither drops nor duplicates lines.
    """
    parsed_df = parse_positional_lines(lines_df)
    return [
        start_query(
            df.writeStream.format("parquet").option("path", f"{folder}/{name}"),
            f"{folder}/_checkpoint/{name}",
            trigger_interval,
        )
        for name, df in (
            ("slices", get_valid_slices(parsed_df)),
            ("quarantine", get_invalid_lines(parsed_df)),
        )
    ]


def summarize_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's valid and invalid line counts, and the campaign count and forecast sum of its valid lines."""
    valid_df = spark.read.schema(SLICES).parquet(f"{folder}/slices")
    invalid_df = spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{folder}/quarantine")
    return (
        valid_df.unionByName(invalid_df, allowMissingColumns=True)
        .groupBy("file_name", "layout")
        .agg(
            F.count_if(F.col("reason").isNull()).alias("good_lines"),
            F.count("reason").alias("bad_lines"),
            F.count_distinct("campaign_id").alias("campaigns"),
            sum_or_zero("forecast").alias("forecast_sum"),
        )
    )
