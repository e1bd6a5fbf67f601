"""Queries that read raw slice lines and published plan files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from slotwright.sources import slice_files
from slotwright.sources.schemas import COUNTER_COLUMNS, HEADER_LAYOUT
from slotwright.sources.tables import load_table
from slotwright.storage.scratch import scratch_path


def read_header_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines from files with headers into one typed table, regardless of column order."""
    lines = load_table(spark, data_dir, "slice_lines").filter(
        F.col("layout") == HEADER_LAYOUT
    )
    return slice_files.get_valid_slices(slice_files.parse_lines(lines)).select(
        *"file_name line_no hour zone_id region country forecast kpi_forecast banner_id campaign_id".split(),
        *COUNTER_COLUMNS,
        *"needed_daily_quota skip_daily_goal weight units kpi_type kpi_goal is_programmatic".split(),
    )


def read_positional_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines from all four headerless layouts into one typed table."""
    lines = load_table(spark, data_dir, "slice_lines")
    return slice_files.get_valid_slices(slice_files.parse_positional_lines(lines))


def slice_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each slice file parses successfully and which files have the wrong layout."""
    return slice_files.summarize_file_quality(
        slice_files.parse_lines(load_table(spark, data_dir, "slice_lines"))
    )
