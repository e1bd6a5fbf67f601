"""Column types, slice file layouts and Parquet table schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_COLUMNS_BY_TYPE = {
    LongType(): """
        hour first_hour last_hour zone_id start_time end_time forecast banner_id campaign_id
        lifetime_impressions today_impressions lifetime_metric_numerator today_metric_numerator
        needed_daily_quota weight priority units experiment_percentage remaining buy_at_most
        requests line_no
    """,
    DoubleType(): "kpi_forecast kpi_goal kpi_score",
    BooleanType(): "skip_daily_goal is_programmatic",
    TimestampType(): "run_ts received_at hour_start published_at",
    StringType(): """
        hour_window region country domain dma features limitation kpi_type slice_id
        file_name layout line_text
    """,
}
COLUMN_TYPES: dict[str, DataType] = {
    name: data_type
    for data_type, names in _COLUMNS_BY_TYPE.items()
    for name in names.split()
}

ID_COLUMNS = ("zone_id", "banner_id", "campaign_id")
COUNTER_COLUMNS = (
    "lifetime_impressions",
    "today_impressions",
    "lifetime_metric_numerator",
    "today_metric_numerator",
)

# Slice fields in file order: placement columns (location and time), then booking columns.
_HOURLY_PLACEMENT = ("hour", "zone_id", "region", "country", "domain")
_WINDOW_PLACEMENT = (
    "hour_window",
    "zone_id",
    "region",
    "country",
    "dma",
    "start_time",
    "end_time",
)
_BOOKING_COLUMNS = """
    forecast kpi_forecast banner_id campaign_id limitation lifetime_impressions today_impressions
    needed_daily_quota skip_daily_goal weight priority units experiment_percentage
    lifetime_metric_numerator today_metric_numerator kpi_type kpi_goal is_programmatic
""".split()
HOURLY_COLUMNS = (*_HOURLY_PLACEMENT, *_BOOKING_COLUMNS)
WINDOW_COLUMNS = (*_WINDOW_PLACEMENT, *_BOOKING_COLUMNS)

HEADER_LAYOUT = "header"
HEADER_ALIASES = {"kpi_score": "kpi_forecast"}
POSITIONAL_LAYOUTS = {
    "h23": HOURLY_COLUMNS,
    "w25": WINDOW_COLUMNS,
    "w24": WINDOW_COLUMNS[:24],
    "w19": tuple(name for name in WINDOW_COLUMNS[:20] if name != "kpi_forecast"),
}

_UNARCHIVED_COLUMNS = ("domain", "limitation", "priority", "experiment_percentage")
RUN_COLUMNS = (
    "run_ts",
    "received_at",
    *[name for name in HOURLY_COLUMNS if name not in _UNARCHIVED_COLUMNS],
)


def schema_of(columns: Iterable[str] | str) -> StructType:
    """Build a schema from column names, given as an iterable or a whitespace-separated string."""
    names = columns.split() if isinstance(columns, str) else columns
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in names])


TABLE_SCHEMAS = {
    "hourly_slices": schema_of(HOURLY_COLUMNS),
    "window_slices": schema_of(WINDOW_COLUMNS),
    "slice_runs": schema_of(RUN_COLUMNS),
    "slice_lines": schema_of("file_name line_no layout line_text"),
    "bundle_lines": schema_of("file_name line_no line_text"),
    "zone_requests": schema_of("zone_id requests hour_start received_at"),
    "draft_allocations": schema_of(
        "zone_id hour country region campaign_id banner_id buy_at_most"
    ),
    "window_plan_rows": schema_of(
        "zone_id region country dma start_time end_time forecast banner_id campaign_id weight buy_at_most"
    ),
    "plan_archive": schema_of(
        "slice_id published_at hour zone_id banner_id weight country region buy_at_most "
        "kpi_type kpi_score is_programmatic"
    ),
}
