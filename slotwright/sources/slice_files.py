"""Parse raw tab-separated lines into typed slices. An invalid line is rejected without failing its file.

Input rows are ``(file_name, line_no, layout, line_text)``. Fields are neither quoted nor trimmed, and an
empty field is null. Parsing assigns each line one ``outcome``:

* ``skipped``: the line is empty, is the file's header or repeats that header;
* ``width``: its field count does not match its layout or header, or the expected count is unknown;
* ``number``: a numeric field is not a plain finite number;
* ``id``: the zone, banner or campaign id is missing;
* ``good``: none of the above.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType

from slotwright.functions.evaluation import once
from slotwright.functions.numbers import sum_or_zero
from slotwright.scale.joins import join_lookup
from slotwright.sources.lines import read_lines
from slotwright.sources.schemas import (
    COLUMN_TYPES,
    COUNTER_COLUMNS,
    HEADER_ALIASES,
    HEADER_LAYOUT,
    HOURLY_COLUMNS,
    ID_COLUMNS,
    POSITIONAL_LAYOUTS,
)

SLICE_COLUMNS = (
    *"hour hour_window zone_id region country domain dma start_time end_time".split(),
    *"forecast kpi_forecast banner_id campaign_id limitation".split(),
    *COUNTER_COLUMNS,
    *"needed_daily_quota skip_daily_goal weight priority units experiment_percentage".split(),
    *"kpi_type kpi_goal is_programmatic".split(),
)
LINE_COLUMNS = ("file_name", "line_no", "layout", "line_text")
PARSE_ERROR_TYPES = ("width", "number", "id")

INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def read_slices(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read the valid, typed slices from a folder of files with a header or positional layout."""
    return get_valid_slices(parse_lines(read_slice_lines(spark, path, layout)))


def read_slice_lines(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read the raw lines from a folder of slice files that all have the given layout."""
    if layout != HEADER_LAYOUT and layout not in POSITIONAL_LAYOUTS:
        raise ValueError(f"unknown slice layout {layout!r}")
    return read_lines(spark, path).withColumn("layout", F.lit(layout))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse lines of any layout into an ``outcome`` and the typed ``SLICE_COLUMNS``."""
    with_headers_df = join_lookup(
        lines_df, _parse_file_headers(lines_df), ["file_name"]
    )
    field_count, positions = _layout_width_and_positions()
    return _parse(
        with_headers_df,
        F.coalesce("header_width", field_count),
        F.coalesce("header_positions", positions),
        is_header=F.col("line_text").eqNullSafe(F.col("header")),
    )


def parse_positional_lines(lines_df: DataFrame) -> DataFrame:
    """Like ``parse_lines``, but for headerless layouts only. It needs no join, so it works on streams."""
    headerless_df = lines_df.filter(F.col("layout") != HEADER_LAYOUT)
    return _parse(headerless_df, *_layout_width_and_positions(), is_header=F.lit(False))


def get_valid_slices(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("outcome") == "good").drop("outcome", "line_text")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("outcome").isin(*PARSE_ERROR_TYPES)).select(
        "file_name", "line_no", "layout", F.col("outcome").alias("reason"), "line_text"
    )


def summarize_file_quality(parsed_df: DataFrame) -> DataFrame:
    """Count each file's lines by outcome and classify it as ``empty``, ``wrong_layout``, ``damaged`` or ``ok``."""
    outcomes = {
        "skipped": "skipped",
        "good": "good",
        **{f"bad_{error}": error for error in PARSE_ERROR_TYPES},
    }
    is_valid = F.col("outcome") == "good"
    # Detect duplicate valid lines by hash to avoid shuffling their full text.
    line_counts_df = parsed_df.groupBy(
        "file_name",
        "layout",
        "outcome",
        F.when(is_valid, F.unhex(F.sha2("line_text", 256))),
    ).count()
    file_counts_df = line_counts_df.groupBy("file_name", "layout").agg(
        F.sum("count").alias("line_count"),
        *[
            sum_or_zero(F.when(F.col("outcome") == outcome, F.col("count"))).alias(name)
            for name, outcome in outcomes.items()
        ],
        sum_or_zero(F.when(is_valid, F.col("count") - 1)).alias("repeated"),
    )
    data_line_count = F.col("line_count") - F.col("skipped")
    return file_counts_df.withColumn(
        "status",
        F.when(data_line_count == 0, "empty")
        .when(F.col("bad_width") == data_line_count, "wrong_layout")
        .when(F.col("good") < data_line_count, "damaged")
        .otherwise("ok"),
    )


def _layout_width_and_positions() -> tuple[Column, Column]:
    """Return a positional layout's field count and the index of each slice column (-1 if absent)."""
    field_counts, positions = [], []
    for layout, names in POSITIONAL_LAYOUTS.items():
        indexes_sql = ", ".join(
            str(names.index(name) if name in names else -1) for name in SLICE_COLUMNS
        )
        field_counts.append(F.when(F.col("layout") == layout, len(names)))
        positions.append(
            F.when(F.col("layout") == layout, F.expr(f"array({indexes_sql})"))
        )
    return F.coalesce(*field_counts), F.coalesce(*positions)


def _parse_file_headers(lines_df: DataFrame) -> DataFrame:
    """Parse the field count and column positions from the first line of each file that has a header."""
    is_header = (
        (F.col("layout") == HEADER_LAYOUT)
        & (F.col("line_no") == 1)
        & (F.col("line_text") != "")
    )
    canonical_names = {**{name: name for name in HOURLY_COLUMNS}, **HEADER_ALIASES}
    column_map = F.str_to_map(
        F.lit(",".join(f"{alias}:{name}" for alias, name in canonical_names.items()))
    )
    names = F.transform(
        F.split(F.lower("line_text"), "\t"),
        lambda name: F.try_element_at(column_map, name),
    )
    target_names = F.split(F.lit(",".join(SLICE_COLUMNS)), ",")
    return lines_df.filter(is_header).select(
        "file_name",
        F.col("line_text").alias("header"),
        F.size(names).alias("header_width"),
        F.transform(
            target_names, lambda name: F.array_position(names, name).cast("int") - 1
        ).alias("header_positions"),
    )


def _parse(
    lines_df: DataFrame, field_count: Column, positions: Column, is_header: Column
) -> DataFrame:
    split_df = lines_df.select(
        *LINE_COLUMNS,
        (is_header | (F.col("line_text") == "")).alias("skipped"),
        field_count.alias("width"),
        positions.alias("positions"),
    ).withColumn("fields", once(F.split("line_text", "\t")))
    fields = {
        name: F.expr(f"nullif(get(fields, positions[{index}]), '')")
        for index, name in enumerate(SLICE_COLUMNS)
    }
    outcome = (
        F.when(F.col("skipped"), "skipped")
        .when(~F.size("fields").eqNullSafe(F.col("width")), "width")
        .when(_has_invalid_number(fields), "number")
        .when(reduce(or_, [fields[name].isNull() for name in ID_COLUMNS]), "id")
        .otherwise("good")
    )
    typed_cols = [
        _cast_field(name, field).alias(name) for name, field in fields.items()
    ]
    return split_df.select(*LINE_COLUMNS, outcome.alias("outcome"), *typed_cols)


def _has_invalid_number(fields: dict[str, Column]) -> Column:
    integers = [
        field for name, field in fields.items() if COLUMN_TYPES[name] == LongType()
    ]
    decimals = [
        field for name, field in fields.items() if COLUMN_TYPES[name] == DoubleType()
    ]
    overflows = [F.abs(field.try_cast("double")) == float("inf") for field in decimals]
    return reduce(
        or_,
        [
            ~_all_match(integers, INTEGER_PATTERN),
            ~_all_match(decimals, DECIMAL_PATTERN),
            *overflows,
        ],
    )


def _all_match(fields: list[Column], pattern: str) -> Column:
    """Check that every non-null field matches ``pattern``. One combined match is far cheaper than one per field."""
    return F.concat_ws("\t", *fields, F.lit("")).rlike(rf"\A({pattern}\t)*\z")


def _cast_field(name: str, field: Column) -> Column:
    if COLUMN_TYPES[name] == BooleanType():
        return F.lower(field).isin("true", "1")
    return field.try_cast(COLUMN_TYPES[name].simpleString())
