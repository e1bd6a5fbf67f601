"""Test helpers for fetching and comparing rows from Spark and DuckDB."""

from __future__ import annotations

import itertools
import math
import os
from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import duckdb

from slotwright.queries.statements import build_statement
from slotwright.sources.schemas import TABLE_SCHEMAS
from slotwright.storage import files, scratch


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for every table."""
    database = duckdb.connect()
    database.execute("SET timezone = 'UTC'")
    for table in TABLE_SCHEMAS:
        path = f"{data_dir}/{table}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        database.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
    return database


def fetch(database, sql: str) -> list[dict]:
    result = database.sql(sql)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def fetch_named_query(database, name: str) -> list[dict]:
    """Run one of the library's SQL statements by name and return its rows."""
    return fetch(database, build_statement(name))


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def get_values(row: dict, columns) -> tuple:
    return tuple(row[name] for name in columns)


def index_by_key(rows: list[dict], key) -> dict[tuple, dict]:
    """Index the rows by ``key``, asserting that it is unique."""
    rows_by_key = {get_values(row, key): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(actual: list[dict], expected: list[dict], columns=None) -> None:
    """Assert that the rows match on ``columns`` (all by default), ignoring row order and floating-point rounding."""
    assert len(actual) == len(expected)
    if not expected:
        return
    if columns is None:
        columns = list(expected[0])
        assert list(actual[0]) == columns

    def normalize_and_sort(rows: list[dict]) -> list[tuple]:
        return sorted(
            (tuple(map(_normalize_value, get_values(row, columns))) for row in rows),
            key=_sort_key,
        )

    for actual_row, expected_row in zip(
        normalize_and_sort(actual), normalize_and_sort(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{dict(zip(columns, actual_row))} != {dict(zip(columns, expected_row))}"


@contextmanager
def changed_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stored_tables():
    """Capture the scratch tables written in this context as (input, materialized) DataFrame pairs."""
    tables = []
    original_write = scratch._write_and_read

    def write_and_capture(df, path):
        tables.append((df, materialized_df := original_write(df, path)))
        return materialized_df

    with mock.patch.object(scratch, "_write_and_read", write_and_capture):
        yield tables


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_joins(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join ")


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_rename(number: int):
    """Simulate a job failure just before the n-th rename in this context. All writes are committed by a rename."""
    original_rename = files.rename
    call_counter = itertools.count(1)

    def rename_or_fail(*args):
        if next(call_counter) >= number:
            raise SimulatedJobFailure
        original_rename(*args)

    with mock.patch.object(files, "rename", rename_or_fail):
        yield


def _normalize_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    return (
        repr(["double" if isinstance(value, float) else value for value in row]),
        doubles,
    )


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
        if isinstance(got, float)
        else got == wanted
    )
