"""Tests that the model size report scales its task count with the model."""

from __future__ import annotations

import re

from slotwright.queries.catalog import QUERIES
from slotwright.scale import sizing
from tests.guarantees import check
from tests.helpers import get_executed_plan, collect_rows


def test_task_count_scales_with_variable_count(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    report_df = QUERIES["model_size_report"](spark, sample_dir)
    rows = collect_rows(report_df)
    (num_variables,) = (
        row["constraint_count"] for row in rows if row["family"] == "variable"
    )
    num_tasks = re.search(
        r"Exchange \w+\(.*banner_id.*, (\d+)\)", get_executed_plan(report_df)
    )[1]
    assert num_variables / int(num_tasks) <= 200 / 4
    check("model_size_report", rows, sample_dir)
