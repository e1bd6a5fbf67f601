"""Tests for reading text files. The malformed lines are synthetic."""

from __future__ import annotations

import gzip

import pytest
from slotwright.sources.lines import read_lines
from slotwright.sources.slice_files import parse_lines, read_slice_lines, read_slices
from tests.helpers import changed_settings


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    text = "".join(f"{number}\n" for number in range(1, 3001))
    (tmp_path / "plain").write_text(text)
    (tmp_path / "packed.gz").write_bytes(gzip.compress(text.encode()))
    with changed_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 6000
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a").write_text(
        "zone_id\tbanner_id\tcampaign_id\tKPI_SCORE\r\n1\t2\t3\t.5\r\n1\t2\t3\tNaN\r\n"
    )
    (tmp_path / "b").write_text(
        "CAMPAIGN_ID\tzone_id\tbanner_id\n3\t1\t2\n\n3\t1\n3\t\t2\n"
    )
    parsed_lines = (
        parse_lines(read_slice_lines(spark, str(tmp_path), "header"))
        .orderBy("file_name", "line_no")
        .collect()
    )
    assert [
        line.outcome for line in parsed_lines
    ] == "skipped good number skipped good skipped width id".split()
    slices_df = read_slices(spark, str(tmp_path), "header").orderBy("file_name")
    assert slices_df.select("zone_id", "campaign_id", "kpi_forecast").collect() == [
        (1, 3, 0.5),
        (1, 3, None),
    ]
