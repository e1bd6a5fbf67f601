"""Tests for exporting models that are too large to store as multiple plain-text copies."""

from __future__ import annotations

import gzip
import re
from pathlib import Path
from slotwright.scale.joins import lookup_by_index

LP_SECTIONS_PATTERN = (
    r"Maximize\n value:\n(.*)Subject To\n(.*)Bounds\n(.*)General\n(.*)End\n"
)
LP_CONSTRAINT_PATTERN = (
    r" (\w+): \\ .*\n(?: [+-] \S+ x\d+ \\ \1\n)+(?: \+ 1 short_\1\n)? [<>]= \d+ \\ \1\n"
)


def test_lookup_by_index_matches_left_join(spark):
    df = spark.range(-600, 600).selectExpr("id", "nullif(id div 2, 7) AS number")
    lookup_df = spark.range(-200, 150, 3).selectExpr(
        "id AS number", "string(id) AS text", "nullif(id % 2, 0) AS odd"
    )
    expected_df = df.join(lookup_df, "number", "left").select(
        "id", "number", "text", "odd"
    )
    assert sorted(lookup_by_index(df, lookup_df, "number").collect()) == sorted(
        expected_df.collect()
    )
