"""Tests for efficiently validating draft allocations against configured constraint families."""

from __future__ import annotations

from slotwright.queries.catalog import QUERIES
from slotwright.scale.joins import join_lookup, join_nested_lookups


def test_nested_lookups_match_individual_joins(spark):
    df = expected_df = spark.range(60).selectExpr(
        "id", "id % 2 AS a", "id % 3 AS b", "id % 5 AS c", "id % 7 AS d"
    )
    join_keys = [("a", "b"), ("d",), ("a", "b", "c"), ("a",)]
    lookups = {
        key: df.groupBy(*key).sum("id").toDF(*key, "sum_" + "".join(key))
        for key in join_keys
    }
    for key, lookup_df in lookups.items():
        expected_df = join_lookup(expected_df, lookup_df, key)
    assert sorted(
        join_nested_lookups(df, lookups).select(*expected_df.columns).collect()
    ) == sorted(expected_df.collect())
