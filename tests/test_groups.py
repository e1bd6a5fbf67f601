"""Tests that one skewed group does not add overhead to the other groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotwright.scale.groups import Groups
from tests.helpers import stored_tables


def test_running_sums_split_only_skewed_groups(spark, tiny_groups):
    df = spark.range(100).selectExpr(
        "id", "if(id < 10, 0, id div 2) AS key", "if(id < 10, 10, 2) AS size"
    )
    (groups,) = Groups.ranked(df, "id", (["key"], "size"))
    with stored_tables() as tables:
        running_sums_df = groups.with_sums_before(df, ["id"], before=F.lit(1))
    assert dict(running_sums_df.select("id", "before").collect()) == {
        i: i if i < 10 else i % 2 for i in range(100)
    }
    assert [
        stored_df.count() for _, stored_df in tables if "_part" in stored_df.columns
    ] == [10]
