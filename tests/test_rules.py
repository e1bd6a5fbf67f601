"""Tests for business rules using hand-calculated examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from slotwright.operators import forecasting, targets, windows
from slotwright.plans.preprocessing import run_inactive_zone_job
from slotwright.settings import PlanRun
from slotwright.sources.tables import load_table
from tests.helpers import assert_same_rows, collect_rows
from tests.odd_tables import (
    DAY_START,
    MIDNIGHT,
    NINE_AM_EPOCH,
    BASE_SLICE,
    at,
    write_table,
)

RUN = PlanRun.at(NINE_AM_EPOCH)


def test_target_formulas(spark):
    tier_goals = [
        targets.tier_goal(F.lit(goal), tier)
        for goal in (2.0, 0.03)
        for tier in (1, 2, 3)
    ]
    fill_targets = [targets.fill_target(F.lit(supply)) for supply in (127, 128)]
    result_df = spark.range(1).select(
        targets.pacing_target(F.lit(50), F.lit(0)), *fill_targets, *tier_goals
    )
    assert result_df.first() == (56, 25, 26, 0, 1, 2, 0, 0, 0.03)


@pytest.mark.parametrize(("hour", "dropped"), [(7, set()), (8, {8})])
def test_large_inactive_zones_are_dropped_starting_at_cutoff_hour(
    spark, tmp_path, hour, dropped
):
    zones = {-1, *range(1, 9)}
    write_table(
        tmp_path / "slices",
        "window_slices",
        [{**BASE_SLICE, "zone_id": z, "forecast": z} for z in zones],
    )
    (tmp_path / "active").write_text("7,0\n")
    run_inactive_zone_job(
        spark,
        f"{tmp_path}/slices",
        f"{tmp_path}/active",
        f"{tmp_path}/out",
        PlanRun(NINE_AM_EPOCH, hour),
    )
    assert {
        row.zone_id for row in spark.read.parquet(f"{tmp_path}/out/slices").collect()
    } == zones - dropped


def test_held_out_labels_do_not_leak_into_kpi_predictions(spark, sample_dir):
    examples_df = forecasting.build_kpi_examples(
        load_table(spark, sample_dir, "hourly_slices")
    )
    perturbed_df = examples_df.withColumn(
        "label", F.expr("if(held_out, 1000 * label, label)")
    )
    expected, actual = (
        collect_rows(forecasting.predict_kpi(df).drop("label"))
        for df in (examples_df, perturbed_df)
    )
    assert_same_rows(actual, expected)


def test_future_requests_do_not_leak_into_traffic_predictions(spark, sample_dir):
    slices_df, requests_df = (
        load_table(spark, sample_dir, name)
        for name in ("hourly_slices", "zone_requests")
    )
    for cutoff, predict in (
        (MIDNIGHT, lambda df: forecasting.predict_traffic(df, DAY_START)),
        (at(6), lambda df: forecasting.correct_forecasts(slices_df, df, DAY_START, 6)),
    ):
        expected, actual = (
            collect_rows(predict(df).drop("actual"))
            for df in (requests_df, requests_df.filter(requests_df.hour_start < cutoff))
        )
        assert_same_rows(actual, expected)
