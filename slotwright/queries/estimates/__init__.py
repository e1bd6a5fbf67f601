"""Queries for sketch-based size estimates and ML forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwright.operators import estimates, forecasting
from slotwright.queries.inputs import DEFAULT_RUN
from slotwright.settings import DAY_SECONDS, PlanRun
from slotwright.sources.tables import load_table

# The forecast correction is trained on the hours before this cutoff and evaluated on the rest.
MORNING_HOURS = 6


def approx_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of zones, campaigns, cells and variables per hour."""
    return estimates.estimate_model_size(load_table(spark, data_dir, "hourly_slices"))


def approx_zone_supply_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of zone supply per hour, for classifying zones by size."""
    return estimates.estimate_zone_supply_quantiles(
        load_table(spark, data_dir, "hourly_slices")
    )


def learn_kpi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the KPI rate for every scored zone, hour and banner, including unlabelled and held-out examples."""
    return forecasting.predict_kpi(
        forecasting.build_kpi_examples(load_table(spark, data_dir, "hourly_slices"))
    )


def learn_zone_traffic(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Predict each zone's requests on the last full day from the preceding days."""
    return forecasting.predict_traffic(
        load_table(spark, data_dir, "zone_requests"), run.day_start - DAY_SECONDS
    )


def learn_forecast_correction(
    spark: SparkSession, data_dir: str, run: PlanRun = DEFAULT_RUN
) -> DataFrame:
    """Correct each zone's hourly forecasts using this morning's forecast error."""
    slices, requests = (
        load_table(spark, data_dir, table)
        for table in ("hourly_slices", "zone_requests")
    )
    return forecasting.correct_forecasts(slices, requests, run.day_start, MORNING_HOURS)
