"""Train the planner's KPI rate and traffic forecasts on historical data.

Rates and counts vary by orders of magnitude, so all models work in log space. Model parameters are
DataFrames with one row per zone or banner, fitted by aggregation and never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.clock import utc_hour
from slotwright.functions.keys import CAMPAIGN, ZONE_HOUR
from slotwright.functions.numbers import at_least_zero, clamp, or_zero
from slotwright.operators.supply import (
    filter_feed_by_day,
    hourly_counts,
    compute_zone_hour_forecasts,
)
from slotwright.operators.variables import is_scored
from slotwright.scale.joins import join_lookup
from slotwright.settings import DAY_HOURS, HOUR_SECONDS
from slotwright.storage.scratch import IterationState, materialize

# Each effect's grouping key and regularization strength (a pseudo-count that shrinks the effect toward 0).
KPI_EFFECTS = {
    "campaign_effect": (CAMPAIGN, 0),
    "banner_effect": (("campaign_id", "banner_id"), 1),
    "zone_effect": (("zone_id",), 1),
    "hour_effect": (("hour",), 1),
}
# Zone and hour effects are nearly independent, so they are fitted in the same step.
KPI_BACKFIT_SCHEDULE = [
    ["campaign_effect"],
    *[["zone_effect", "hour_effect"], ["banner_effect"]] * 2,
    ["zone_effect"],
]
HOLDOUT_MODULUS = 5
MAX_LOG = 700.0

# Bandwidth, in hours, of the Gaussian kernel that smooths across neighbouring hours.
SEASONALITY_BANDWIDTH = 0.8
# Weight of a zone's daily seasonality when blended with its rescaled forecast.
SEASONALITY_WEIGHT = 0.5


def build_kpi_examples(slices: DataFrame) -> DataFrame:
    """Build one example per scored zone, hour and banner, with a ``held_out`` test split by zone-banner pair."""
    remainders = [
        F.pmod(name, F.lit(HOLDOUT_MODULUS)) for name in ("zone_id", "banner_id")
    ]
    return (
        slices.filter((F.col("zone_id") > 0) & F.col("hour").isNotNull() & is_scored())
        .groupBy(*ZONE_HOUR, "campaign_id", "banner_id")
        .agg(
            F.max(F.when(F.col("kpi_forecast") > 0, F.col("kpi_forecast"))).alias(
                "label"
            )
        )
        .withColumn("held_out", sum(remainders) % HOLDOUT_MODULUS == 0)
    )


def predict_kpi(examples: DataFrame) -> DataFrame:
    """Add ``predicted``: a product of campaign, banner, zone and hour effects, fitted by ridge backfitting."""
    state = IterationState()
    train_log_label = F.when(~F.col("held_out"), F.log("label"))
    df = state.advance(examples.withColumn("residual", train_log_label))
    intercept = df.agg(or_zero(F.avg("residual"))).first()[0]
    df = df.withColumns(
        {
            "residual": F.col("residual") - intercept,
            **dict.fromkeys(KPI_EFFECTS, F.lit(0.0)),
        }
    )
    for effects in KPI_BACKFIT_SCHEDULE[:-1]:
        df = state.advance(_refit_effects(df, effects))
    log_rate = intercept + sum(F.col(effect) for effect in KPI_EFFECTS)
    return _refit_effects(df, KPI_BACKFIT_SCHEDULE[-1]).select(
        *examples.columns, F.exp(clamp(log_rate, -MAX_LOG, MAX_LOG)).alias("predicted")
    )


def estimate_daily_seasonality(feed: DataFrame, cutoff_seconds: int) -> DataFrame:
    """Estimate each zone's ``usual`` log(1 + requests) for all 24 hours from the counts before the cutoff.

    The median across days is robust to spikes and outages. Smoothing over neighbouring hours reduces noise
    and fills in hours with no data.
    """
    hour_diff = F.abs(F.col("seen_hour") - F.col("hour"))
    weight = F.col("days") * F.exp(
        -((F.least(hour_diff, DAY_HOURS - hour_diff) / SEASONALITY_BANDWIDTH) ** 2) / 2
    )
    return (
        _get_valid_counts(
            feed.filter(
                F.col("hour_start") < F.timestamp_seconds(F.lit(cutoff_seconds))
            )
        )
        .groupBy("zone_id", F.col("hour").alias("seen_hour"))
        .agg(F.median(F.log1p("requests")).alias("level"), F.count("*").alias("days"))
        .repartition("zone_id")
        .withColumn(
            "hour", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(DAY_HOURS - 1)))
        )
        .groupBy(*ZONE_HOUR)
        .agg((F.sum(weight * F.col("level")) / F.sum(weight)).alias("usual"))
    )


def predict_traffic(feed: DataFrame, day_start: int) -> DataFrame:
    """Return a day's hourly ``predicted`` and ``actual`` requests for each zone with history."""
    return (
        estimate_daily_seasonality(feed, day_start)
        .join(_get_actuals(feed, day_start), list(ZONE_HOUR), "left")
        .select(
            "zone_id",
            F.timestamp_seconds(F.col("hour") * HOUR_SECONDS + day_start).alias(
                "hour_start"
            ),
            "actual",
            F.expm1("usual").alias("predicted"),
        )
    )


def correct_forecasts(
    slices: DataFrame, feed: DataFrame, day_start: int, observed_hours: int
) -> DataFrame:
    """Correct each zone's forecasts for the bias measured in the day's first ``observed_hours``.

    Zones with no requests yet fall back to the mean bias across zones. Where a zone's daily seasonality is
    available, ``corrected`` blends it with the rescaled forecast.
    """
    zone_hours = materialize(
        compute_zone_hour_forecasts(slices).join(
            _get_actuals(feed, day_start), list(ZONE_HOUR), "left"
        )
    )
    biases = (
        zone_hours.filter((F.col("hour") < observed_hours) & (F.col("actual") > 0))
        .groupBy("zone_id")
        .agg(F.median(F.log1p("actual") - F.log1p("forecast")).alias("bias"))
    )
    mean_bias = biases.agg(or_zero(F.avg("bias"))).first()[0]
    rescaled = F.log1p("forecast") + F.coalesce("bias", F.lit(mean_bias))
    blend = rescaled + SEASONALITY_WEIGHT * or_zero(F.col("usual") - rescaled)
    return (
        zone_hours.join(biases, "zone_id", "left")
        .join(
            estimate_daily_seasonality(feed, day_start + observed_hours * HOUR_SECONDS),
            list(ZONE_HOUR),
            "left",
        )
        .select(
            *ZONE_HOUR,
            "forecast",
            "actual",
            at_least_zero(F.expm1(blend)).alias("corrected"),
        )
    )


def _refit_effects(df: DataFrame, effects: list[str]) -> DataFrame:
    """Refit each given effect to its partial residuals, holding the other effects fixed."""
    refitted = df
    for effect in effects:
        key, pseudo_count = KPI_EFFECTS[effect]
        partial_residual = F.col("residual") + F.col(effect)
        fits = df.groupBy(*key).agg(
            or_zero(
                F.sum(partial_residual) / (F.count("residual") + pseudo_count)
            ).alias("fit")
        )
        refitted = (
            join_lookup(refitted, fits, key)
            .withColumns(
                {"residual": partial_residual - F.col("fit"), effect: F.col("fit")}
            )
            .drop("fit")
        )
    return refitted


def _get_valid_counts(feed: DataFrame) -> DataFrame:
    return hourly_counts(feed.filter(F.col("requests") >= 0)).withColumn(
        "hour", utc_hour("hour_start")
    )


def _get_actuals(feed: DataFrame, day_start: int) -> DataFrame:
    return _get_valid_counts(filter_feed_by_day(feed, day_start)).select(
        *ZONE_HOUR, F.col("requests").alias("actual")
    )
