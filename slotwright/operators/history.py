"""Historical analysis of published plans and archived runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.clock import epoch_hour, from_epoch_hour, utc_hour
from slotwright.functions.keys import HOURLY_CELL, UNLIMITED
from slotwright.functions.numbers import at_least_zero, or_zero, sum_or_zero
from slotwright.operators.supply import hourly_counts, compute_zone_hour_forecasts
from slotwright.operators.timeline import build_intervals, build_timeline
from slotwright.scale.joins import join_lookup
from slotwright.scale.ordering import with_position
from slotwright.storage.scratch import materialize

PLAN_KEY = (*HOURLY_CELL, "banner_id")


def compute_plan_totals(archive: DataFrame) -> DataFrame:
    """Compute each plan's slice, zone, banner and impression totals over deduplicated rows."""
    amount = F.col("buy_at_most")
    is_regular = F.col("zone_id") > 0
    return (
        archive.groupBy(
            "published_at", "slice_id", "zone_id", "banner_id", "buy_at_most"
        )
        .count()
        .groupBy("published_at")
        .agg(
            F.count("*").alias("slices"),
            F.count_distinct("zone_id").alias("zones"),
            F.count_distinct("banner_id").alias("banners"),
            F.count_if(amount == UNLIMITED).alias("unlimited_slices"),
            F.count_if(or_zero(amount) == 0).alias("unbought_slices"),
            sum_or_zero(F.when(is_regular, at_least_zero(amount))).alias(
                "regular_bought"
            ),
            sum_or_zero(F.when(~is_regular, at_least_zero(amount))).alias(
                "default_bought"
            ),
            F.sum(F.col("count") - 1).alias("repeated_rows"),
        )
    )


def diff_consecutive_plans(archive: DataFrame) -> DataFrame:
    """Return the keys that each plan ``added``, ``removed`` or ``changed`` relative to the previous plan."""
    intervals = materialize(
        build_intervals(build_timeline(archive, "published_at")).drop("position")
    )
    old, new = F.col("before"), F.col("after")
    return (
        _compare_snapshots(
            archive, "published_at", intervals, PLAN_KEY, or_zero("buy_at_most")
        )
        .filter(~old.eqNullSafe(new))
        .select(
            F.col("later").alias("published_at"),
            F.col("earlier").alias("previous_at"),
            *PLAN_KEY,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old.alias("old_amount"),
            new.alias("new_amount"),
        )
    )


def compare_delivery_to_plan(runs: DataFrame, archive: DataFrame) -> DataFrame:
    """Compare each banner's delivery between consecutive runs with the active plan's allocation for that hour."""
    intervals = materialize(
        _join_latest_plans(
            build_timeline(runs, "run_ts"), build_timeline(archive, "published_at")
        )
    )
    amount = F.col("buy_at_most")
    allocations = (
        join_lookup(archive, intervals, ["published_at"], "inner")
        .filter((F.col("hour") == utc_hour("earlier")) | (amount == UNLIMITED))
        .select("earlier", "banner_id", "slice_id", "buy_at_most")
        .distinct()
        .groupBy("earlier", "banner_id")
        .agg(
            F.sum(at_least_zero(amount)).alias("planned"),
            F.bool_or(amount == UNLIMITED).alias("unlimited"),
        )
    )
    delivered = F.col("after") - F.col("before")
    return (
        _compare_snapshots(
            runs, "run_ts", intervals, ["banner_id"], F.col("lifetime_impressions")
        )
        .filter(delivered.isNotNull())
        .join(allocations, ["earlier", "banner_id"], "left")
        .select(
            F.col("earlier").alias("run_ts"),
            "banner_id",
            F.col("later").alias("next_run_ts"),
            "published_at",
            or_zero("planned").alias("planned"),
            delivered.alias("delivered"),
            F.col("unlimited").eqNullSafe(True).alias("unlimited"),
            F.try_divide(delivered, "planned").alias("delivery_rate"),
        )
    )


def compute_forecast_errors(runs: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the error of zone forecasts against actual requests, by run and lead time in hours."""
    lead_hours = F.col("hour") - utc_hour("run_ts")
    predicted = F.col("forecast")
    actual = F.col("requests")
    absolute_error = F.sum(F.abs(predicted - actual))
    return (
        compute_zone_hour_forecasts(runs.filter(lead_hours >= 0), ["run_ts"])
        .withColumns(
            {
                "lead_hours": lead_hours,
                "hour_start": from_epoch_hour(epoch_hour("run_ts") + lead_hours),
            }
        )
        .join(hourly_counts(feed.filter(actual.isNotNull())), ["zone_id", "hour_start"])
        .groupBy("run_ts", "lead_hours")
        .agg(
            F.count("*").alias("zones"),
            F.sum(predicted).alias("predicted"),
            F.sum(actual).alias("actual"),
            absolute_error.alias("absolute_error"),
            F.try_divide(absolute_error, F.sum(actual)).alias("error_share"),
        )
    )


def _join_latest_plans(run_timeline: DataFrame, plan_timeline: DataFrame) -> DataFrame:
    """Return the intervals between runs, each with the latest plan's ``published_at`` in ``[earlier, later)``.

    A plan's position in the combined timeline minus its position in the plan timeline is the number of preceding runs.
    """
    combined_timeline = run_timeline.select("time").unionByName(
        plan_timeline, allowMissingColumns=True
    )
    latest_plans = (
        with_position(combined_timeline, ["time", "position"], "place")
        .dropna()
        .groupBy((F.col("place") - F.col("position") - 1).alias("position"))
        .agg(F.max("time").alias("published_at"))
    )
    return (
        build_intervals(run_timeline)
        .join(latest_plans, "position", "left")
        .drop("position")
    )


def _compare_snapshots(
    snapshots: DataFrame, time_col: str, intervals: DataFrame, keys, value: Column
) -> DataFrame:
    """Return the maximum value in the ``earlier`` and ``later`` snapshots for each interval and key."""
    endpoints = intervals.withColumn(time_col, F.explode(F.array("earlier", "later")))
    return (
        join_lookup(snapshots, endpoints, [time_col], "inner")
        .groupBy(*intervals.columns, *keys)
        .agg(
            F.max(F.when(F.col(time_col) == F.col("earlier"), value)).alias("before"),
            F.max(F.when(F.col(time_col) == F.col("later"), value)).alias("after"),
        )
    )
