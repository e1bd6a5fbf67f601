"""Cheap estimates over raw hourly slices, for sizing a run before it starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.functions.keys import ANY_HOUR, CAMPAIGN, HOURLY_CELL, HOURLY_VARIABLE
from slotwright.operators.supply import (
    filter_real_inventory,
    compute_zone_hour_forecasts,
)

# 2**14 registers: a standard error below 1%, and practically exact for small counts.
HLL_LG_CONFIG_K = 14
# The relative rank error of the quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_model_size(slices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct zones, campaigns, cells and variables per hour, with totals as hour -1.

    Only fixed-size sketches are shuffled. Daily totals merge the hourly sketches, avoiding a second scan.
    """
    keys = {
        "zones": ("zone_id",),
        "campaigns": CAMPAIGN,
        "cells": HOURLY_CELL,
        "variables": HOURLY_VARIABLE,
    }
    return (
        filter_real_inventory(slices)
        .select("hour", *[F.xxhash64(*key).alias(name) for name, key in keys.items()])
        .groupBy("hour")
        .agg(
            F.count("*").alias("slice_rows"),
            *[F.hll_sketch_agg(name, HLL_LG_CONFIG_K).alias(name) for name in keys],
        )
        .withColumn("hour", F.explode(F.array("hour", F.lit(ANY_HOUR))))
        .groupBy("hour")
        .agg(
            F.sum("slice_rows").alias("slice_rows"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in keys
            ],
        )
    )


def estimate_zone_supply_quantiles(
    slices: DataFrame, percentiles: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Estimate the given ``percentiles`` of zone supply for each hour, using a mergeable quantile sketch."""
    quantiles = F.percentile_approx(
        "forecast", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    supply_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "quantiles"
    )
    return (
        compute_zone_hour_forecasts(slices)
        .groupBy("hour")
        .agg(F.count("*").alias("zones"), quantiles.alias("quantiles"))
        .select(
            "hour", "zones", F.explode(supply_by_percentile).alias("percent", "supply")
        )
        .select("hour", "percent", "zones", "supply")
    )
