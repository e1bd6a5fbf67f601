"""Clean hourly slices and aggregate banner counters to campaign level.

Functions that take a ``scope`` group by those columns and process each group independently,
so many runs can be batched in one Spark job without mixing their metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.keys import ANY_HOUR, key_text
from slotwright.functions.numbers import at_least_zero, sum_or_zero
from slotwright.scale.joins import join_lookup, hashed
from slotwright.sources.schemas import COUNTER_COLUMNS
from slotwright.storage.scratch import materialize

DEFAULT, REGULAR = "default", "regular"
UNSET_KPI_TYPES = ("-1", "0")
# Up to this many banners, the campaign totals are small enough for Spark to broadcast.
FEW_BANNERS = 50_000
_NULL_DEFAULTS = {"bigint": "0", "double": "0", "boolean": "false", "string": "'0'"}


def has_goal(strict: bool = False) -> Column:
    """Check whether a slice's campaign has a delivery goal. By default, a null quota or flag passes.

    Strict mode also excludes campaigns that are not known to use a daily quota.
    """
    has_quota = ~F.col("needed_daily_quota").eqNullSafe(0)
    is_daily = F.col("skip_daily_goal").eqNullSafe(False)
    return has_quota & is_daily if strict else has_quota | ~is_daily


def fill_missing(slices: DataFrame) -> DataFrame:
    """Fill nulls with 0, false or ``'0'``, depending on the column type."""
    return slices.selectExpr(
        *[
            (
                f"coalesce(`{name}`, {_NULL_DEFAULTS[dtype]}) AS `{name}`"
                if dtype in _NULL_DEFAULTS
                else f"`{name}`"
            )
            for name, dtype in slices.dtypes
        ]
    )


def filter_sellable_slices(slices: DataFrame, strict_goals: bool = False) -> DataFrame:
    """Keep slices with a goal and a nonzero forecast, then fill nulls."""
    return fill_missing(
        slices.filter(has_goal(strict_goals) & (F.col("forecast") != 0))
    )


def remaining_impressions() -> Column:
    """Return the impressions a campaign can still buy under its lifetime units or daily quota."""
    return at_least_zero(
        F.when(
            F.col("skip_daily_goal"), F.col("units") - F.col("lifetime_impressions")
        ).otherwise(F.col("needed_daily_quota") - F.col("today_impressions"))
    )


def with_campaign_totals(slices: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Replace banner counters with campaign totals and add ``remaining``.

    A banner's counters are repeated on all of its slices, so they are deduplicated before summing.
    """
    campaign_key = [*scope, "campaign_id"]
    # Materialize so that Spark has size statistics before deciding whether to shuffle all the slices.
    counter_sets = materialize(
        slices.select(*campaign_key, "banner_id", *COUNTER_COLUMNS).distinct()
    )
    totals = counter_sets.groupBy(*campaign_key).agg(
        *[sum_or_zero(name).alias(name) for name in COUNTER_COLUMNS]
    )
    if counter_sets.count() > FEW_BANNERS:
        # A sort-merge join would sort all slices of the largest campaign in one task.
        totals = hashed(totals)
    return join_lookup(slices.drop(*COUNTER_COLUMNS), totals, campaign_key).withColumn(
        "remaining", remaining_impressions()
    )


def slice_class(current_hour: int | Column) -> Column:
    """Classify a slice as ``default`` (any-zone or programmatic), ``regular`` (real zone, hour not past) or null."""
    is_programmatic = F.col("is_programmatic")
    is_regular = (
        (F.col("zone_id") > 0) & ~is_programmatic & (F.col("hour") >= current_hour)
    )
    return F.when((F.col("zone_id") < 0) | is_programmatic, DEFAULT).when(
        is_regular, REGULAR
    )


def classify_slices(
    sellable_slices: DataFrame, current_hour: int | Column
) -> DataFrame:
    """Keep default and regular slices, and add ``slice_class`` and ``features``."""
    kpi_type = F.col("kpi_type")
    return (
        sellable_slices.withColumn("slice_class", slice_class(current_hour))
        .filter(F.col("slice_class").isNotNull())
        .withColumns(
            {
                "hour": F.when(F.col("slice_class") == DEFAULT, ANY_HOUR).otherwise(
                    F.col("hour")
                ),
                "features": key_text(["country", "region"]),
                "kpi_type": F.when(kpi_type.isin(*UNSET_KPI_TYPES), "Pacing").otherwise(
                    kpi_type
                ),
            }
        )
    )


def prepare_slices(
    slices: DataFrame,
    current_hour: int | Column,
    strict_goals: bool = False,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Clean slices, add campaign totals and classify them for the hourly planner.

    Past hours and unknown zones are dropped last so that their banners' delivery counts toward the totals.
    """
    return classify_slices(
        with_campaign_totals(filter_sellable_slices(slices, strict_goals), scope),
        current_hour,
    )


def has_forecast_or_unknown() -> Column:
    return ~F.col("forecast").eqNullSafe(0)


def effective_kpi_type() -> Column:
    """Return the KPI type, or ``PACING`` for a campaign whose KPI goal is 0."""
    return F.when(F.col("kpi_goal") == 0, "PACING").otherwise(F.col("kpi_type"))


def prepare_slices_strict(slices: DataFrame, current_hour: int) -> DataFrame:
    """Like ``prepare_slices`` with strict goals, but preserve nulls and the original hours."""
    return (
        with_campaign_totals(
            slices.filter(has_goal(strict=True) & has_forecast_or_unknown())
        )
        .withColumns(
            {"slice_class": slice_class(current_hour), "kpi_type": effective_kpi_type()}
        )
        .filter(F.col("slice_class").isNotNull())
    )


def compute_campaign_metrics(
    sellable_slices: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each campaign's banner count, counter totals and remaining impressions.

    ``conflicting_banners`` have multiple distinct sets of counters, each of which is included in the totals.
    """
    campaign_key = [*scope, "campaign_id"]
    has_lifetime_goal = F.col("skip_daily_goal")
    common_aggs = [
        *[F.sum(name).alias(name) for name in COUNTER_COLUMNS],
        *[F.max(n).alias(n) for n in ("units", "quota")],
    ]
    counter_sets = sellable_slices.groupBy(
        *campaign_key, "banner_id", *COUNTER_COLUMNS
    ).agg(
        F.max(F.when(has_lifetime_goal, F.col("units"))).alias("units"),
        F.max(F.when(~has_lifetime_goal, F.col("needed_daily_quota"))).alias("quota"),
    )
    banners = counter_sets.groupBy(*campaign_key, "banner_id").agg(
        F.count("*").alias("sets"), *common_aggs
    )
    remaining = F.greatest(
        F.col("units") - F.col("lifetime_impressions"),
        F.col("quota") - F.col("today_impressions"),
    )
    return (
        banners.groupBy(*campaign_key)
        .agg(
            F.count("*").alias("banners"),
            F.count_if(F.col("sets") > 1).alias("conflicting_banners"),
            *common_aggs,
        )
        .withColumn("remaining", at_least_zero(remaining))
        .drop("units", "quota")
    )
