"""Build hourly and window model variables from prepared slices, and report on their caps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.allocation.model import (
    HOURLY_MODEL,
    WINDOW_MODEL,
    ModelKeys,
    build_variables,
)
from slotwright.functions.keys import (
    CAMPAIGN,
    CAMPAIGN_HOUR,
    HOURLY_CELL,
    HOURLY_VARIABLE,
    ZONE_HOUR,
)
from slotwright.functions.numbers import at_least_zero, or_zero, sum_or_zero
from slotwright.operators.hourly import REGULAR
from slotwright.scale.sizing import get_task_count
from slotwright.sources.literals import literal_rows

SCORED_KPI_TYPES = ("CTR", "Interaction")
TIERS = (1, 2, 3)


def filter_regular_slices(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("slice_class") == REGULAR)


def is_scored() -> Column:
    """Match hourly slices whose campaign is optimized for a KPI."""
    return F.col("kpi_type").isin(*SCORED_KPI_TYPES)


def kpi_aggs(condition: Column) -> list[Column]:
    """Return aggregates for the maximum ``kpi_score`` and ``kpi_goal`` of matching slices; null if none match."""
    return [
        F.max(F.when(condition, or_zero("kpi_forecast"))).alias("kpi_score"),
        F.max(F.when(condition, or_zero("kpi_goal"))).alias("kpi_goal"),
    ]


def target_aggs() -> list[Column]:
    """Return the aggregates used to build the hourly soft targets."""
    return [
        *kpi_aggs(is_scored()),
        F.max("needed_daily_quota").alias("quota"),
        F.max("today_impressions").alias("today_impressions"),
    ]


def hour_cap_agg() -> Column:
    """Return the aggregate used for campaign-hour caps: the sum of ``remaining`` over all slices."""
    return F.sum("remaining").alias("remaining_sum")


def build_hourly_variables(prepared: DataFrame, *aggs: Column) -> DataFrame:
    """Build hourly model variables from the regular slices, with the given aggregates."""
    return build_variables(filter_regular_slices(prepared), HOURLY_MODEL, *aggs)


def build_campaign_cells(prepared: DataFrame, *aggs: Column) -> DataFrame:
    """Build one row per campaign and cell, like ``build_hourly_variables`` but aggregated across banners."""
    return build_variables(
        filter_regular_slices(prepared), ModelKeys(HOURLY_CELL, member=()), *aggs
    )


def build_window_variables(prepared: DataFrame) -> DataFrame:
    """Build window model variables, with the columns needed for their targets and the output plan."""
    is_ctr = F.col("kpi_type") == "CTR"
    quota = or_zero("needed_daily_quota")
    return build_variables(
        prepared,
        WINDOW_MODEL,
        *kpi_aggs(is_ctr),
        F.max(quota).alias("quota"),
        F.max(F.when(is_ctr, quota)).alias("ctr_quota"),
        *[F.max(name).alias(name) for name in ("start_time", "end_time", "weight")],
    )


def compute_cell_competition(prepared: DataFrame) -> DataFrame:
    """Return each cell's cap and its counts of distinct forecasts, variables, campaigns and campaigns with demand."""
    regular = filter_regular_slices(prepared)
    supply = regular.groupBy(*HOURLY_CELL).agg(
        at_least_zero(F.max("forecast")).alias("cell_cap"),
        F.count_distinct("forecast").alias("forecast_values"),
    )
    demand = (
        regular.groupBy(*HOURLY_CELL, "campaign_id")
        .agg(
            F.count_distinct("banner_id").alias("banners"),
            F.max("remaining").alias("remaining"),
        )
        .groupBy(*HOURLY_CELL)
        .agg(
            F.sum("banners").alias("variables"),
            F.count("*").alias("campaigns"),
            F.count_if(F.col("remaining") > 0).alias("hungry_campaigns"),
        )
    )
    return supply.join(demand, list(HOURLY_CELL))


def compute_campaign_hour_limits(prepared: DataFrame) -> DataFrame:
    """Compute the hourly cap, reachable supply and effective (lowest) cap per campaign and hour."""
    return (
        build_campaign_cells(
            prepared, hour_cap_agg(), F.count_distinct("banner_id").alias("banners")
        )
        .groupBy(*CAMPAIGN_HOUR, "campaign_cap")
        .agg(
            F.sum("remaining_sum").alias("hour_cap"),
            F.sum("banners").alias("variables"),
            F.sum("cell_cap").alias("reachable_supply"),
        )
        .withColumn(
            "effective_cap", F.least("hour_cap", "reachable_supply", "campaign_cap")
        )
        .drop("campaign_cap")
    )


def compute_model_size(classified: DataFrame) -> DataFrame:
    """Compute the constraint count and member statistics for each constraint family."""
    family_keys = {
        "cell": HOURLY_CELL,
        "zone_hour": ZONE_HOUR,
        "campaign_hour": CAMPAIGN_HOUR,
        "campaign": CAMPAIGN,
    }
    family = (
        F.when(F.grouping("country") == 0, "cell")
        .when(F.grouping("zone_id") == 0, "zone_hour")
        .when(F.grouping("hour") == 0, "campaign_hour")
        .otherwise("campaign")
    )
    regular = filter_regular_slices(classified)
    # Each variable is counted once per family. Range partitioning co-locates a group's members to reduce the shuffle.
    num_partitions = get_task_count(
        classified.sparkSession, regular.count() * len(family_keys)
    )
    group_counts = (
        regular.repartitionByRange(num_partitions, *HOURLY_VARIABLE)
        .groupBy(*HOURLY_VARIABLE)
        .agg(F.bool_or(is_scored()).alias("scored"))
        .groupingSets(
            [list(key) for key in family_keys.values()], *HOURLY_CELL, "campaign_id"
        )
        .agg(
            family.alias("family"),
            F.count("*").alias("members"),
            F.count_if("scored").alias("scored"),
        )
    )
    # Each campaign row also expands into its variable bounds and KPI tier constraints.
    constraints = group_counts.selectExpr(f"""stack(3,
            family, 1L, members,
            'variable', if(family = 'campaign', members, 0), 1L,
            'kpi_tier', if(family = 'campaign' AND scored > 0, {len(TIERS)}L, 0), scored
        ) AS (family, constraints, members)""").filter("constraints > 0")
    families = literal_rows(
        classified.sparkSession,
        [(name,) for name in ("variable", *family_keys, "kpi_tier")],
        "family string",
    )
    return (
        constraints.unionByName(families, allowMissingColumns=True)
        .groupBy("family")
        .agg(
            sum_or_zero("constraints").alias("constraint_count"),
            sum_or_zero(F.col("constraints") * F.col("members")).alias("total_members"),
            or_zero(F.max("members")).alias("max_members"),
            sum_or_zero(F.when(F.col("members") == 1, F.col("constraints"))).alias(
                "single_member"
            ),
        )
    )
