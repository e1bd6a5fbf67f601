"""The daily list of active zones: a headerless CSV of ``zone_id,requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwright.sources.schemas import schema_of
from slotwright.storage.folders import replacing

ACTIVE_ZONES_SCHEMA = schema_of("zone_id requests")


def read_active_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the active zones. Malformed lines fail the job, as skipping them would drop active zones from the plan."""
    return spark.read.schema(ACTIVE_ZONES_SCHEMA).option("mode", "FAILFAST").csv(path)


def write_active_zones(zones_df: DataFrame, folder: str) -> None:
    with replacing(zones_df.sparkSession, folder) as path:
        zones_df.select(*ACTIVE_ZONES_SCHEMA.names).write.csv(path)
