"""Jobs that publish finished plans as directories, as bundles, and to the effective plan table."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.functions.clock import utc_date
from slotwright.functions.keys import ANY_HOUR
from slotwright.operators.assembly import is_bought, with_written_rules
from slotwright.operators.timeline import (
    MICROS_PER_SECOND,
    filter_by_timestamps,
    paginate_timestamps,
    format_timestamp,
)
from slotwright.plans.common import CURRENT
from slotwright.scale.joins import join_lookup
from slotwright.scale.ordering import with_position
from slotwright.settings import DAY_HOURS, utc_time
from slotwright.sources.bundles import HOURLY_FIELDS, unpack, write_bundle_lines
from slotwright.sources.lines import read_lines
from slotwright.sources.literals import literal_rows
from slotwright.sources.plan_files import write_delimited
from slotwright.sources.schemas import TABLE_SCHEMAS
from slotwright.storage import files
from slotwright.storage.folders import (
    PENDING_SWAP_DIR,
    resolve_read_path,
    promote,
    recover_all,
    replacing,
    staging_path,
)
from slotwright.storage.table import StoredTable

logger = logging.getLogger(__name__)

HOUR_FOLDER_FORMAT = "%Y_%m_%d_%H"
# Holds the plan's publish timestamp. Written before the directory is renamed into place.
MARKER_FILE = "_published_at"
EFFECTIVE_PLAN_COLUMNS = "slice_id plan_date hour published_at zone_id banner_id country region buy_at_most".split()


def publish_plans(archive: DataFrame, root: str) -> None:
    """Publish the latest plan to ``<root>/current`` and each hour's latest plan to that hour's directory.

    Directories that already hold the same or a newer plan are skipped, so a restart only writes
    what is missing. The rest are staged in a single pass per page of plans.
    """
    recover_all(archive.sparkSession, root)
    for page in paginate_timestamps(archive, "published_at"):
        _publish(
            archive,
            root,
            {format_timestamp(ts, HOUR_FOLDER_FORMAT): ts for ts in page}
            | {CURRENT: max(page)},
        )


def _publish(archive: DataFrame, root: str, ts_by_dir: dict[str, int]) -> None:
    spark = archive.sparkSession
    pending = {
        name: ts
        for name, ts in ts_by_dir.items()
        if not _is_up_to_date(spark, f"{root}/{name}", ts)
    }
    if not pending:
        return
    targets = F.broadcast(
        literal_rows(spark, pending.items(), "folder string, time bigint")
    )
    staging_dir = staging_path(f"{root}/plans")
    slices = filter_by_timestamps(
        archive, "published_at", set(pending.values())
    ).distinct()
    routed = slices.join(targets, F.unix_micros("published_at") == F.col("time")).drop(
        "time"
    )
    routed.write.partitionBy("folder").parquet(staging_dir)
    for name, ts in pending.items():
        files.write_text(spark, f"{staging_dir}/folder={name}/{MARKER_FILE}", str(ts))
        promote(spark, f"{staging_dir}/folder={name}", f"{root}/{name}")


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read all published slices under ``root``, with their directory name in ``folder``."""
    schema = TABLE_SCHEMAS["plan_archive"]
    dir_names = {
        *files.list_names(spark, root),
        *files.list_names(spark, f"{root}/{PENDING_SWAP_DIR}"),
    }
    paths = list(
        filter(
            None,
            (resolve_read_path(spark, f"{root}/{name}") for name in sorted(dir_names)),
        )
    )
    folder = F.regexp_extract("_metadata.file_path", r"([^/]+)/[^/]+\z", 1)
    slices = (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    )
    return slices.select(folder.alias("folder"), *schema.names)


def merge_effective_plan(archive: DataFrame, table_path: str) -> DataFrame:
    """Merge plans into the effective plan table and return the table.

    Within its day, a plan applies to the any-hour slices and every hour from its publish hour onward. The
    table is partitioned by day and hour and tracks which plan wrote each partition, so a new plan overwrites
    only the partitions it supersedes, and reapplying a plan is a no-op.
    """
    spark = archive.sparkSession
    plans = archive.withColumn("plan_date", utc_date("published_at")).select(
        *EFFECTIVE_PLAN_COLUMNS
    )
    table = StoredTable(spark, table_path, plans.schema)
    partition = F.concat_ws("_", "plan_date", F.least("hour", F.lit(DAY_HOURS - 1)))
    join_condition = (partition == F.col("claimed")) & (
        F.unix_micros("published_at") == F.col("time")
    )
    for page in paginate_timestamps(archive, "published_at"):
        if reassigned := _get_reassigned_partitions(table.progress, page):
            targets = F.broadcast(
                literal_rows(spark, reassigned.items(), "claimed string, time bigint")
            )
            updates = filter_by_timestamps(
                plans, "published_at", set(reassigned.values())
            ).join(targets, join_condition, "left_semi")
            table.replace_partitions(
                updates.distinct(), partition, reassigned, reassigned
            )
    return table.read()


def write_bundles(archive: DataFrame, output_dir: str, strategy_id: int) -> None:
    """Overwrite ``output_dir`` with one JSON Lines subdirectory per plan, with up to ten slices per line."""
    slices = archive.distinct().withColumn("plan", F.unix_micros("published_at"))
    numbered = with_position(slices, ["plan", "zone_id", "slice_id"], "slice_no")
    offsets = numbered.groupBy("plan").agg(F.min("slice_no").alias("start"))
    renumbered = join_lookup(numbered, offsets, ["plan"]).withColumn(
        "slice_no", F.col("slice_no") - F.col("start")
    )
    with replacing(archive.sparkSession, output_dir) as path:
        write_bundle_lines(renumbered, path, HOURLY_FIELDS, strategy_id, per=["plan"])


def read_bundles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the slices written by ``write_bundles``, adding ``published_at`` and a per-line ``bundle_id``."""
    path_pattern = r"/plan=((-?[0-9]+)/[^/]+)\z"
    return unpack(read_lines(spark, input_dir)).withColumns(
        {
            "published_at": F.timestamp_micros(
                F.regexp_extract("file_name", path_pattern, 2).cast("long")
            ),
            "bundle_id": F.concat_ws(
                ":", F.regexp_extract("file_name", path_pattern, 1), "line_no"
            ),
        }
    )


def write_window_table(plan: DataFrame, output_dir: str) -> int:
    """Overwrite ``output_dir`` with a window plan's bought rows as TSV, and return the number of dropped rows."""
    with replacing(plan.sparkSession, output_dir) as path:
        write_delimited(with_written_rules(plan.filter(is_bought())), path)
    dropped_count = plan.filter(~is_bought()).count()
    logger.info("dropped %d rows that buy nothing", dropped_count)
    return dropped_count


def _get_reassigned_partitions(
    ts_by_partition: dict[str, int], timestamps: Iterable[int]
) -> dict[str, int]:
    """Map each new or superseded partition to its latest plan timestamp. ``timestamps`` must be ascending."""
    reassigned = {}
    for ts in timestamps:
        published_at = utc_time(ts // MICROS_PER_SECOND)
        for hour in (ANY_HOUR, *range(published_at.hour, DAY_HOURS)):
            partition = f"{published_at.date()}_{hour}"
            if partition not in ts_by_partition or ts_by_partition[partition] < ts:
                reassigned[partition] = ts
    return reassigned


def _is_up_to_date(spark: SparkSession, plan_dir: str, ts: int) -> bool:
    marker_path = f"{plan_dir}/{MARKER_FILE}"
    return (
        files.exists(spark, marker_path)
        and int(files.read_text(spark, marker_path)) >= ts
    )
