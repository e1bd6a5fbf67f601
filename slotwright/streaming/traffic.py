"""Streaming jobs that consume the hourly zone request feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwright.functions.clock import (
    epoch_hour,
    from_epoch_hour,
    utc_date,
    utc_day_name,
    utc_hour,
)
from slotwright.functions.numbers import at_least_zero, or_zero
from slotwright.operators.supply import hourly_counts
from slotwright.scale.together import run_concurrently
from slotwright.sources.active_zones import write_active_zones
from slotwright.sources.schemas import schema_of
from slotwright.storage.table import StoredTable
from slotwright.streaming.base import TableKeeper, merge_by_day

COUNTS_SCHEMA = schema_of("zone_id hour_start requests")
MIN_OUTAGE_HOURS = 3


class ActiveZones(TableKeeper):
    """Maintains daily requests per zone and rewrites each updated day's zone list in ``<folder>/lists/<date>``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counts = self._table("counts", COUNTS_SCHEMA)

    def absorb(self, batch_df: DataFrame) -> None:
        days = _merge_counts(self.counts, batch_df)
        run_concurrently(self.spark, *[partial(self._write_list, day) for day in days])

    def result(self) -> DataFrame:
        return self._daily(self.counts.read())

    def _write_list(self, day: str) -> None:
        write_active_zones(
            self._daily(self.counts.read([day])), f"{self.folder}/lists/{day}"
        )

    @staticmethod
    def _daily(counts_df: DataFrame) -> DataFrame:
        is_active = F.col("requests") > 0
        return counts_df.groupBy(
            "zone_id", utc_date("hour_start").alias("request_date")
        ).agg(
            F.sum("requests").alias("requests"),
            F.count("*").alias("reported_hours"),
            F.count_if(is_active).alias("active_hours"),
            F.max(F.when(is_active, F.col("hour_start"))).alias("last_active"),
        )


class ZoneOutages(TableKeeper):
    """Detects periods of three or more hours in which a previously active zone sent no requests.

    Only each zone's contiguous activity intervals are stored, in hours since the epoch, so state grows
    with the number of gaps rather than the size of the feed. Outages are the gaps between intervals.
    """

    SPELLS = "zone_id bigint, start bigint, end bigint"
    OUTAGES = "zone_id bigint, outage_start timestamp, outage_end timestamp, silent_hours bigint, ongoing boolean"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.spells = self._table("spells", self.SPELLS)
        self.outages = self._table("outages", self.OUTAGES)

    def absorb(self, batch_df: DataFrame) -> None:
        hour = epoch_hour("hour_start")
        batch_end = batch_df.agg(F.max(hour + 1)).first()[0]
        if batch_end is None:
            return
        feed_end = max(batch_end, self.spells.progress.get("feed_end", batch_end))
        active_df = (
            batch_df.filter(F.col("requests") > 0)
            .select("zone_id", hour, hour + 1)
            .distinct()
        )
        self.spells.replace(
            self._joined_up(self.spells.read().union(active_df)), {"feed_end": feed_end}
        )
        self.outages.replace(self._gaps(self.spells.read(), feed_end))

    def result(self) -> DataFrame:
        return self.outages.read()

    @staticmethod
    def _joined_up(intervals_df: DataFrame) -> DataFrame:
        zone_window = Window.partitionBy("zone_id").orderBy("start", "end")
        previous_max_end = F.max("end").over(
            zone_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals_df.withColumn("after_gap", F.col("start") > previous_max_end)
            .withColumn("spell", F.count_if("after_gap").over(zone_window))
            .groupBy("zone_id", "spell")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )

    @staticmethod
    def _gaps(intervals_df: DataFrame, feed_end: int) -> DataFrame:
        next_start = F.lead("start").over(
            Window.partitionBy("zone_id").orderBy("start")
        )
        gap_end = F.coalesce(next_start, F.lit(feed_end))
        return intervals_df.select(
            "zone_id",
            from_epoch_hour(F.col("end")).alias("outage_start"),
            from_epoch_hour(gap_end).alias("outage_end"),
            (gap_end - F.col("end")).alias("silent_hours"),
            next_start.isNull().alias("ongoing"),
        ).filter(F.col("silent_hours") >= MIN_OUTAGE_HOURS)


class PlanVersusTraffic(TableKeeper):
    """Compares each plan's bookings per zone with actual requests for the hour the plan was published in."""

    BOOKINGS = schema_of("published_at zone_id slice_id buy_at_most")
    MATCHES = """
        published_at timestamp, zone_id bigint, hour_start timestamp,
        planned bigint, requests bigint, overbooked boolean
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bookings = self._table("bookings", self.BOOKINGS)
        self.counts = self._table("counts", COUNTS_SCHEMA)
        self.matches = self._table("matches", self.MATCHES)

    @classmethod
    def combine(cls, plans_df: DataFrame, requests_df: DataFrame) -> DataFrame:
        """Union the plan and request streams into one input for ``start``, so they share a checkpoint."""
        bookings_df = plans_df.filter(
            (F.col("zone_id") > 0) & (F.col("hour") == utc_hour("published_at"))
        )
        return bookings_df.select(*cls.BOOKINGS.names).unionByName(
            requests_df.select(*COUNTS_SCHEMA.names), allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame) -> None:
        is_booking = F.col("slice_id").isNotNull()
        booking_days, request_days = run_concurrently(
            self.spark,
            lambda: merge_by_day(
                self.bookings,
                batch_df.filter(is_booking),
                "published_at",
                lambda df: df.distinct(),
            ),
            lambda: _merge_counts(self.counts, batch_df.filter(~is_booking)),
        )
        days = {*booking_days, *request_days}
        matches_df = (
            self.bookings.read(days)
            .groupBy(
                "published_at",
                "zone_id",
                from_epoch_hour(epoch_hour("published_at")).alias("hour_start"),
            )
            .agg(F.sum(at_least_zero("buy_at_most")).alias("planned"))
            .join(self.counts.read(days), ["zone_id", "hour_start"])
            .withColumn("overbooked", F.col("planned") > F.col("requests"))
        )
        self.matches.replace_partitions(matches_df, utc_day_name("hour_start"), days)

    def result(self) -> DataFrame:
        return self.matches.read()


def _merge_counts(counts_table: StoredTable, requests_df: DataFrame) -> list[str]:
    return merge_by_day(
        counts_table,
        requests_df.withColumn("requests", or_zero("requests")),
        "hour_start",
        hourly_counts,
    )
