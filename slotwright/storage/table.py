"""Parquet tables with atomic commits for restartable incremental and streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotwright.storage import files

DEFAULT_PARTITION = "all"


class StoredTable:
    """A table whose partitions and progress metadata are committed atomically.

    An update writes new Parquet directories, then a small commit file that maps each partition to its
    directory. Until that file exists, readers and restarted jobs see the previous snapshot. Only one
    writer is supported at a time, and it deletes only the superseded directories that it wrote itself.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._own_versions: set[str] = set()
        commits = files.list_names(spark, f"{self.folder}/_commits")
        self._commit = {"number": 0, "partitions": {}, "progress": {}}
        if commits:
            self._commit = json.loads(
                files.read_text(spark, f"{self.folder}/_commits/{commits[-1]}")
            )

    @property
    def progress(self) -> dict:
        """The committed progress metadata, such as which runs have been merged."""
        return dict(self._commit["progress"])

    @property
    def partitions(self) -> set[str]:
        return set(self._commit["partitions"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default. Unknown partitions are treated as empty."""
        versions = self._commit["partitions"]
        partition_names = (
            versions
            if partitions is None
            else [name for name in partitions if name in versions]
        )
        paths = [
            f"{self.folder}/{versions[name]}/part={name}" for name in partition_names
        ]
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def replace(self, rows: DataFrame, progress: Mapping | None = None) -> None:
        """Overwrite all rows of an unpartitioned table."""
        version = self._new_version()
        rows.select(*self.schema.names).write.parquet(
            f"{self.folder}/{version}/part={DEFAULT_PARTITION}"
        )
        self._publish({DEFAULT_PARTITION: version}, progress)

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_expr: Column,
        partition_names: Iterable[str],
        progress: Mapping | None = None,
    ) -> None:
        """Overwrite ``partition_names`` with ``rows`` partitioned by ``partition_expr``, keeping other partitions."""
        version = self._new_version()
        path = f"{self.folder}/{version}"
        rows.select(*self.schema.names, partition_expr.alias("part")).write.partitionBy(
            "part"
        ).parquet(path)
        written = {
            entry.removeprefix("part="): version
            for entry in files.list_names(self.spark, path)
        }
        replaced = set(partition_names)
        unchanged = {
            name: old_version
            for name, old_version in self._commit["partitions"].items()
            if name not in replaced
        }
        self._publish({**unchanged, **written}, progress)

    def _new_version(self) -> str:
        version = f"data-{uuid4().hex}"
        self._own_versions.add(version)
        return version

    def _publish(self, partitions: dict[str, str], progress: Mapping | None) -> None:
        commit_number = self._commit["number"] + 1
        merged_progress = {**self.progress, **(progress or {})}
        commit_json = json.dumps(
            {
                "number": commit_number,
                "partitions": partitions,
                "progress": merged_progress,
            }
        )
        temp_path = f"{self.folder}/_commits/_{uuid4().hex}"
        files.write_text(self.spark, temp_path, commit_json)
        files.rename(
            self.spark, temp_path, f"{self.folder}/_commits/{commit_number:012d}.json"
        )

        # Retain the previous commit's data for queries that are still reading it.
        retained_versions = {*partitions.values(), *self._commit["partitions"].values()}
        self._commit = json.loads(commit_json)
        for version in self._own_versions - retained_versions:
            fs, version_path = files.resolve(self.spark, f"{self.folder}/{version}")
            fs.delete(version_path, True)
        self._own_versions &= retained_versions
