"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates the lineage of iterative jobs, lets several consumers share one computation,
and protects against executor loss. Parquet keeps it compact and allows column pruning in later steps.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slotwright.errors import PlanningError
from slotwright.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Parquet v2 uses delta encoding, which stores sequential numbers compactly.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_app_folders: dict[tuple[str, str | None], str] = {}
_app_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is deleted when the application or enclosing scope ends."""
    return f"{_scope_folder.get() or _get_app_folder(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so that they don't accumulate in long jobs."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so that they are computed only once."""
    return _write_and_read(rows, scratch_path(rows.sparkSession, "table"))


def materialize_in_buckets(
    rows: DataFrame, column: str, num_buckets: int, path: str | None = None
) -> DataFrame:
    """Write rows partitioned by ``column`` as a bucketed table, so later joins and windows on it avoid a shuffle."""
    spark = rows.sparkSession
    temp_table = f"slotwright_{uuid4().hex}"
    writer = rows.write.options(**COMPACT_PARQUET_OPTIONS).bucketBy(num_buckets, column)
    writer.saveAsTable(
        temp_table, format="parquet", path=path or scratch_path(spark, "buckets")
    )
    try:
        return spark.table(temp_table)
    finally:
        # The DataFrame has already resolved the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {temp_table}")


class IterationState:
    """Checkpoints the state of an iterative job, keeping only the latest checkpoint on disk.

    ``checkpoint_fn`` writes a state to the given new folder and reads it back; the default uses plain Parquet.
    """

    def __init__(
        self, checkpoint_fn: Callable[[DataFrame, str], DataFrame] | None = None
    ) -> None:
        self._store = checkpoint_fn or _write_and_read
        self._own_path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state. The DataFrame returned by the previous call can no longer be read."""
        return self.apply(rows, lambda df: df)

    def apply(
        self, rows: DataFrame, step: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Checkpoint ``step(rows)`` as the next state and delete any scratch tables the step created."""
        spark = rows.sparkSession
        path = scratch_path(spark, "state")
        with scratch_scope(spark):
            checkpointed_df = self._store(step(rows), path)
        previous_path, self._own_path = self._own_path, path
        if previous_path:
            fs, hadoop_path = files.resolve(spark, previous_path)
            fs.delete(hadoop_path, True)
        return checkpointed_df


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**COMPACT_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_app_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted when the application exits."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    key = (sc.applicationId, checkpoint_dir)
    with _app_folders_lock:
        if key not in _app_folders:
            if not checkpoint_dir and not sc.master.startswith("local"):
                raise PlanningError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
                )
            parent = checkpoint_dir or f"file://{tempfile.gettempdir()}"
            folder = f"{parent.rstrip('/')}/slotwright-{uuid4().hex}"
            fs, hadoop_path = files.resolve(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _app_folders[key] = folder
        return _app_folders[key]
