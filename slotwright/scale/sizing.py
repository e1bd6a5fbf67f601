"""Size tasks by row count. Spark uses compressed bytes, a poor estimate for highly compressible tables."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# The maximum rows a task should sort or aggregate, and the minimum that justifies a separate task.
TASK_ROWS = 500_000
MIN_TASK_ROWS = 10_000


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks to use for the given row count."""
    return max(
        1,
        math.ceil(rows / TASK_ROWS),
        min(spark.sparkContext.defaultParallelism, rows // MIN_TASK_ROWS),
    )
