"""Read text files as numbered lines, so that invalid lines can be reported by file and line number."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwright.errors import InputError
from slotwright.scale.joins import join_lookup
from slotwright.storage.scratch import materialize


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the files under ``path`` as ``(file_name, line_no, line_text)``; empty files produce no rows.

    Large files are still read in parallel blocks: a line's number is its position in its block plus the line
    counts of the preceding blocks. Lines are materialized for counting. ``parse`` transforms them before that
    write to avoid a second copy; it must preserve every row and pass the first two columns through unread.
    """
    try:
        raw_df = spark.read.option("recursiveFileLookup", True).text(path)
    except AnalysisException as error:
        raise InputError(f"cannot read {path}: {error.getMessage()}") from error
    position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    lines_df = raw_df.select("_metadata.file_path", position, "value").toDF(
        "file_name", "line_no", "line_text"
    )
    lines_df = materialize(parse(lines_df) if parse else lines_df).select(
        "*", "line_no.*"
    )
    cumulative_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("size"), F.max("place").alias("last_place"))
        .select(
            "file_name",
            "block",
            (cumulative_count - F.col("last_place")).alias("shift"),
        )
    )
    numbered_df = join_lookup(lines_df, offsets_df, ["file_name", "block"]).withColumn(
        "line_no", F.col("place") + F.col("shift")
    )
    return numbered_df.drop("block", "place", "shift")
