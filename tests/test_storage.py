"""Tests for outputs and stored tables across reruns and job failures."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from slotwright.errors import PlanningError
from slotwright.storage import files, scratch
from slotwright.storage.folders import resolve_read_path, promote, replacing
from slotwright.storage.table import StoredTable
from tests.helpers import SimulatedJobFailure, stopping_at_rename


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def write(spark, output_dir, size: int) -> None:
    with replacing(spark, str(output_dir)) as path:
        spark.range(size, numPartitions=1).write.parquet(path)


def test_rerun_replaces_output_and_archives_previous_version(spark, tmp_path):
    write(spark, tmp_path / "out", 3)
    write(spark, tmp_path / "out", 1)
    assert ids(spark.read.parquet(f"{tmp_path}/out")) == [0]
    assert ids(spark.read.parquet(f"{tmp_path}/_replaced/out/00000001")) == [0, 1, 2]


@pytest.mark.parametrize("rename", [1, 2])
def test_interrupted_swap_leaves_previous_output_readable(spark, tmp_path, rename):
    write(spark, tmp_path / "out", 3)
    with stopping_at_rename(rename), pytest.raises(SimulatedJobFailure):
        write(spark, tmp_path / "out", 1)
    assert ids(spark.read.parquet(resolve_read_path(spark, f"{tmp_path}/out"))) == [
        0,
        1,
        2,
    ]
    with pytest.raises(SimulatedJobFailure), replacing(spark, f"{tmp_path}/out"):
        raise SimulatedJobFailure
    assert ids(spark.read.parquet(f"{tmp_path}/out")) == [0, 1, 2]


def test_failed_swap_rolls_back_immediately(spark, tmp_path):
    write(spark, tmp_path / "out", 3)
    with pytest.raises(Exception, match="never written"):
        promote(spark, f"{tmp_path}/never written", f"{tmp_path}/out")
    assert ids(spark.read.parquet(f"{tmp_path}/out")) == [0, 1, 2]


def test_partitions_and_progress_are_committed_atomically(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.replace_partitions(
        spark.range(6), F.expr("string(id % 3)"), ["0", "1", "2"], {"step": 1}
    )
    with stopping_at_rename(1), pytest.raises(SimulatedJobFailure):
        table.replace_partitions(
            spark.range(9, 10), F.lit("0"), ["0", "1"], {"step": 2}
        )

    reopened_table = StoredTable(spark, str(tmp_path), "id bigint")
    assert (ids(reopened_table.read()), reopened_table.progress) == (
        [0, 1, 2, 3, 4, 5],
        {"step": 1},
    )
    reopened_table.replace_partitions(
        spark.range(9, 10), F.lit("0"), ["0", "1"], {"step": 2}
    )
    assert (ids(reopened_table.read()), reopened_table.progress) == (
        [2, 5, 9],
        {"step": 2},
    )


def test_table_cleans_up_only_its_own_versions(spark, tmp_path):
    StoredTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    [other_writer_dir] = tmp_path.glob("data-*")
    table = StoredTable(spark, str(tmp_path), "id bigint")
    for size in range(2, 6):
        table.replace(spark.range(size, numPartitions=1))
    assert other_writer_dir.exists()
    assert len(list(tmp_path.glob("data-*"))) == 3


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer, second_writer = (
        StoredTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.replace(spark.range(1))
    with pytest.raises(OSError):
        second_writer.replace(spark.range(2))
    assert ids(StoredTable(spark, str(tmp_path), "id bigint").read()) == [0]


def test_iteration_state_uses_checkpoint_dir_and_keeps_only_latest_table(spark):
    state = scratch.IterationState()
    initial_df = state.advance(spark.range(3))
    old_file = initial_df.inputFiles()[0]
    assert spark.conf.get(scratch.CHECKPOINT_SETTING) in old_file
    assert ids(state.advance(initial_df.filter("id > 0"))) == [1, 2]
    assert not files.exists(spark, old_file)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_file = scratch.materialize(outer_df).inputFiles()[0]
    assert not files.exists(spark, scoped_file)
    assert ids(outer_df) == [0, 1, 2]


def test_iteration_cleans_up_intermediate_tables(spark):
    materialized_dfs = []

    def step(df):
        materialized_dfs.append(scratch.materialize(df))
        return materialized_dfs[-1]

    assert ids(scratch.IterationState().apply(spark.range(3), step)) == [0, 1, 2]
    assert not files.exists(spark, materialized_dfs[0].inputFiles()[0])


def test_failed_iteration_preserves_previous_state(spark):
    state = scratch.IterationState()
    initial_df = state.advance(spark.range(3, numPartitions=1))
    with pytest.raises(PySparkException):
        state.advance(initial_df.selectExpr("bigint(raise_error('stopped')) AS id"))
    assert ids(initial_df) == [0, 1, 2]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(PlanningError, match="spark.checkpoint.dir"):
        scratch.scratch_path(spark, "table")
