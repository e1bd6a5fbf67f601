"""Executor-side file I/O for formats that Spark has no writer for.

Each task writes to a hidden temporary file and renames it to the partition's file name on completion.
A lost executor therefore leaves no partial output visible to readers, and a retried task overwrites its own file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from slotwright.storage import files

BUFFER_BYTES = 1 << 20


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI as resolved by Spark, so all executors use the same location."""
    fs, path = files.resolve(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its URI. Raise ``FileExistsError`` if it already contains files."""
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} already holds files")
    fs, path = files.resolve(spark, folder)
    fs.mkdirs(path)
    return folder_uri(spark, folder)


def part_name(suffix: str) -> str:
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextmanager
def creating(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for sequential reads, decompressing it based on its extension."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_stream(path, buffer_size=BUFFER_BYTES)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
