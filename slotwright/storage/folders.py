"""Replace whole output folders using staged writes and atomic renames.

New content is written to a hidden staging folder and renamed into place once complete, so readers never
see partial or mixed output. The previous content is moved to ``_leaving`` during the swap and then archived
under ``_replaced``: nothing is deleted, and a bad plan can be rolled back manually. A failed swap restores
the previous content immediately; if the job was killed, the next job restores it before doing anything
else. Like Structured Streaming checkpoints, this relies on storage that renames folders atomically.

The hidden folders are created next to the output, or under an enclosing ``root`` if one is given.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from slotwright.storage import files

PENDING_SWAP_DIR = "_leaving"


@contextmanager
def replacing(
    spark: SparkSession, folder: str, root: str | None = None
) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` if the block exits without an error."""
    recover(spark, folder, root)
    staged_path = staging_path(folder, root)
    yield staged_path
    promote(spark, staged_path, folder, root)


def staging_path(folder: str, root: str | None = None) -> str:
    """Return a unique hidden path on the same file system as ``folder``."""
    return f"{_hidden_path('_staging', folder, root)}-{uuid4().hex}"


def promote(
    spark: SparkSession, staged_path: str, folder: str, root: str | None = None
) -> None:
    """Replace ``folder`` with a fully written staging folder."""
    recover(spark, folder, root)
    try:
        if files.exists(spark, folder):
            files.rename(spark, folder, _hidden_path(PENDING_SWAP_DIR, folder, root))
        files.rename(spark, staged_path, folder)
    finally:
        recover(spark, folder, root)


def recover(spark: SparkSession, folder: str, root: str | None = None) -> None:
    """Resolve a pending swap: roll back if the new content is missing, otherwise archive the previous content."""
    pending_path, archive_path = (
        _hidden_path(subdir, folder, root) for subdir in (PENDING_SWAP_DIR, "_replaced")
    )
    if not files.exists(spark, pending_path):
        return
    version = max(map(int, files.list_names(spark, archive_path)), default=0) + 1
    files.rename(
        spark,
        pending_path,
        f"{archive_path}/{version:08d}" if files.exists(spark, folder) else folder,
    )


def recover_all(spark: SparkSession, parent: str) -> None:
    """Recover every output folder directly under ``parent``."""
    for name in files.list_names(spark, f"{parent}/{PENDING_SWAP_DIR}"):
        recover(spark, f"{parent}/{name}")


def resolve_read_path(
    spark: SparkSession, folder: str, root: str | None = None
) -> str | None:
    """Return the path that holds the content of ``folder``, even during a swap, or None if there is none."""
    return next(
        (
            path
            for path in (folder, _hidden_path(PENDING_SWAP_DIR, folder, root))
            if files.exists(spark, path)
        ),
        None,
    )


def _hidden_path(subdir: str, folder: str, root: str | None) -> str:
    folder = folder.rstrip("/")
    root = root or posixpath.dirname(folder)
    return posixpath.join(root, subdir, folder.removeprefix(root).lstrip("/"))
