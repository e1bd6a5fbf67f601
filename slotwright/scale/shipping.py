"""Distribute the library's Python code to the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from contextvars import Context
from pathlib import Path

from pyspark.sql import SparkSession

from slotwright.storage import files
from slotwright.storage.scratch import scratch_path

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the library and make it importable on executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).resolve().parents[1]
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        # Executors added later also fetch the archive, so it must be stored outside any scratch scope.
        path = Context().run(scratch_path, spark, "code") + ".zip"
        files.write_bytes(spark, path, buffer.getvalue())
        fs, hadoop_path = files.resolve(spark, path)
        sc.addPyFile(fs.makeQualified(hadoop_path).toUri().toString())
        _shipped_app_ids.add(sc.applicationId)
