"""Exports that are replaced in one step.

Every export is a new folder under its target. It counts from the moment its mark is there,
and readers take the newest marked one. A run that stops half way leaves no mark, so the
export before it stays in use; nothing that readers may have open is ever changed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from riskframe.sources.tables import hadoop_path, path_exists

MARK = "_COMPLETE"


def replace_export(spark: SparkSession, target: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the current export of ``target``; returns the folder."""
    folder = f"{target}/version={time.time_ns():020d}-{uuid.uuid4().hex}"
    write(folder)
    fs, mark = hadoop_path(spark, f"{folder}/{MARK}")
    fs.create(mark, False).close()
    return folder


def current_export(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest complete export, or None."""
    if not path_exists(spark, target):
        return None
    fs, root = hadoop_path(spark, target)
    versions = sorted((s.getPath().getName() for s in fs.listStatus(root)), reverse=True)
    return next((f"{target}/{v}" for v in versions if path_exists(spark, f"{target}/{v}/{MARK}")), None)
