"""Outputs of a job that become visible together, or not at all.

Every attempt writes to a folder of its own.  Once all its outputs are complete,
one empty marker file names the attempt, and readers look only at what the
newest marker names.  A job that stops anywhere before that leaves the earlier
release in force; starting it again makes a new attempt.  Run one job at a time
on a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_MARKERS = "_releases"


def _markers(spark: SparkSession, folder: str) -> list[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, _MARKERS)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in store.listStatus(path)) if store.exists(path) else []


def released(spark: SparkSession, folder: str) -> str | None:
    """The folder that holds the newest complete outputs, if there are any."""
    markers = _markers(spark, folder)
    return f"{folder}/{markers[-1].partition('-')[2]}" if markers else None


def release(spark: SparkSession, folder: str, write: Callable[[str], None], replace: bool = False) -> str:
    """Lets ``write`` fill a new folder, then makes it the current release.

    Without ``replace``, an existing release stays and nothing is written.
    Returns the folder of the current release.
    """
    markers = _markers(spark, folder)
    if markers and not replace:
        return released(spark, folder)
    attempt = uuid.uuid4().hex[:12]
    write(f"{folder}/{attempt}")
    number = int(markers[-1].partition("-")[0]) + 1 if markers else 1
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_MARKERS}/{number:08d}-{attempt}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()
    return f"{folder}/{attempt}"
