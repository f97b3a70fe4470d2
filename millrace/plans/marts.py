"""Marts shared by the reports of one session.

Dashboards read marts; they do not rebuild them per chart. A shared mart is written once
per version of its input tables to the shared scratch space, and every report of the
session that needs it reads those files. A replaced input has another modification time
and so leads to a new mart.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import stored
from millrace.sources.tables import table_file

_lock = threading.RLock()  # re-entrant: one mart may be built from another
_marts: dict[tuple, tuple[str, DataFrame]] = {}


def input_version(spark: SparkSession, path: str) -> str:
    """Length and time of a table's file or commit marker; without either, a hash of its files' names, lengths and times."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = fs_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marker = fs_path(path, "_SUCCESS")
    target = marker if fs.exists(marker) else fs_path(path)
    if not fs.exists(target):
        return "missing"
    status = fs.getFileStatus(target)
    if status.isFile():
        return f"{status.getLen()}:{status.getModificationTime()}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)  # lists, opens none
    return str(files.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def shared_mart(spark: SparkSession, root: str, name: str, tables: Sequence[str],
                build: Callable[[], DataFrame]) -> DataFrame:
    """The mart ``name`` over raw ``tables`` under ``root``, built once per input version.

    When an input is replaced, the next report builds a new version.
    """
    version = ",".join(input_version(spark, table_file(root, t)) for t in tables)
    key = (spark._jsparkSession.sessionUUID(), name, root)
    with _lock:
        held = _marts.get(key)
        if held is not None and held[0] == version:
            return held[1]
        df = stored(build(), name)
        _marts[key] = (version, df)
        return df


def release_marts() -> None:
    """Forget every shared mart, so that the next reports build them anew."""
    with _lock:
        _marts.clear()
