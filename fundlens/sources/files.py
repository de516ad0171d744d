"""File-system helpers over the cluster's Hadoop file system (also ``file://``)."""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version(path: str) -> str:
    """A fresh, time-ordered version folder under ``path``.

    Outputs are published as new versions instead of overwriting, so earlier
    results stay readable and nothing outside this run is removed.
    """
    return os.path.join(path, f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder under ``path`` (one holding ``_SUCCESS``)."""
    for name in reversed(list_dirs(spark, path)):
        if name.startswith("v") and path_exists(spark, os.path.join(path, name, "_SUCCESS")):
            return os.path.join(path, name)
    return None


def stable_id(*parts: object) -> str:
    """A short deterministic id for a set of inputs and parameters."""
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def files_id(spark: SparkSession, paths: Sequence[str]) -> str:
    """An id of the files under ``paths``: it changes with their names, sizes and modification times.

    Only the listing is read, never the files' content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return stable_id(*files.agg(F.count(F.lit(1)), F.sum(one)).first())
