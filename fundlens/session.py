"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

# Settings the analyses are written for: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


_LOCAL_ROOT_KEY = "fundlens.local.checkpoint.root"


def build_session(app_name: str = "fundlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and maintained tables.

    A cluster names it in ``spark.checkpoint.dir`` or by ``setCheckpointDir``.
    Without either, a session on one machine gets a fresh folder, recorded so
    that later calls agree; on a cluster that would scatter files over local
    disks, so it raises an error.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(_LOCAL_ROOT_KEY, None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="fundlens-")
        spark.conf.set(_LOCAL_ROOT_KEY, root)
    ctx = spark.sparkContext
    if ctx.getCheckpointDir() is None:
        ctx.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has the shared folder to write to."""
    checkpoint_root(spark)
