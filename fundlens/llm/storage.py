"""Intermediate tables in the shared folder."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundlens.session import checkpoint_root


def new_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return posixpath.join(checkpoint_root(spark), "llm", f"{label}-{uuid.uuid4().hex}")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as Parquet to the shared folder and read it back.

    Later steps then survive the loss of executors without recomputing the
    frame, and Spark knows its size when it chooses joins.
    """
    spark = frame.sparkSession
    path = new_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
