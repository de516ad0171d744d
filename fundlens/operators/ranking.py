"""Competition ranking within groups and top-k with ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, partition: Sequence[str], measure: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + the number of rows in the partition with a strictly larger measure."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    return df.withColumn(name, F.rank().over(w).cast("int"))


def top_k(df: DataFrame, partition: Sequence[str], measure: str, k: int, name: str = "rank") -> DataFrame:
    """Rows ranked at most ``k`` within their partition; ties at the boundary are all kept.

    Spark plans ``rank() <= k`` with a partial group limit before the shuffle, so
    every map task forwards only its own top rows of each partition.
    """
    return rank_desc(df, partition, measure, name).filter(F.col(name) <= k)
