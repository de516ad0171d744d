"""Lookups that joins test membership against."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_set(catalog: DataFrame, key: str = "item_id") -> DataFrame:
    """Distinct ids of a catalog: ids listed twice must not duplicate joined rows."""
    return catalog.select(key).distinct()


def rows_of(facts: DataFrame, wanted: DataFrame, key: str, spread_by: Sequence[str], parts: int = 8) -> DataFrame:
    """The rows of ``facts`` whose ``key`` occurs in ``wanted``.

    Spark broadcasts the wanted keys while they are small. Beyond that it
    shuffles, and the ``spread_by`` columns deal each key's rows into ``parts``,
    so a key that holds much of the table is not left to one task.
    """
    part = F.pmod(F.xxhash64(*spread_by), F.lit(parts)).cast("int")
    keys = wanted.select(key).distinct().select(key, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    return facts.withColumn("_part", part).join(keys, [key, "_part"], "left_semi").drop("_part")
