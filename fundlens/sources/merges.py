"""Idempotent loads into keyed tables.

A keyed table is an append-only set of rows; a load appends only the rows whose
key is not stored yet, so loading the same batch twice, or overlapping batches,
changes nothing. Tables whose rows are versions of an entity (members) store
every version and expose the current row per entity on read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fundlens.operators.dedup import latest_by
from fundlens.sources.files import new_version, path_exists


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path)


def insert_new(spark: SparkSession, incoming: DataFrame, path: str, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Append the rows of ``incoming`` whose key is not yet in the table at ``path``; return the table.

    Rows sharing a key are whole copies, so a distinct keeps one of each, and a
    copy lies in the same partition: only the partitions that the batch touches
    are compared. Their values, such as years, are few.
    """
    fresh = incoming.distinct()
    current = stored(spark, path, incoming.schema)
    if current is not None:
        for column in partition_by:
            touched = [r[0] for r in incoming.select(column).distinct().collect()]
            current = current.filter(F.col(column).isin(touched) | F.col(column).isNull())
        known = current.select(*keys)
        cond = reduce(lambda a, b: a & b, [fresh[k].eqNullSafe(known[k]) for k in keys])
        fresh = fresh.join(known, cond, "left_anti")
    if partition_by:
        # Few files per partition, however many tasks hold its rows.
        fresh.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)
    return spark.read.schema(incoming.schema).parquet(path)


def put_rows(rows: DataFrame, path: str, key: str) -> None:
    """Store one row per ``key`` in the table at ``path``, in place of earlier rows of these keys.

    Each key has its own folder, so the rows of other keys are not touched.
    """
    run = os.path.basename(new_version(path))
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy(key, "run").parquet(path)


def current_rows(spark: SparkSession, path: str, key: str, schema: StructType) -> DataFrame:
    """The row of each key that ``put_rows`` stored last."""
    stored_rows = spark.read.schema(StructType(schema.fields).add("run", "string")).parquet(path)
    return latest_by(stored_rows, key, "run", schema.fieldNames()).select(*schema.fieldNames())
