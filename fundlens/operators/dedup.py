"""De-duplication and version selection, written as hash aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Rows that one task compares or sums at a time, about.
TASK_ROWS = 1_000_000


def tasks_for(df: DataFrame) -> int:
    """Into how many parts to deal rows so that the memory of a task does not grow with the table."""
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // TASK_ROWS + 1)


def distinct_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key, for inputs whose rows sharing a key are identical copies.

    Because copies are whole-row identical, a distinct over the key and the
    needed ``columns`` keeps exactly one row per key. It plans as a hash
    aggregate on grouping keys only; ``dropDuplicates`` would keep ``first()``
    buffers of text columns and fall back to a sort-based aggregate.

    Most keys have one row or a few, so rows are dealt out by key first: to
    combine copies before that would hold nearly all rows of an input split in
    the memory of one task.
    """
    cols = list(dict.fromkeys([*keys, *(columns if columns is not None else df.columns)]))
    return df.select(*cols).repartition(tasks_for(df), *keys).distinct()


def latest_by(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the largest ``order``."""
    picked = F.max_by(F.struct(*[F.col(c) for c in columns if c != key]), F.col(order))
    return df.groupBy(key).agg(picked.alias("_v")).select(key, "_v.*")
