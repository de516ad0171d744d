"""Joins of many rows to the groups that they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fewer keys than this can each hold more than this part of all rows.
_HOT_KEYS = 10_000


def attach(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int | None = None) -> DataFrame:
    """Left join of the columns of `groups`, which has one row per key, to `rows`.

    `size` says how many of the rows each group has, and `total` their sum, which
    is worked out when not given. Groups with more than a 10,000th of them are
    fewer than 10,000, so they are broadcast, and no task gets all rows of such
    a group. The others are joined by a shuffle. Rows whose key is null or has
    no group keep nulls.
    """
    total = total or groups.agg(F.sum(size)).first()[0] or 0
    hot = F.col(size) * _HOT_KEYS > total
    large, small = groups.where(hot).drop(size), groups.where(~hot).drop(size)
    found = rows.join(F.broadcast(large), key)
    others = rows.where(F.col(key).isNotNull()).join(F.broadcast(large.select(key)), key, "left_anti")
    # A shuffle would send all rows without a key to one task.
    alone = rows.where(F.col(key).isNull())
    return found.unionByName(others.join(small.hint("merge"), key, "left")).unionByName(alone, allowMissingColumns=True)
