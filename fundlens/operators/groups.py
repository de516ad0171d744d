"""Groups of things that are linked to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, group_id) for every id of the mutual links (id, other); group_id is the smallest id that it reaches.

    In each round every id takes the smallest group that it or a neighbour has, and then the group that this
    one has joined meanwhile, so long chains close quickly.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("id", "other").checkpoint()
    found = links.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("group_id")).checkpoint()
    while True:
        beside = links.join(found.select(F.col("id").alias("other"), "group_id"), "other").groupBy("id") \
            .agg(F.min("group_id").alias("beside"))
        least = found.join(beside, "id").select("id", F.col("group_id").alias("old"), F.least("group_id", "beside").alias("least"))
        onward = found.select(F.col("id").alias("least"), F.col("group_id").alias("onward"))
        further = least.join(onward, "least").select("id", F.least("least", "onward").alias("group_id"), "old").checkpoint()
        found = further.drop("old")
        if further.filter("group_id <> old").isEmpty():
            return found
