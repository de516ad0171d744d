"""Shared operators: de-duplication, latest versions and ranking."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundlens.operators import dedup
from fundlens.operators.dedup import distinct_by, latest_by
from fundlens.operators.ranking import top_k
from fundlens.session import checkpoint_root


def test_distinct_by_and_latest_by(spark):
    rows = spark.createDataFrame([(1, "a", 10), (1, "a", 10), (2, "b", 5), (2, "c", 7)], "k long, v string, t long")
    assert sorted(tuple(r) for r in distinct_by(rows.filter("k = 1"), ["k"], ["v"]).collect()) == [(1, "a")]
    latest = {r.k: (r.v, r.t) for r in latest_by(rows, "k", "t", ["k", "v", "t"]).collect()}
    assert latest == {1: ("a", 10), 2: ("c", 7)}


def test_copies_are_removed_in_parts_of_bounded_size(spark, monkeypatch):
    """A larger table is dealt into more parts, not into larger ones."""
    monkeypatch.setattr(dedup, "TASK_ROWS", 100)
    rows = spark.range(4000).selectExpr("id % 2000 AS k", "id % 2000 AS v")
    parts = dedup.distinct_by(rows, ["k"], ["v"]).rdd.glom().map(len).collect()
    assert sum(parts) == 2000 and len(parts) > 4000 / 100 and max(parts) <= 100


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("x", 5), ("x", 5), ("x", 3), ("x", 1), ("y", 2)], "g string, m int")
    got = sorted((r.g, r.m, r["rank"]) for r in top_k(df, ["g"], "m", 1).collect())
    assert got == [("x", 5, 1), ("x", 5, 1), ("y", 2, 1)]


def test_checkpoint_root_reads_the_session_setting(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir")
    assert spark.sparkContext.getCheckpointDir() is not None
