"""Per-stay fee breakdowns kept current as billed lines arrive, with a quarantine of malformed lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.rules import FEE_CATEGORIES
from fundlens.plans.fees import BAD_FEE, categorised_lines
from fundlens.streaming.common import compact, append_to_end, current_rows, run_to_end, schema_of

BREAKDOWN = schema_of([("visit_id", "string"), ("total", "decimal(28,2)")]
                      + [(c, "decimal(28,2)") for c in FEE_CATEGORIES])


def breakdown_updates(lines: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Running per-visit category sums of a line stream joined to the fixed drug catalog.

    Every line counts, repeats included, so no de-duplication state is kept.
    """
    good = categorised_lines(lines, drug_catalog).filter(~F.col("malformed"))
    zero = F.lit(0).cast("decimal(18,2)")
    return good.groupBy("visit_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("total"),
        *[F.sum(F.when(F.col("category") == c, F.col("amount")).otherwise(zero)).cast("decimal(28,2)").alias(c)
          for c in FEE_CATEGORIES])


def malformed_lines(lines: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    return categorised_lines(lines, drug_catalog).filter(F.col("malformed")).select(
        "visit_id", "item_id", "item_name", "fee", F.lit(BAD_FEE).alias("reason"))


def maintain_fee_breakdown(lines: DataFrame, drug_catalog: DataFrame, table: str, quarantine: str,
                           checkpoint: str) -> None:
    """Two queries over the same line stream: the breakdown upserts and the quarantine appends."""
    run_to_end(breakdown_updates(lines, drug_catalog), table, os.path.join(checkpoint, "breakdown"))
    append_to_end(malformed_lines(lines, drug_catalog), quarantine, os.path.join(checkpoint, "quarantine"))


def current_fee_breakdown(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, "visit_id", BREAKDOWN)


def compact_fee_breakdown(spark: SparkSession, table: str, least_batches: int = 1) -> str | None:
    """Snapshot the maintained table so later reads skip the batches it covers."""
    return compact(spark, table, "visit_id", BREAKDOWN, least_batches)
