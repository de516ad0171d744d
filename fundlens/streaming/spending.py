"""Monthly inpatient and outpatient spending kept current as claims arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import period_month, stay_period
from fundlens.streaming.common import compact, current_rows, money, run_to_end, schema_of

_SIDES = schema_of([("period", "string"), ("in_total", "decimal(28,2)"), ("in_pooled", "decimal(28,2)"),
                    ("in_visits", "bigint"), ("out_total", "decimal(28,2)"), ("out_pooled", "decimal(28,2)"),
                    ("out_visits", "bigint")])



def _zero() -> F.Column:
    return F.lit(0).cast("decimal(18,2)")


def monthly_spending_updates(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Running per-period sums of both claim streams.

    Stays count when they have an admission date (NULL money as 0). Outpatient
    visits need both amounts and a period and count once per visit_id across
    batches (de-duplicated in the state store).
    """
    stays = inpatient.filter(F.col("admit_date").isNotNull()).select(
        stay_period("admit_date").alias("period"), money("total_fee").alias("in_total"),
        money("pooled_paid").alias("in_pooled"), F.lit(1).alias("in_visits"),
        _zero().alias("out_total"), _zero().alias("out_pooled"), F.lit(0).alias("out_visits"))
    visits = outpatient.filter(F.col("total_fee").isNotNull() & F.col("pooled_paid").isNotNull()
                               & F.col("period").isNotNull()).dropDuplicates(["visit_id"]).select(
        period_month("period").alias("period"), _zero().alias("in_total"), _zero().alias("in_pooled"),
        F.lit(0).alias("in_visits"), F.col("total_fee").alias("out_total"),
        F.col("pooled_paid").alias("out_pooled"), F.lit(1).alias("out_visits"))
    both = stays.unionByName(visits).groupBy("period").agg(
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("in_total", "in_pooled")],
        F.sum("in_visits").cast("bigint").alias("in_visits"),
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("out_total", "out_pooled")],
        F.sum("out_visits").cast("bigint").alias("out_visits"))
    return both


def maintain_monthly_spending(inpatient: DataFrame, outpatient: DataFrame, table: str, checkpoint: str) -> None:
    run_to_end(monthly_spending_updates(inpatient, outpatient), table, checkpoint)


def current_monthly_spending(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table as ``spending_by_month``: periods with both sides, with totals and averages."""
    sides = current_rows(spark, table, "period", _SIDES).filter((F.col("in_visits") > 0) & (F.col("out_visits") > 0))

    def avg(p: str, v: str):
        return F.round(F.col(p) / F.col(v), 2).cast("decimal(28,2)")

    return sides.select(
        "period", (F.col("in_total") + F.col("out_total")).cast("decimal(28,2)").alias("total_fee"),
        (F.col("in_pooled") + F.col("out_pooled")).cast("decimal(28,2)").alias("pooled_paid"),
        "in_total", "in_pooled", "out_total", "out_pooled", "in_visits", "out_visits",
        avg("in_pooled", "in_visits").alias("in_avg_pooled"), avg("out_pooled", "out_visits").alias("out_avg_pooled"))


def compact_monthly_spending(spark: SparkSession, table: str, least_batches: int = 1) -> str | None:
    """Snapshot the maintained table so later reads skip the batches it covers."""
    return compact(spark, table, "period", _SIDES, least_batches)
