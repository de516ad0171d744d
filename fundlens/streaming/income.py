"""Monthly fund income kept current while ledger rows arrive, late back payments included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import period_month
from fundlens.plans.ledger import BASIC_COVER
from fundlens.streaming.common import compact, current_rows, money, run_to_end, schema_of

MONTHLY_INCOME = schema_of([("period", "string"), ("total_in", "decimal(28,2)"), ("pooled_in", "decimal(28,2)"),
                            ("personal_in", "decimal(28,2)"), ("members", "bigint")])


def monthly_income_updates(ledger: DataFrame, insurance_type: str = BASIC_COVER) -> DataFrame:
    """Running monthly totals of a ledger stream.

    Payments are de-duplicated on record_id and payers on (period, person_id) in
    the state store, so a copy arriving in a later batch adds nothing and
    ``members`` counts each payer of a month once. No watermark: a payment posted
    years late still updates its own month.
    """
    rows = ledger.filter(F.col("insurance_type") == insurance_type) \
        .withColumn("month", period_month("period"))
    paid = rows.dropDuplicates(["record_id"]).select(
        F.col("month").alias("period"), money("pooled_in").alias("pooled_in"),
        money("personal_in").alias("personal_in"), F.lit(0).alias("new_payer"))
    payers = rows.dropDuplicates(["month", "person_id"]).select(
        F.col("month").alias("period"), F.lit(0).cast("decimal(18,2)").alias("pooled_in"),
        F.lit(0).cast("decimal(18,2)").alias("personal_in"), F.lit(1).alias("new_payer"))
    sums = paid.unionByName(payers).groupBy("period").agg(
        F.sum("pooled_in").cast("decimal(28,2)").alias("pooled_in"),
        F.sum("personal_in").cast("decimal(28,2)").alias("personal_in"),
        F.sum("new_payer").cast("bigint").alias("members"))
    return sums.select("period", (F.col("pooled_in") + F.col("personal_in")).cast("decimal(28,2)").alias("total_in"),
                       "pooled_in", "personal_in", "members")


def maintain_monthly_income(ledger: DataFrame, table: str, checkpoint: str,
                            insurance_type: str = BASIC_COVER) -> None:
    """Run the stream until caught up, upserting changed months into ``table``."""
    run_to_end(monthly_income_updates(ledger, insurance_type), table, checkpoint)


def current_monthly_income(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, "period", MONTHLY_INCOME)


def compact_monthly_income(spark: SparkSession, table: str, least_batches: int = 1) -> str | None:
    """Snapshot the maintained table so later reads skip the batches it covers."""
    return compact(spark, table, "period", MONTHLY_INCOME, least_batches)
