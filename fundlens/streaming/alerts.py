"""Alerts about people whose pooled spending in a year reaches the high-risk limit, kept current as claims arrive."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.dates import period_year, stay_year
from fundlens.plans import sql_common as S
from fundlens.plans.ledger import WAGE_PER_PERSON_YEAR_SQL, money0
from fundlens.streaming.common import batch_log_writer, compact, current_rows, run_to_end

#: Monthly wages that a person's care may cost in a year before it is looked at.
WAGES = 9

_CLAIMS = "year int, person_id string, visit_id string, received_at timestamp, paid decimal(18,2)"
_ALERTS = T.StructType([
    T.StructField("account", T.StringType()), T.StructField("year", T.IntegerType()), T.StructField("person_id", T.StringType()),
    T.StructField("visit_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("spent", T.DecimalType(28, 2)), T.StructField("limit_amount", T.DecimalType(28, 2))])


def arriving_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Stays and visits of both streams with their year; a visit that comes again adds nothing."""
    def claims(rows: DataFrame, year) -> DataFrame:
        return rows.select(year.alias("year"), "person_id", "visit_id", "received_at", money0("pooled_paid").alias("paid")) \
            .filter(F.col("year").isNotNull())

    return claims(inpatient, stay_year("admit_date")).unionByName(
        claims(outpatient.dropDuplicates(["visit_id"]), period_year("period")))


def first_alerts(claims: DataFrame, wages: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each of the ``accounts`` (year, person_id), the first claim that brings it to the limit, or NULLs."""
    limits = accounts.join(wages, ["year", "person_id"], "left").select(
        "year", "person_id", F.when(F.col("wage") > 0, (F.col("wage") * WAGES).cast("decimal(28,2)")).alias("limit_amount"))
    so_far = Window.partitionBy("year", "person_id").orderBy("received_at", "visit_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = claims.withColumn("spent", F.sum("paid").over(so_far).cast("decimal(28,2)")).join(limits, ["year", "person_id"])
    reached = F.when(F.col("spent") >= F.col("limit_amount"), F.struct("received_at", "visit_id", "spent", "limit_amount"))
    first = summed.groupBy("year", "person_id").agg(F.min(reached).alias("alert"))
    return first.select(F.concat_ws(":", "year", "person_id").alias("account"), "year", "person_id",
                        *[F.col("alert")[c].alias(c) for c in ("visit_id", "received_at", "spent", "limit_amount")])


def maintain_alerts(inpatient: DataFrame, outpatient: DataFrame, wages: DataFrame, base: str) -> None:
    """Run both streams until caught up, upserting the alerts of every account with new claims.

    Claims are stored by year. A late claim may come before earlier ones in an account's order, so the
    accounts of a batch are worked out again from all of their claims. A batch that runs twice stores its
    claims twice; as each is unique, the copies are dropped on reading.
    """
    stored, log = os.path.join(base, "claims"), batch_log_writer(os.path.join(base, "table"))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = os.path.join(stored, f"attempt=a{uuid.uuid4().hex}")
        batch.write.partitionBy("year").parquet(path)
        new = spark.read.schema(_CLAIMS).parquet(path).select("year", "person_id").distinct()
        # Only the folders of these few years are read.
        years = [r["year"] for r in new.select("year").distinct().collect()]
        known = spark.read.schema(f"{_CLAIMS}, attempt string").parquet(stored).filter(F.col("year").isin(years)).drop("attempt")
        log(first_alerts(known.join(new, ["year", "person_id"], "left_semi").distinct(), wages, new), batch_id)

    run_to_end(arriving_claims(inpatient, outpatient), os.path.join(base, "table"), os.path.join(base, "checkpoint"), "append", update)


def current_alerts(spark: SparkSession, base: str) -> DataFrame:
    """One row per year and person with an alert."""
    rows = current_rows(spark, os.path.join(base, "table"), "account", _ALERTS)
    return rows.filter(F.col("visit_id").isNotNull()).drop("account")


def compact_alerts(spark: SparkSession, base: str, least_batches: int = 1) -> str | None:
    """Snapshot the alerts so later reads skip the batches it covers."""
    return compact(spark, os.path.join(base, "table"), "account", _ALERTS, least_batches)


HIGH_COST_ALERTS_SQL = f"""
WITH c AS (SELECT {S.stay_year('admit_date')} AS year, person_id, visit_id, received_at, coalesce(pooled_paid, 0) AS paid
           FROM inpatient WHERE admit_date IS NOT NULL
           UNION ALL SELECT TRY_CAST(substr(period, 1, 4) AS INTEGER), person_id, visit_id, received_at, coalesce(pooled_paid, 0)
           FROM {S.OUTPATIENT} WHERE period IS NOT NULL),
r AS (SELECT *, sum(paid) OVER (PARTITION BY year, person_id ORDER BY received_at, visit_id ROWS UNBOUNDED PRECEDING) AS spent FROM c)
SELECT year, person_id, visit_id, timezone('UTC', received_at) AS received_at, CAST(spent AS DECIMAL(28,2)) AS spent,
       CAST(9 * wage AS DECIMAL(28,2)) AS limit_amount
FROM r JOIN ({WAGE_PER_PERSON_YEAR_SQL}) w USING (year, person_id) WHERE wage > 0 AND spent >= 9 * wage
QUALIFY row_number() OVER (PARTITION BY year, person_id ORDER BY received_at, visit_id) = 1
"""
