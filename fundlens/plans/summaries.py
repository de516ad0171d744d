"""Distinct payers of any stretch of months from one small stored summary per month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import period_month
from fundlens.plans.ledger import BASIC_COVER, in_scheme

#: A summary takes 2 to the power of this bytes at most; estimates are then about 1 % off.
_SIZE = 14


def monthly_payer_summaries(contributions: DataFrame, insurance_type: str = BASIC_COVER) -> DataFrame:
    """One summary (``payers``) of the distinct payers per ``month``; periods without a calendar month are dropped."""
    month = period_month("period")
    paid = in_scheme(contributions, insurance_type).filter(month.rlike("^[0-9]{4}(0[1-9]|1[0-2])$"))
    return paid.groupBy(month.alias("month")).agg(F.hll_sketch_agg("person_id", F.lit(_SIZE)).alias("payers"))


def payers_by_quarter_and_year(summaries: DataFrame) -> DataFrame:
    """Estimated distinct payers per quarter and year. Summaries combine, so nobody counts twice."""
    year = F.substring("month", 1, 4)
    quarter = F.concat(year, F.lit("Q"), F.ceil(F.substring("month", 5, 2).cast("int") / 3).cast("string"))
    spans = F.explode(F.array(F.struct(F.lit("quarter").alias("grain"), quarter.alias("period")),
                              F.struct(F.lit("year").alias("grain"), year.alias("period")))).alias("span")
    return summaries.select(spans, "payers").groupBy("span.grain", "span.period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("approx_members"))
