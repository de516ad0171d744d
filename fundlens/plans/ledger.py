"""The contribution ledger: scheme filters, one row per payment, and per-person wages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import period_month, period_year
from fundlens.operators.dedup import distinct_by

# Insurance type code of basic employee medical cover, and payment type code of a regular payment.
BASIC_COVER = "310"
REGULAR_PAYMENT = "10"


def money0(name: str) -> Column:
    """A money column with NULL counted as 0."""
    return F.coalesce(F.col(name), F.lit(0).cast("decimal(18,2)"))


def sum_money(name: str) -> Column:
    """Sum of a money column, NULL counted as 0, as decimal(28,2)."""
    return F.sum(money0(name)).cast("decimal(28,2)").alias(name)


def in_scheme(contributions: DataFrame, insurance_type: str | None = BASIC_COVER,
              payment_type: str | None = None) -> DataFrame:
    """Rows of one insurance type and, optionally, one payment type (exact text match)."""
    df = contributions
    if insurance_type is not None:
        df = df.filter(F.col("insurance_type") == insurance_type)
    if payment_type is not None:
        df = df.filter(F.col("payment_type") == payment_type)
    return df


def in_years(contributions: DataFrame, first: int, last: int) -> DataFrame:
    """Ledger rows whose period year is in ``first``..``last``.

    The text range on ``period`` is a superset test that the Parquet scan can
    evaluate on row-group statistics; the exact year test stays on top of it.
    """
    period = F.col("period")
    prefilter = (period >= str(first)) & (period < str(last + 1))
    return contributions.filter(prefilter).filter(period_year("period").between(first, last))


def payments(contributions: DataFrame, columns: Sequence[str], insurance_type: str | None = BASIC_COVER,
             payment_type: str | None = None, unique: bool = False) -> DataFrame:
    """Each payment once (rows sharing a record_id are copies), with ``year`` and ``month``.

    Only ``columns`` travel through the de-duplicating shuffle. ``unique=True``
    says the input already holds each record once (the merged ledger), and
    skips that shuffle.
    """
    df = in_scheme(contributions, insurance_type, payment_type)
    if unique:
        df = df.select(*dict.fromkeys(["record_id", *columns, "period"]))
    else:
        df = distinct_by(df, ["record_id"], [*columns, "period"])
    return df.withColumn("year", period_year("period")).withColumn("month", period_month("period"))


def payer_years(contributions: DataFrame, insurance_type: str | None = BASIC_COVER,
                payment_type: str | None = None) -> DataFrame:
    """Distinct (year, person_id) of payers. Copies of a payment cannot change presence,
    so no record de-duplication is needed."""
    df = in_scheme(contributions, insurance_type, payment_type)
    return df.select(period_year("period").alias("year"), "person_id").distinct()


def _earliest_wage(df: DataFrame, keys: list[str]) -> DataFrame:
    """The wage of the earliest period per key group, the lowest among that period's rows.

    Periods of any length are compared whole, as text. The lowest wage of each
    period is taken first, so that at most one row per period of the calendar
    is gathered for a key, and both steps aggregate by hash.
    """
    lowest = df.groupBy(*keys, "period").agg(F.min(money0("wage")).alias("wage"))
    first = F.array_min(F.collect_list(F.struct("period", "wage")))
    return lowest.groupBy(*keys).agg(first["wage"].alias("wage"))


def wage_per_person_year(contributions: DataFrame, insurance_type: str | None = BASIC_COVER) -> DataFrame:
    """One monthly wage per (year, person): the wage of the earliest period of the year,
    the lowest wage among rows of that period; NULL wage counts as 0."""
    df = in_scheme(contributions, insurance_type).select(period_year("period").alias("year"), "person_id",
                                                         "period", "wage")
    return _earliest_wage(df, ["year", "person_id"])


def wage_per_person(contributions: DataFrame, insurance_type: str | None = BASIC_COVER) -> DataFrame:
    """One monthly wage per person over the whole ledger: earliest period, then lowest wage."""
    df = in_scheme(contributions, insurance_type).select("person_id", "period", "wage")
    return _earliest_wage(df, ["person_id"])


WAGE_PER_PERSON_YEAR_SQL = """
SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id,
       CAST(arg_min(coalesce(wage, 0), (period, coalesce(wage, 0))) AS DECIMAL(18,2)) AS wage
FROM contributions WHERE insurance_type = '310'
GROUP BY 1, 2
"""

WAGE_PER_PERSON_SQL = """
SELECT person_id, CAST(arg_min(coalesce(wage, 0), (period, coalesce(wage, 0))) AS DECIMAL(18,2)) AS wage
FROM contributions WHERE insurance_type = '310'
GROUP BY 1
"""
