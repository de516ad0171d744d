"""Next year's monthly income per payment type, also as it would have been forecast in earlier years."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import period_month
from fundlens.operators.dedup import distinct_by
from fundlens.plans.claims import utc_date
from fundlens.plans.ledger import BASIC_COVER, in_scheme, sum_money

ORIGINS = (2012, 2013, 2014, 2015, 2016)
#: Years that the trend is drawn through.
TREND_YEARS = 5


def year_ahead(income: np.ndarray) -> np.ndarray:
    """The coming year's twelve months from ``income`` by year, month and years until it was posted.

    The last of the years is the current one, so the newest years lack what is still to be posted. How
    much that will be is taken from how earlier years filled up. A line through the filled-up years gives
    the coming year's total. Months share it by the habit of the known years, which counts half, since
    few years say little about a month.
    """
    years = len(income)
    filled = np.cumsum(income.sum(axis=1), axis=1)
    growth = np.ones(years)
    for wait in range(years - 1):
        # Years old enough to show both steps.
        before, after = (filled[:years - wait - 1, w].sum() for w in (wait, wait + 1))
        growth[wait] = after / before if before > 0 and after > 0 else 1.0
    missing = np.array([growth[wait:].prod() for wait in range(years - 1, -1, -1)])
    known = filled[np.arange(years), np.arange(years - 1, -1, -1)]
    recent = slice(max(0, years - TREND_YEARS), years)
    total, trust, x = (known * missing)[recent], 1 / np.maximum(missing[recent], 1.0), np.arange(years)[recent]
    center, level = np.average(x, weights=trust), np.average(total, weights=trust)
    spread = (trust * (x - center) ** 2).sum()
    slope = (trust * (x - center) * (total - level)).sum() / spread if spread else 0.0
    months = income[recent].sum(axis=(0, 2))
    habit = months / months.sum() if months.sum() > 0 and (months >= 0).all() else np.full(12, 1 / 12)
    return max(level + slope * (years - center), 0.0) * (habit + 1 / 12) / 2


def _forecasts(rows: pd.DataFrame, origins: Sequence[int]) -> pd.DataFrame:
    """All forecasts of one payment type from its income by period and year of posting."""
    out = []
    year, month = rows["period"].str[:4].astype(int), rows["period"].str[4:].astype(int)
    paid = rows["pooled_in"].astype(float)
    for origin in origins:
        if not (rows["posted"] <= origin).any():
            continue
        known = (rows["posted"] <= origin) & (year <= origin) & (year > origin - 2 * TREND_YEARS)
        first = year[known].min() if known.any() else origin
        income = np.zeros((origin - first + 1, 12, origin - first + 1))
        np.add.at(income, (year[known] - first, month[known] - 1, np.maximum(rows["posted"][known] - year[known], 0)), paid[known])
        ahead = year_ahead(income)
        out += [(origin, rows["payment_type"].iloc[0], f"{origin + 1}{m:02d}", ahead[m - 1]) for m in range(1, 13)]
    return pd.DataFrame(out, columns=["origin", "payment_type", "period", "forecast"])


def income_forecast_by_payment_type(contributions: DataFrame, insurance_type: str = BASIC_COVER,
                                    origins: Sequence[int] = ORIGINS) -> DataFrame:
    """Forecasts from what was posted by the end of each origin year, beside last year's and the final income.

    The ledger is first summed per payment type, month and year of posting, so that what a forecast reads is
    bounded by the calendar.
    """
    rows = distinct_by(in_scheme(contributions, insurance_type), ["record_id"],
                       ["payment_type", "period", "posted_at", "pooled_in"])
    sums = rows.groupBy("payment_type", period_month("period").alias("period"), F.year(utc_date("posted_at")).alias("posted")) \
        .agg(sum_money("pooled_in"))
    # Other periods count only as a sign that the type was in use.
    dated = F.col("period").rlike("^[0-9]{4}(0[1-9]|1[0-2])$")
    sums = sums.withColumn("pooled_in", F.when(dated, F.col("pooled_in")).otherwise(F.lit(0).cast("decimal(28,2)"))) \
        .withColumn("period", F.when(dated, F.col("period")).otherwise("000101"))
    forecasts = sums.groupBy("payment_type").applyInPandas(
        lambda rows: _forecasts(rows.sort_values(["period", "posted"]), origins),
        "origin int, payment_type string, period string, forecast double")

    in_time = sums.select("payment_type", "period", "posted", "pooled_in",
                          F.explode(F.array(*map(F.lit, origins))).alias("origin")).filter(F.col("posted") <= F.col("origin"))
    before = in_time.filter(F.substring("period", 1, 4).cast("int") == F.col("origin")).groupBy(
        "origin", "payment_type", F.concat((F.col("origin") + 1).cast("string"), F.substring("period", 5, 2)).alias("period")) \
        .agg(F.sum("pooled_in").alias("last_year"))
    final = sums.groupBy("payment_type", "period").agg(F.sum("pooled_in").alias("final"))
    months = sums.select("period", F.lit(0).alias("none")).distinct()
    money = lambda *columns: F.coalesce(*columns).cast("decimal(28,2)")
    return forecasts.join(before, ["origin", "payment_type", "period"], "left").join(final, ["payment_type", "period"], "left") \
        .join(months, "period", "left").select("origin", "payment_type", "period", "forecast",
                                               money("last_year", F.lit(0)).alias("last_year"), money("final", "none").alias("actual"))
