"""Fund income and spending: yearly and monthly sums, rate mixes and policy scenarios."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import period_month, period_year, stay_period, stay_year
from fundlens.functions.rules import is_retired, rate_pct
from fundlens.operators.dedup import distinct_by, tasks_for
from fundlens.plans import sql_common as S
from fundlens.plans.ledger import BASIC_COVER, in_scheme, money0, payments, sum_money, wage_per_person_year
from fundlens.plans.membership import working_vs_retired
from fundlens.plans.people import demographics

# Standard contribution rates in percent; other rates are reported in bucket 0.
STANDARD_RATES = (4, 6, 9)

# Policy scenario of the fund's planning sheet: wage floor and ceiling multiples
# and the contribution ratio.
DEFAULT_SCENARIOS = (("default", 3, 3, 9),)


def _by_payer(p: DataFrame, contributions: DataFrame, *keys: str) -> DataFrame:
    """Payments dealt out by ``keys`` and person, so that no task's sums per person grow with the ledger.

    They are not summed before: copies were removed by payment, which scatters a
    person's payments, so early sums would fill memory and save few rows.
    """
    return p.repartition(tasks_for(contributions), *keys, "person_id")


def _income(p: DataFrame, key: str, extra: Sequence[str] = (), with_total: bool = True,
            with_members: bool = True) -> DataFrame:
    aggs = [sum_money("pooled_in"), sum_money("personal_in")]
    if with_members:
        aggs.append(F.countDistinct("person_id").alias("members"))
    out = p.groupBy(key, *extra).agg(*aggs)
    cols = [key, *extra]
    if with_total:
        cols.append((F.col("pooled_in") + F.col("personal_in")).cast("decimal(28,2)").alias("total_in"))
    cols += ["pooled_in", "personal_in"] + (["members"] if with_members else [])
    return out.select(*cols)


def income_by_year(contributions: DataFrame, insurance_type: str = BASIC_COVER, unique: bool = False) -> DataFrame:
    """Yearly pooled and personal inflows, their total and distinct payers.

    The total is the sum of the two accounts; ``amount`` is not used. NULL money
    counts as 0 and implausible years (2099) stay as their own rows.
    """
    p = payments(contributions, ["person_id", "pooled_in", "personal_in"], insurance_type, unique=unique)
    return _income(_by_payer(p, contributions, "year"), "year")


def income_by_month(contributions: DataFrame, insurance_type: str = BASIC_COVER, unique: bool = False) -> DataFrame:
    """``income_by_year`` per ``yyyyMM`` period."""
    p = payments(contributions, ["person_id", "pooled_in", "personal_in"], insurance_type, unique=unique)
    p = p.drop("period").withColumnRenamed("month", "period")
    return _income(_by_payer(p, contributions, "period"), "period")


def income_by_insurance_type(contributions: DataFrame, unique: bool = False) -> DataFrame:
    """Yearly sums and distinct payers for every insurance type in the ledger."""
    p = payments(contributions, ["person_id", "insurance_type", "pooled_in", "personal_in"], None, unique=unique)
    return _income(_by_payer(p, contributions, "year", "insurance_type"), "year", ["insurance_type"], with_total=False)


def income_by_payment_type(contributions: DataFrame, insurance_type: str = BASIC_COVER, unique: bool = False) -> DataFrame:
    """Yearly pooled and personal sums per payment type, without a head count."""
    p = payments(contributions, ["payment_type", "pooled_in", "personal_in"], insurance_type, unique=unique)
    return _income(p, "year", ["payment_type"], with_total=False, with_members=False)


def income_by_payment_type_nested(contributions: DataFrame, insurance_type: str = BASIC_COVER, unique: bool = False) -> DataFrame:
    """One row per year with its payment types as a list sorted by type code."""
    flat = income_by_payment_type(contributions, insurance_type, unique)
    entry = F.struct("payment_type", "pooled_in", "personal_in")
    return flat.groupBy("year").agg(F.sort_array(F.collect_list(entry)).alias("by_type"))


def contribution_rate_mix(contributions: DataFrame, rates: Sequence[int] = STANDARD_RATES,
                          insurance_type: str = BASIC_COVER, unique: bool = False) -> DataFrame:
    """Payments (rows) per year and rounded contribution rate; other rates go to bucket 0."""
    p = payments(contributions, ["contribution_base", "amount"], insurance_type, unique=unique)
    p = p.filter(F.col("contribution_base").isNotNull() & (F.col("contribution_base") != 0)
                 & F.col("amount").isNotNull())
    rate = rate_pct("amount", "contribution_base")
    bucket = F.when(rate.isin(*rates), rate).otherwise(F.lit(0)).cast("bigint")
    return p.groupBy("year", bucket.alias("rate_pct")).agg(F.count(F.lit(1)).alias("payments"))


def retiree_contribution_rates(contributions: DataFrame, members: DataFrame,
                               insurance_type: str = BASIC_COVER) -> DataFrame:
    """Distinct retired payers per year and exact rate; a person paying two rates counts in both.

    Distinct (year, person, rate) triples cannot change with copies of a
    payment, so no record de-duplication is needed before reducing to them.
    """
    p = in_scheme(contributions, insurance_type)
    p = p.filter(F.col("contribution_base").isNotNull() & (F.col("contribution_base") != 0)
                 & F.col("amount").isNotNull())
    rates = p.select(period_year("period").alias("year"), "person_id",
                     rate_pct("amount", "contribution_base").alias("rate_pct")).distinct()
    people = rates.join(demographics(members), "person_id")
    retired = people.filter(is_retired(F.col("year") - F.col("birth_year"), "sex") == 1)
    return retired.groupBy("year", "rate_pct").agg(F.count(F.lit(1)).alias("members"))


def wage_distribution(contributions: DataFrame, average_wage: DataFrame, low: float = 1, high: float = 3,
                      insurance_type: str = BASIC_COVER) -> DataFrame:
    """Person-years per year below ``low`` x, between, and at least ``high`` x the average monthly wage."""
    wages = wage_per_person_year(contributions, insurance_type)
    lo, hi = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    annual = F.col("wage") * 12
    a = F.col("annual_wage")
    joined = wages.join(average_wage.select("year", "annual_wage"), "year")
    counts = joined.groupBy("year").agg(
        F.count_if(annual < lo * a).alias("n_low"),
        F.count_if((annual >= lo * a) & (annual < hi * a)).alias("n_mid"),
        F.count_if(annual >= hi * a).alias("n_high"),
        F.count(F.lit(1)).alias("n_total"))

    def share(c: str):
        return (F.col(c) / F.col("n_total")).cast("double").alias(c.replace("n_", "share_"))

    return counts.select("year", "n_low", "n_mid", "n_high", "n_total",
                         share("n_low"), share("n_mid"), share("n_high"))


def scenario_income(wage: Column, floor: Column, ceiling: Column, ratio: Column) -> Column:
    """Pooled income in 10,000s from the columns ``working`` and ``retired`` at an average annual wage."""
    working = F.col("working") * wage * (F.lit(0.69) + 0.30 * floor + 0.01 * ceiling) * (ratio - 2) / 100
    return ((working + F.col("retired") * wage * 0.04) * 0.7 / 10000).cast("double")


def income_scenarios(contributions: DataFrame, members: DataFrame, average_wage: DataFrame,
                     fund_assumptions: DataFrame,
                     scenarios: Sequence[tuple[str, float, float, float]] = DEFAULT_SCENARIOS,
                     insurance_type: str = BASIC_COVER) -> DataFrame:
    """Expected pooled income (in 10,000s) per year and policy scenario.

    Head counts come from the ledger (working and retired payers) for years with
    an average wage; planning figures fill years the ledger does not cover.
    """
    heads = working_vs_retired(contributions, members, insurance_type).groupBy("year").agg(
        F.sum(F.when(F.col("is_retired") == 0, F.col("members")).otherwise(0)).alias("working"),
        F.sum(F.when(F.col("is_retired") == 1, F.col("members")).otherwise(0)).alias("retired"))
    observed = heads.join(average_wage.select("year", F.col("annual_wage").alias("w")), "year") \
        .select("year", F.col("w").cast("double").alias("w"), "working", "retired")
    planned = fund_assumptions.select("year", F.col("annual_wage").cast("double").alias("w"),
                                      F.col("working").cast("bigint"), F.col("retired").cast("bigint"))
    planned = planned.join(observed.select("year"), "year", "left_anti")
    years = observed.unionByName(planned)
    options = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(float(lo)).alias("floor"),
                                 F.lit(float(ce)).alias("ceil"), F.lit(float(r)).alias("ratio"))
                        for n, lo, ce, r in scenarios])
    rows = years.select("*", F.explode(options).alias("s"))
    s = F.col("s")
    income = scenario_income(F.col("w"), s["floor"], s["ceil"], s["ratio"])
    return rows.select("year", s["scenario"].alias("scenario"), income.alias("pooled_income_10k"))


def _inpatient_side(inpatient: DataFrame, key) -> DataFrame:
    return inpatient.select(key.alias("k"), money0("total_fee").alias("t"), money0("pooled_paid").alias("p")) \
        .groupBy("k").agg(F.sum("t").cast("decimal(28,2)").alias("in_total"),
                          F.sum("p").cast("decimal(28,2)").alias("in_pooled"),
                          F.count(F.lit(1)).alias("in_visits"))


def _outpatient_side(outpatient: DataFrame, key_fn, unique: bool = False) -> DataFrame:
    visits = outpatient.filter(F.col("total_fee").isNotNull() & F.col("pooled_paid").isNotNull()
                               & F.col("period").isNotNull())
    if not unique:
        visits = distinct_by(visits, ["visit_id"], ["total_fee", "pooled_paid", "period"])
    return visits.groupBy(key_fn(F.col("period")).alias("k")).agg(
        F.sum("total_fee").cast("decimal(28,2)").alias("out_total"),
        F.sum("pooled_paid").cast("decimal(28,2)").alias("out_pooled"),
        F.count(F.lit(1)).alias("out_visits"))


def _spending(inside: DataFrame, outside: DataFrame, key: str) -> DataFrame:
    both = inside.join(outside, "k")

    def avg(p: str, v: str):
        return F.round(F.col(p) / F.col(v), 2).cast("decimal(28,2)")

    return both.select(
        F.col("k").alias(key),
        (F.col("in_total") + F.col("out_total")).cast("decimal(28,2)").alias("total_fee"),
        (F.col("in_pooled") + F.col("out_pooled")).cast("decimal(28,2)").alias("pooled_paid"),
        "in_total", "in_pooled", "out_total", "out_pooled", "in_visits", "out_visits",
        avg("in_pooled", "in_visits").alias("in_avg_pooled"),
        avg("out_pooled", "out_visits").alias("out_avg_pooled"))


def spending_by_year(inpatient: DataFrame, outpatient: DataFrame, unique_visits: bool = False) -> DataFrame:
    """Yearly inpatient and outpatient spending; only years present on both sides.

    Every stay counts (NULL money as 0, year from the admission text); outpatient
    visits count once and need both amounts and a period. ``unique_visits=True``
    says the outpatient input already holds each visit once (the merged table).
    """
    return _spending(_inpatient_side(inpatient, stay_year("admit_date")),
                     _outpatient_side(outpatient, period_year, unique_visits), "year")


def spending_by_month(inpatient: DataFrame, outpatient: DataFrame, unique_visits: bool = False) -> DataFrame:
    """``spending_by_year`` per ``yyyyMM`` period; stays without an admission date are dropped."""
    stays = inpatient.filter(F.col("admit_date").isNotNull())
    return _spending(_inpatient_side(stays, stay_period("admit_date")),
                     _outpatient_side(outpatient, period_month, unique_visits), "period")


def fund_balance_by_year(contributions: DataFrame, inpatient: DataFrame, outpatient: DataFrame,
                         insurance_type: str = BASIC_COVER) -> DataFrame:
    """Pooled income against pooled spending per year, with the balance and cover ratio."""
    income = income_by_year(contributions, insurance_type).select("year", "pooled_in")
    spend = spending_by_year(inpatient, outpatient).select("year", "pooled_paid")
    both = income.join(spend, "year")
    return both.select(
        "year", "pooled_in", "pooled_paid",
        (F.col("pooled_in") - F.col("pooled_paid")).cast("decimal(29,2)").alias("balance"),
        F.when(F.col("pooled_paid") != 0,
               F.col("pooled_in").cast("double") / F.col("pooled_paid").cast("double")).alias("cover_ratio"))


def cost_per_payer_by_year(contributions: DataFrame, inpatient: DataFrame, outpatient: DataFrame,
                           insurance_type: str = BASIC_COVER) -> DataFrame:
    """Pooled inpatient plus outpatient spending per distinct payer, for years with income and spending."""
    payers = income_by_year(contributions, insurance_type).select("year", F.col("members").alias("payers"))
    spend = spending_by_year(inpatient, outpatient).select("year", "in_pooled", "out_pooled", "pooled_paid")
    both = payers.join(spend, "year")
    return both.withColumn("pooled_per_payer", (F.col("pooled_paid").cast("double") / F.col("payers")).cast("double"))


LATE_PAYMENT_MONTHS = 3


def posted_month_lag(period: str = "period", posted_at: str = "posted_at"):
    """Whole months from a payment's period to the UTC month it was posted in."""
    due = F.try_to_date(F.concat(period_month(period), F.lit("01")), "yyyyMMdd")
    posted = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(posted_at)) / 86400).cast("int"))
    return ((F.year(posted) - F.year(due)) * 12 + F.month(posted) - F.month(due)).cast("int")


def late_payments_by_year(contributions: DataFrame, late_months: int = LATE_PAYMENT_MONTHS,
                          insurance_type: str = BASIC_COVER, unique: bool = False) -> DataFrame:
    """Payments posted more than ``late_months`` months after their period, per period year.

    Back payments and corrections keep changing closed years; their share says
    how long a year's income figures stay provisional. Periods that are not a
    calendar month have no lag and are never late.
    """
    p = payments(contributions, ["pooled_in", "posted_at"], insurance_type, unique=unique)
    lag = posted_month_lag()
    late = F.coalesce(lag > late_months, F.lit(False))
    out = p.groupBy("year").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(late).alias("late_payments"),
        F.sum(F.when(late, money0("pooled_in")).otherwise(F.lit(0).cast("decimal(18,2)")))
         .cast("decimal(28,2)").alias("late_pooled_in"),
        F.max(lag).alias("max_lag_months"))
    return out.withColumn("late_share", (F.col("late_payments") / F.col("payments")).cast("double"))


def approx_payers_by_month(contributions: DataFrame, insurance_type: str = BASIC_COVER,
                           rsd: float = 0.01, unique: bool = False) -> DataFrame:
    """Estimated distinct payers per month (HyperLogLog++) and the exact payment count."""
    p = payments(contributions, ["person_id"], insurance_type, unique=unique)
    return p.groupBy(F.col("month").alias("period")).agg(
        F.approx_count_distinct("person_id", rsd).cast("bigint").alias("approx_members"),
        F.count(F.lit(1)).alias("payments"))


LATE_PAYMENTS_BY_YEAR_SQL = f"""
WITH p AS (
  SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, pooled_in,
         try_strptime(substr(period, 1, 6) || '01', '%Y%m%d')::DATE AS due,
         DATE '1970-01-01' + CAST(floor(epoch(posted_at) / 86400) AS INTEGER) AS posted
  FROM {S.LEDGER}),
l AS (SELECT year, pooled_in, CAST((year(posted) - year(due)) * 12 + month(posted) - month(due) AS INTEGER) AS lag FROM p)
SELECT year, count(*) AS payments, count(*) FILTER (WHERE lag > 3) AS late_payments,
       CAST(coalesce(sum(coalesce(pooled_in, 0)) FILTER (WHERE lag > 3), 0) AS DECIMAL(28,2)) AS late_pooled_in,
       max(lag) AS max_lag_months, count(*) FILTER (WHERE lag > 3) / count(*) AS late_share
FROM l GROUP BY 1
"""

_INCOME_COLS = ("CAST(sum(coalesce(pooled_in, 0)) + sum(coalesce(personal_in, 0)) AS DECIMAL(28,2)) AS total_in, "
                "CAST(sum(coalesce(pooled_in, 0)) AS DECIMAL(28,2)) AS pooled_in, "
                "CAST(sum(coalesce(personal_in, 0)) AS DECIMAL(28,2)) AS personal_in, "
                "count(DISTINCT person_id) AS members")

INCOME_BY_YEAR_SQL = f"""
SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, {_INCOME_COLS}
FROM {S.LEDGER} GROUP BY 1
"""

INCOME_BY_MONTH_SQL = f"""
SELECT substr(period, 1, 6) AS period, {_INCOME_COLS}
FROM {S.LEDGER} GROUP BY 1
"""

INCOME_BY_INSURANCE_TYPE_SQL = """
SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, insurance_type,
       CAST(sum(coalesce(pooled_in, 0)) AS DECIMAL(28,2)) AS pooled_in,
       CAST(sum(coalesce(personal_in, 0)) AS DECIMAL(28,2)) AS personal_in,
       count(DISTINCT person_id) AS members
FROM (SELECT DISTINCT * FROM contributions) GROUP BY 1, 2
"""

INCOME_BY_PAYMENT_TYPE_SQL = f"""
SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, payment_type,
       CAST(sum(coalesce(pooled_in, 0)) AS DECIMAL(28,2)) AS pooled_in,
       CAST(sum(coalesce(personal_in, 0)) AS DECIMAL(28,2)) AS personal_in
FROM {S.LEDGER} GROUP BY 1, 2
"""

INCOME_BY_PAYMENT_TYPE_NESTED_SQL = f"""
SELECT year, list({{'payment_type': payment_type, 'pooled_in': pooled_in, 'personal_in': personal_in}}
                 ORDER BY payment_type) AS by_type
FROM ({INCOME_BY_PAYMENT_TYPE_SQL}) GROUP BY 1
"""

CONTRIBUTION_RATE_MIX_SQL = f"""
WITH r AS (
  SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year,
         CAST(sign(CAST(amount * 100 AS HUGEINT)) * sign(CAST(contribution_base * 100 AS HUGEINT))
              * ((abs(CAST(amount * 100 AS HUGEINT)) * 200 + abs(CAST(contribution_base * 100 AS HUGEINT)))
                 // (2 * abs(CAST(contribution_base * 100 AS HUGEINT)))) AS BIGINT) AS rate
  FROM {S.LEDGER}
  WHERE contribution_base IS NOT NULL AND contribution_base <> 0 AND amount IS NOT NULL)
SELECT year, CAST(CASE WHEN rate IN (4, 6, 9) THEN rate ELSE 0 END AS BIGINT) AS rate_pct, count(*) AS payments
FROM r GROUP BY 1, 2
"""

RETIREE_CONTRIBUTION_RATES_SQL = f"""
WITH r AS (
  SELECT DISTINCT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id,
         CAST(sign(CAST(amount * 100 AS HUGEINT)) * sign(CAST(contribution_base * 100 AS HUGEINT))
              * ((abs(CAST(amount * 100 AS HUGEINT)) * 200 + abs(CAST(contribution_base * 100 AS HUGEINT)))
                 // (2 * abs(CAST(contribution_base * 100 AS HUGEINT)))) AS BIGINT) AS rate_pct
  FROM {S.LEDGER}
  WHERE contribution_base IS NOT NULL AND contribution_base <> 0 AND amount IS NOT NULL)
SELECT r.year, r.rate_pct, count(*) AS members
FROM r JOIN {S.MEMBERS} m USING (person_id)
WHERE m.birth_year IS NOT NULL
  AND r.year - m.birth_year >= CASE WHEN m.sex = '1' THEN 60 ELSE 50 END
GROUP BY 1, 2
"""

WAGE_DISTRIBUTION_SQL = """
WITH w AS (
  SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id,
         arg_min(coalesce(wage, 0), (period, coalesce(wage, 0))) AS wage
  FROM contributions WHERE insurance_type = '310' GROUP BY 1, 2),
c AS (
  SELECT w.year,
         count(*) FILTER (WHERE 12 * wage < a.annual_wage) AS n_low,
         count(*) FILTER (WHERE 12 * wage >= a.annual_wage AND 12 * wage < 3 * a.annual_wage) AS n_mid,
         count(*) FILTER (WHERE 12 * wage >= 3 * a.annual_wage) AS n_high,
         count(*) AS n_total
  FROM w JOIN average_wage a USING (year) GROUP BY 1)
SELECT year, n_low, n_mid, n_high, n_total,
       n_low / n_total AS share_low, n_mid / n_total AS share_mid, n_high / n_total AS share_high
FROM c
"""

INCOME_SCENARIOS_SQL = f"""
WITH py AS (SELECT DISTINCT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id FROM {S.LEDGER}),
s AS (
  SELECT py.year,
         count(*) FILTER (WHERE py.year - m.birth_year < CASE WHEN m.sex = '1' THEN 60 ELSE 50 END) AS working,
         count(*) FILTER (WHERE py.year - m.birth_year >= CASE WHEN m.sex = '1' THEN 60 ELSE 50 END) AS retired
  FROM py JOIN {S.MEMBERS} m USING (person_id) WHERE m.birth_year IS NOT NULL GROUP BY 1),
obs AS (SELECT s.year, CAST(a.annual_wage AS DOUBLE) AS w, working, retired FROM s JOIN average_wage a USING (year)),
yrs AS (
  SELECT * FROM obs
  UNION ALL
  SELECT year, CAST(annual_wage AS DOUBLE), working, retired FROM fund_assumptions
  WHERE year NOT IN (SELECT year FROM obs))
SELECT year, 'default' AS scenario,
       (working * w * (0.69 + 0.30 * 3 + 0.01 * 3) * (9 - 2) / 100 + retired * w * 0.04) * 0.7 / 10000 AS pooled_income_10k
FROM yrs
"""


def _spending_sql(in_key: str, out_key: str, name: str, in_filter: str) -> str:
    return f"""
WITH i AS (
  SELECT {in_key} AS k, CAST(sum(coalesce(total_fee, 0)) AS DECIMAL(28,2)) AS in_total,
         CAST(sum(coalesce(pooled_paid, 0)) AS DECIMAL(28,2)) AS in_pooled, count(*) AS in_visits
  FROM inpatient WHERE {in_filter} GROUP BY 1),
o AS (
  SELECT {out_key} AS k, CAST(sum(total_fee) AS DECIMAL(28,2)) AS out_total,
         CAST(sum(pooled_paid) AS DECIMAL(28,2)) AS out_pooled, count(*) AS out_visits
  FROM {S.OUTPATIENT} WHERE total_fee IS NOT NULL AND pooled_paid IS NOT NULL AND period IS NOT NULL GROUP BY 1)
SELECT k AS {name}, CAST(in_total + out_total AS DECIMAL(28,2)) AS total_fee,
       CAST(in_pooled + out_pooled AS DECIMAL(28,2)) AS pooled_paid,
       in_total, in_pooled, out_total, out_pooled, in_visits, out_visits,
       {S.round2('in_pooled', 'in_visits')} AS in_avg_pooled,
       {S.round2('out_pooled', 'out_visits')} AS out_avg_pooled
FROM i JOIN o USING (k)
"""


SPENDING_BY_YEAR_SQL = _spending_sql(S.stay_year("admit_date"), "CAST(substr(period, 1, 4) AS INTEGER)", "year", "TRUE")
SPENDING_BY_MONTH_SQL = _spending_sql(S.stay_period("admit_date"), "substr(period, 1, 6)", "period",
                                      "admit_date IS NOT NULL")

COST_PER_PAYER_BY_YEAR_SQL = f"""
WITH inc AS (SELECT year, members AS payers FROM ({INCOME_BY_YEAR_SQL})),
sp AS (SELECT year, in_pooled, out_pooled, pooled_paid FROM ({SPENDING_BY_YEAR_SQL}))
SELECT year, payers, in_pooled, out_pooled, pooled_paid, CAST(pooled_paid AS DOUBLE) / payers AS pooled_per_payer
FROM inc JOIN sp USING (year)
"""

FUND_BALANCE_BY_YEAR_SQL = f"""
WITH inc AS (SELECT year, pooled_in FROM ({INCOME_BY_YEAR_SQL})),
sp AS (SELECT year, pooled_paid FROM ({SPENDING_BY_YEAR_SQL}))
SELECT year, pooled_in, pooled_paid, CAST(pooled_in - pooled_paid AS DECIMAL(29,2)) AS balance,
       CASE WHEN pooled_paid <> 0 THEN CAST(pooled_in AS DOUBLE) / CAST(pooled_paid AS DOUBLE) END AS cover_ratio
FROM inc JOIN sp USING (year)
"""
