"""People's accounts with the fund: payments against care, cover without gaps, and who the spending goes to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import period_month, period_year, stay_year
from fundlens.functions.rules import age_band, is_retired
from fundlens.operators.dedup import distinct_by
from fundlens.plans import sql_common as S
from fundlens.plans.claims import PER_CAPITA_SPENDING_BY_AGE_BAND_SQL, per_capita_spending_by_age_band
from fundlens.plans.finance import DEFAULT_SCENARIOS, scenario_income
from fundlens.plans.ledger import (BASIC_COVER, REGULAR_PAYMENT, in_scheme, in_years, money0, payer_years, payments,
                                   sum_money)
from fundlens.plans.membership import registrations
from fundlens.plans.people import demographics

PERCENTS = (1, 5, 10, 20)
#: Amounts are first counted in steps of this size, so no sort holds more than the amounts of one step.
_STEP = 100


def _care(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Stays and outpatient visits with their pooled payments per (year, person_id), one row from each side."""
    stays = inpatient.filter(F.col("admit_date").isNotNull()).groupBy(
        stay_year("admit_date").alias("year"), "person_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum(money0("pooled_paid")).alias("in_pooled"))
    complete = outpatient.filter(F.col("total_fee").isNotNull() & F.col("pooled_paid").isNotNull()
                                 & F.col("period").isNotNull())
    visits = distinct_by(complete, ["visit_id"], ["person_id", "pooled_paid", "period"]).groupBy(
        period_year("period").alias("year"), "person_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("pooled_paid").alias("out_pooled"))
    return stays.unionByName(visits, allowMissingColumns=True)


def person_year_accounts(contributions: DataFrame, members: DataFrame, inpatient: DataFrame,
                         outpatient: DataFrame) -> DataFrame:
    """Payments in, care paid for, age and status per (year, person_id).

    Everyone with a basic-cover payment, a stay or a visit appears, also people
    absent from the member master; their age and status are NULL. Each source is
    summed by itself, so at most three rows of a person and year meet.
    """
    monthly = payments(contributions, ["person_id", "pooled_in", "personal_in"]).groupBy(
        "year", "person_id", "month").agg(sum_money("pooled_in"), sum_money("personal_in"))
    paid = monthly.groupBy("year", "person_id").agg(
        F.sum("pooled_in").alias("pooled_in"), F.sum("personal_in").alias("personal_in"),
        F.count(F.lit(1)).alias("paid_months"))
    both = paid.unionByName(_care(inpatient, outpatient), allowMissingColumns=True)
    types = {"pooled_in": "decimal(28,2)", "personal_in": "decimal(28,2)", "paid_months": "bigint",
             "stays": "bigint", "in_pooled": "decimal(28,2)", "visits": "bigint", "out_pooled": "decimal(28,2)"}
    accounts = both.groupBy("year", "person_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in types.items()])
    age = (F.col("year") - F.col("birth_year")).cast("int")
    return accounts.join(demographics(members), "person_id", "left").select(
        "year", "person_id", age.alias("age"), is_retired(age, "sex").alias("is_retired"), *types)


def spending_concentration_by_year(inpatient: DataFrame, outpatient: DataFrame,
                                   percents: Sequence[int] = PERCENTS) -> DataFrame:
    """The part of each year's pooled spending that goes to its costliest patients.

    The costliest p percent of n patients are the ceil(p n / 100) with the
    highest spending. Equal amounts are counted together and then by steps of
    100: the step that holds the last of the costliest is found first, and only
    its amounts are sorted, so a sort grows with the range of amounts and not
    with the patients.
    """
    spent = F.coalesce("in_pooled", F.lit(0)) + F.coalesce("out_pooled", F.lit(0))
    people = _care(inpatient, outpatient).filter(F.col("year").isNotNull()).groupBy("year", "person_id").agg(
        F.sum(spent).cast("decimal(28,2)").alias("spent"))
    amounts = people.groupBy("year", "spent").agg(F.count(F.lit(1)).alias("people")) \
        .withColumn("step", F.floor(F.col("spent") / _STEP).cast("bigint")) \
        .withColumn("paid", (F.col("spent") * F.col("people")).cast("decimal(28,2)"))
    steps = amounts.groupBy("year", "step").agg(F.sum("people").alias("people"),
                                                F.sum("paid").cast("decimal(28,2)").alias("paid"))

    year = Window.partitionBy("year")
    above = year.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    running = steps.select(
        "year", "step", "people", before("people", above).alias("people_above"), before("paid", above).alias("paid_above"),
        F.sum("people").over(year).alias("n"), F.sum("paid").over(year).alias("total"))
    wanted = running.withColumn("percent", F.explode(F.array(*map(F.lit, percents)))) \
        .withColumn("patients", F.ceil(F.col("percent") * F.col("n") / 100))
    last = wanted.filter((F.col("people_above") < F.col("patients"))
                         & (F.col("patients") <= F.col("people_above") + F.col("people"))).drop("people")

    higher = Window.partitionBy("year", "percent").orderBy(F.desc("spent")).rowsBetween(Window.unboundedPreceding, -1)
    found = last.join(amounts, ["year", "step"]).select(
        "year", "percent", "patients", "spent", "people", "total",
        (F.col("people_above") + before("people", higher)).alias("ahead"),
        (F.col("paid_above") + before("paid", higher)).alias("paid_ahead"))
    found = found.filter((F.col("ahead") < F.col("patients")) & (F.col("patients") <= F.col("ahead") + F.col("people")))
    paid = (F.col("paid_ahead") + (F.col("patients") - F.col("ahead")) * F.col("spent")).cast("decimal(28,2)")
    return found.select("year", "percent", "patients", paid.alias("pooled_paid"), F.col("spent").alias("least"),
                        F.when(F.col("total") != 0, paid.cast("double") / F.col("total").cast("double")).alias("share"))


def chronic_cost_by_registered_disease(chronic: DataFrame, inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Yearly pooled spending of the people holding each chronic registration code.

    All care counts, whatever its diagnosis. It is split equally among the codes
    a person holds that year; holders without spending count as members.
    """
    stays = inpatient.filter(F.col("admit_date").isNotNull()).select(
        stay_year("admit_date").alias("year"), "person_id", money0("pooled_paid").alias("paid"))
    visits = distinct_by(outpatient.filter(F.col("period").isNotNull()), ["visit_id"],
                         ["person_id", "pooled_paid", "period"])
    visits = visits.select(period_year("period").alias("year"), "person_id", money0("pooled_paid").alias("paid"))
    spending = stays.unionByName(visits).groupBy("year", "person_id").agg(F.sum("paid").alias("paid"))

    valid = registrations(chronic).filter(F.col("start_year") <= F.col("end_year"))
    held = valid.select("person_id", "disease_code", F.explode(F.sequence("start_year", "end_year")).alias("year"))
    codes = held.join(spending.select("year").distinct(), "year", "left_semi").groupBy("year", "person_id") \
        .agg(F.collect_set("disease_code").alias("codes"))
    shares = codes.join(spending, ["year", "person_id"], "left").select(
        "year", F.explode("codes").alias("disease_code"),
        (F.coalesce("paid", F.lit(0)).cast("double") / F.size("codes")).alias("share"))
    return shares.groupBy("year", "disease_code").agg(F.count(F.lit(1)).alias("members"),
                                                      F.sum("share").alias("pooled_paid"))


def coverage_spells(contributions: DataFrame, insurance_type: str = BASIC_COVER) -> DataFrame:
    """Each person's unbroken runs of paid months, with the unpaid months before each.

    A month paid late still closes its gap. Periods that do not start with a
    calendar month are dropped. A person has one row per month, however many
    payments there are, so the windows stay small.
    """
    month = period_month("period")
    paid = in_scheme(contributions, insurance_type).filter(month.rlike("^[0-9]{4}(0[1-9]|1[0-2])$")) \
        .select("person_id", month.alias("month")).distinct()
    number = (F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 5, 2).cast("int"))
    order = Window.partitionBy("person_id").orderBy("month")
    # Months of one run keep the same distance to their rank.
    runs = paid.select("person_id", "month", number.alias("number"), (number - F.row_number().over(order)).alias("run"))
    spells = runs.groupBy("person_id", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"), F.min("number").alias("first"), F.max("number").alias("last"))
    previous = F.lag("last").over(Window.partitionBy("person_id").orderBy("first"))
    return spells.select("person_id", "first_month", "last_month", "months",
                         (F.col("first") - previous - 1).cast("int").alias("gap_before"))


def fund_projection(contributions: DataFrame, members: DataFrame, inpatient: DataFrame, outpatient: DataFrame,
                    fund_assumptions: DataFrame, base_year: int = 2015) -> DataFrame:
    """Pooled income against pooled spending (in 10,000s) for the planning years.

    Planned working and retired people each cost what the base year's regular
    payers of that status cost on average, by the spending of their age band.
    Income follows the default policy scenario.
    """
    base = in_years(contributions, base_year, base_year)
    people = payer_years(base, payment_type=REGULAR_PAYMENT).join(demographics(members), "person_id")
    age = F.col("year") - F.col("birth_year")
    payers = people.select("year", age_band(age).alias("age_band"), is_retired(age, "sex").alias("is_retired")) \
        .groupBy("year", "age_band", "is_retired").agg(F.count(F.lit(1)).alias("n"))
    costs = per_capita_spending_by_age_band(base, members, inpatient, outpatient).select("year", "age_band", "per_capita")

    def mean_cost(retired: int):
        n = F.when(F.col("is_retired") == retired, F.col("n"))
        return F.coalesce(F.sum(n * F.col("per_capita")) / F.sum(n), F.lit(0.0))

    by_status = payers.join(costs, ["year", "age_band"]).groupBy(F.col("year").alias("base_year")).agg(
        mean_cost(0).alias("cost_working"), mean_cost(1).alias("cost_retired"))
    planned = fund_assumptions.withColumn("base_year", F.lit(base_year)).join(by_status, "base_year", "left")
    _, floor, ceiling, ratio = DEFAULT_SCENARIOS[0]
    income = scenario_income(F.col("annual_wage").cast("double"), F.lit(float(floor)), F.lit(float(ceiling)),
                             F.lit(float(ratio)))
    cost = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    paid = (F.col("working") * cost("cost_working") + F.col("retired") * cost("cost_retired")) / 10000
    return planned.select("year", "working", "retired", cost("cost_working").alias("cost_working"),
                          cost("cost_retired").alias("cost_retired"), income.alias("pooled_in_10k"),
                          paid.alias("pooled_paid_10k"), (income - paid).alias("balance_10k"))


PERSON_YEAR_ACCOUNTS_SQL = f"""
WITH p AS (SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id, sum(coalesce(pooled_in, 0)) AS pooled_in,
                  sum(coalesce(personal_in, 0)) AS personal_in, count(DISTINCT substr(period, 1, 6)) AS paid_months
           FROM {S.LEDGER} GROUP BY 1, 2),
i AS (SELECT {S.stay_year('admit_date')} AS year, person_id, count(*) AS stays, sum(coalesce(pooled_paid, 0)) AS in_pooled
      FROM inpatient WHERE admit_date IS NOT NULL GROUP BY 1, 2),
o AS (SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id, count(*) AS visits, sum(pooled_paid) AS out_pooled
      FROM {S.OUTPATIENT} WHERE total_fee IS NOT NULL AND pooled_paid IS NOT NULL AND period IS NOT NULL GROUP BY 1, 2),
k AS (SELECT year, person_id FROM p UNION SELECT year, person_id FROM i UNION SELECT year, person_id FROM o)
SELECT year, person_id, year - m.birth_year AS age,
       CAST(year - m.birth_year >= CASE WHEN m.sex = '1' THEN 60 ELSE 50 END AS INTEGER) AS is_retired,
       coalesce(pooled_in, 0) AS pooled_in, coalesce(personal_in, 0) AS personal_in, coalesce(paid_months, 0) AS paid_months,
       coalesce(stays, 0) AS stays, coalesce(in_pooled, 0) AS in_pooled, coalesce(visits, 0) AS visits,
       coalesce(out_pooled, 0) AS out_pooled
FROM k LEFT JOIN p USING (year, person_id) LEFT JOIN i USING (year, person_id) LEFT JOIN o USING (year, person_id)
LEFT JOIN {S.MEMBERS} m USING (person_id)
"""

SPENDING_CONCENTRATION_BY_YEAR_SQL = f"""
WITH a AS (SELECT year, in_pooled + out_pooled AS spent FROM ({PERSON_YEAR_ACCOUNTS_SQL}) WHERE stays + visits > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY spent DESC) AS place, count(*) OVER (PARTITION BY year) AS n,
             sum(spent) OVER (PARTITION BY year) AS total FROM a),
q AS (SELECT unnest([1, 5, 10, 20]) AS percent)
SELECT year, percent, count(*) AS patients, sum(spent) AS pooled_paid, min(spent) AS least,
       CASE WHEN any_value(total) <> 0 THEN CAST(sum(spent) AS DOUBLE) / CAST(any_value(total) AS DOUBLE) END AS share
FROM r, q WHERE place <= (percent * n + 99) // 100 GROUP BY 1, 2
"""

CHRONIC_COST_BY_REGISTERED_DISEASE_SQL = f"""
WITH f AS (SELECT {S.stay_year('admit_date')} AS year, person_id, coalesce(pooled_paid, 0) AS paid
           FROM inpatient WHERE admit_date IS NOT NULL
           UNION ALL
           SELECT CAST(substr(period, 1, 4) AS INTEGER), person_id, coalesce(pooled_paid, 0)
           FROM {S.OUTPATIENT} WHERE period IS NOT NULL),
s AS (SELECT year, person_id, sum(paid) AS paid FROM f GROUP BY 1, 2),
h AS (SELECT DISTINCT y.year, c.person_id, c.disease_code FROM chronic c JOIN (SELECT DISTINCT year FROM f) y
      ON {S.stay_year('c.start_date')} <= y.year AND {S.stay_year('c.end_date')} >= y.year),
n AS (SELECT *, count(*) OVER (PARTITION BY year, person_id) AS codes FROM h)
SELECT year, disease_code, count(*) AS members, sum(CAST(coalesce(paid, 0) AS DOUBLE) / codes) AS pooled_paid
FROM n LEFT JOIN s USING (year, person_id) GROUP BY 1, 2
"""

COVERAGE_SPELLS_SQL = """
WITH m AS (SELECT DISTINCT person_id, substr(period, 1, 6) AS month FROM contributions
           WHERE insurance_type = '310' AND regexp_matches(period, '^[0-9]{4}(0[1-9]|1[0-2])')),
d AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 5, 2) AS INTEGER) AS n FROM m),
b AS (SELECT *, n - lag(n) OVER (PARTITION BY person_id ORDER BY n) - 1 AS gap FROM d),
g AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 0) OVER (PARTITION BY person_id ORDER BY n) AS spell FROM b)
SELECT person_id, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months,
       CAST(arg_min(struct_pack(gap), n).gap AS INTEGER) AS gap_before
FROM g GROUP BY person_id, spell
"""

FUND_PROJECTION_SQL = f"""
WITH c AS (SELECT age_band, per_capita FROM ({PER_CAPITA_SPENDING_BY_AGE_BAND_SQL}) WHERE year = 2015),
p AS (SELECT DISTINCT person_id, 2015 - m.birth_year AS age, m.sex FROM contributions JOIN {S.MEMBERS} m USING (person_id)
      WHERE insurance_type = '310' AND payment_type = '10' AND substr(period, 1, 4) = '2015'),
s AS (SELECT coalesce(avg(per_capita) FILTER (WHERE age < CASE WHEN sex = '1' THEN 60 ELSE 50 END), 0) AS cost_working,
             coalesce(avg(per_capita) FILTER (WHERE age >= CASE WHEN sex = '1' THEN 60 ELSE 50 END), 0) AS cost_retired
      FROM p JOIN c ON c.age_band = {S.age_band('p.age')}),
t AS (SELECT year, working, retired, cost_working, cost_retired,
             (working * CAST(annual_wage AS DOUBLE) * (0.69 + 0.30 * 3 + 0.01 * 3) * (9 - 2) / 100
              + retired * CAST(annual_wage AS DOUBLE) * 0.04) * 0.7 / 10000 AS pooled_in_10k,
             (working * cost_working + retired * cost_retired) / 10000 AS pooled_paid_10k
      FROM fund_assumptions, s)
SELECT *, pooled_in_10k - pooled_paid_10k AS balance_10k FROM t
"""
