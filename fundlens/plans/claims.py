"""Claims: spending by age, hospital grade, stay length and chronic status; disease costs and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import days_between, period_year, stay_date, stay_year
from fundlens.functions.rules import age_band, dx_group, grade_label, stay_band
from fundlens.operators.dedup import distinct_by
from fundlens.operators.ranking import rank_desc, top_k
from fundlens.plans import sql_common as S
from fundlens.plans.ledger import money0
from fundlens.plans.membership import AGE_BAND_DISTRIBUTION_SQL, age_band_distribution, chronic_person_years
from fundlens.plans.people import demographics

# Cohort diseases: cerebral infarction, hypertension, lumbar disc herniation.
COHORT_DISEASES = ("脑梗死", "高血压", "腰椎间盘突出")


def _by_age(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Sum pooled payments and visits per (year, person) first, then band by age."""
    per_person = facts.groupBy("year", "person_id").agg(
        F.sum("pooled_paid").alias("pooled_paid"), F.count(F.lit(1)).alias("visits"))
    people = per_person.join(demographics(members), "person_id")
    banded = people.select("year", age_band(F.col("year") - F.col("birth_year")).alias("age_band"),
                           "pooled_paid", "visits").filter(F.col("age_band").isNotNull())
    return banded.groupBy("year", "age_band").agg(
        F.sum("pooled_paid").cast("decimal(28,2)").alias("pooled_paid"),
        F.sum("visits").cast("bigint").alias("visits"))


def inpatient_by_age(inpatient: DataFrame, members: DataFrame) -> DataFrame:
    """Pooled spending and stays per admission year and age band; stays without a pooled amount are dropped."""
    stays = inpatient.filter(F.col("pooled_paid").isNotNull() & F.col("admit_date").isNotNull())
    return _by_age(stays.select(stay_year("admit_date").alias("year"), "person_id", "pooled_paid"), members)


def outpatient_by_age(outpatient: DataFrame, members: DataFrame, unique_visits: bool = False) -> DataFrame:
    """Pooled spending and visits per year and age band; each visit once.

    ``unique_visits=True`` skips the de-duplication for the merged outpatient table.
    """
    visits = outpatient.filter(F.col("pooled_paid").isNotNull() & F.col("period").isNotNull())
    if not unique_visits:
        visits = distinct_by(visits, ["visit_id"], ["person_id", "pooled_paid", "period"])
    return _by_age(visits.select(period_year("period").alias("year"), "person_id", "pooled_paid"), members)


def per_capita_spending_by_age_band(contributions: DataFrame, members: DataFrame, inpatient: DataFrame,
                                    outpatient: DataFrame) -> DataFrame:
    """Pooled inpatient plus outpatient spending per regular payer, per year and age band."""
    payers = age_band_distribution(contributions, members)
    ins = inpatient_by_age(inpatient, members).select("year", "age_band", F.col("pooled_paid").alias("in_pooled"))
    outs = outpatient_by_age(outpatient, members).select("year", "age_band",
                                                         F.col("pooled_paid").alias("out_pooled"))
    zero = F.lit(0).cast("decimal(28,2)")
    joined = payers.join(ins, ["year", "age_band"], "left").join(outs, ["year", "age_band"], "left")
    joined = joined.select("year", "age_band", "members",
                           F.coalesce("in_pooled", zero).cast("decimal(28,2)").alias("in_pooled"),
                           F.coalesce("out_pooled", zero).cast("decimal(28,2)").alias("out_pooled"))
    return joined.withColumn(
        "per_capita",
        ((F.col("in_pooled") + F.col("out_pooled")).cast("double") / F.col("members")).cast("double"))


def spending_by_hospital_grade(inpatient: DataFrame) -> DataFrame:
    """Stays, total fees and pooled payments per admission year and hospital grade."""
    return inpatient.groupBy(stay_year("admit_date").alias("year"), grade_label("hospital_grade").alias("grade")) \
        .agg(F.count(F.lit(1)).alias("stays"),
             F.sum(money0("total_fee")).cast("decimal(28,2)").alias("total_fee"),
             F.sum(money0("pooled_paid")).cast("decimal(28,2)").alias("pooled_paid"))


def drug_share_by_hospital_grade(inpatient: DataFrame) -> DataFrame:
    """Drug fees as a share of total inpatient fees per admission year and hospital grade.

    The drug share is the fund's main prescribing indicator: a grade whose share
    rises while its total cost rises points at prescribing rather than case mix.
    NULL money counts as 0; the share is NULL when the total is 0.
    """
    sums = inpatient.groupBy(stay_year("admit_date").alias("year"), grade_label("hospital_grade").alias("grade")) \
        .agg(F.count(F.lit(1)).alias("stays"),
             F.sum(money0("total_fee")).cast("decimal(28,2)").alias("total_fee"),
             F.sum(money0("drug_fee")).cast("decimal(28,2)").alias("drug_fee"))
    share = F.when(F.col("total_fee") != 0, F.col("drug_fee").cast("double") / F.col("total_fee").cast("double"))
    return sums.withColumn("drug_share", share)


LATE_CLAIM_DAYS = 200


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def claim_lag_by_year(inpatient: DataFrame, late_days: int = LATE_CLAIM_DAYS) -> DataFrame:
    """How long after discharge claims reach the fund, per discharge year.

    Stays need a valid discharge date. lag_days = days from discharge to the UTC
    date the claim was received; late claims exceed ``late_days``. Late claims
    change closed months, so this is what reserving for unreported claims uses.
    """
    stays = inpatient.select(stay_date("discharge_date").alias("d"), "received_at", money0("pooled_paid").alias("p")) \
        .filter(F.col("d").isNotNull())
    lag = days_between("d", utc_date(F.col("received_at")))
    late = lag > late_days
    out = stays.groupBy(F.year("d").alias("year")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg(lag).cast("double").alias("mean_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(late).alias("late_claims"),
        F.sum(F.when(late, F.col("p")).otherwise(F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)")
         .alias("late_pooled"))
    return out.withColumn("late_share", (F.col("late_claims") / F.col("stays")).cast("double"))


def reimbursement_by_hospital_grade(inpatient: DataFrame) -> DataFrame:
    """Reimbursement level per admission year and hospital grade.

    The ratio arrives as a share of 1 or as a percent; values above 1 are read
    as percents. mean_ratio averages the stays that carry a ratio; pooled_share
    is pooled payments over total fees (NULL money as 0, NULL when fees are 0).
    """
    ratio = F.col("reimburse_ratio")
    share = F.when(ratio > 1, ratio / 100).otherwise(ratio)
    sums = inpatient.groupBy(stay_year("admit_date").alias("year"), grade_label("hospital_grade").alias("grade")) \
        .agg(F.count(F.lit(1)).alias("stays"),
             F.avg(share.cast("double")).alias("mean_ratio"),
             F.sum(money0("total_fee")).cast("decimal(28,2)").alias("total_fee"),
             F.sum(money0("pooled_paid")).cast("decimal(28,2)").alias("pooled_paid"))
    pooled_share = F.when(F.col("total_fee") != 0,
                          F.col("pooled_paid").cast("double") / F.col("total_fee").cast("double"))
    return sums.withColumn("pooled_share", pooled_share)


def hospital_cost_index(inpatient: DataFrame) -> DataFrame:
    """Actual inpatient fees of each hospital against those expected from its case mix.

    A stay's expected fee is the mean total fee of stays with the same disease
    name in the same admission year (NULL name is its own disease, NULL fee 0).
    Per (year, hospital): stays, actual and expected fees, and cost_index =
    actual / expected (NULL when nothing is expected). Only aggregates meet in
    the join: per hospital-disease counts and per disease means.
    """
    stays = inpatient.filter(F.col("admit_date").isNotNull()).select(
        stay_year("admit_date").alias("year"), "hospital_id", "disease_name", money0("total_fee").alias("fee"))
    per_hospital = stays.groupBy("year", "hospital_id", "disease_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("fee").alias("actual"))
    per_disease = stays.groupBy("year", "disease_name").agg(
        (F.sum("fee").cast("double") / F.count(F.lit(1))).alias("mean_fee"))
    cond = [per_hospital["year"].eqNullSafe(per_disease["year"]),
            per_hospital["disease_name"].eqNullSafe(per_disease["disease_name"])]
    joined = per_hospital.join(per_disease, cond).select(
        per_hospital["year"], "hospital_id", "n", "actual", (F.col("n") * F.col("mean_fee")).alias("expected"))
    out = joined.groupBy("year", "hospital_id").agg(
        F.sum("n").cast("bigint").alias("stays"), F.sum("actual").cast("decimal(28,2)").alias("actual_fee"),
        F.sum("expected").alias("expected_fee"))
    index = F.when(F.col("expected_fee") != 0, F.col("actual_fee").cast("double") / F.col("expected_fee"))
    return out.withColumn("cost_index", index)


READMISSION_DAYS = 30


def readmissions_within_30_days(inpatient: DataFrame, days: int = READMISSION_DAYS) -> DataFrame:
    """Stays followed by another admission of the same person within ``days`` days of discharge.

    A stay counts when both dates are valid and discharge is not before
    admission; a readmission is any stay with a valid admission date strictly
    after the discharge day and at most ``days`` days later. Per discharge year
    and disease: stays, readmitted stays and their share.

    The search runs over distinct (person, day) events rather than stays: a
    person's window holds at most one admission and one discharge row per
    calendar day, so it stays bounded by the calendar however many stays one
    person has, and no pairs of stays are formed.
    """
    parsed = inpatient.select("person_id", "disease_name", stay_date("admit_date").alias("admit"),
                              stay_date("discharge_date").alias("discharge"))
    stays = parsed.filter(F.col("admit").isNotNull() & F.col("discharge").isNotNull()
                          & (F.col("discharge") >= F.col("admit")))
    admits = parsed.filter(F.col("admit").isNotNull()).select(
        "person_id", F.col("admit").alias("day"), F.lit(0).alias("kind")).distinct()
    discharges = stays.select("person_id", F.col("discharge").alias("day"), F.lit(1).alias("kind")).distinct()
    # From the last day back, discharges before admissions of the same day: the rows already
    # seen are strictly later, and their minimum is kept running.
    w = Window.partitionBy("person_id").orderBy(F.desc("day"), F.desc("kind")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    events = admits.unionByName(discharges)
    next_admit = F.min(F.when(F.col("kind") == 0, F.col("day"))).over(w)
    nexts = events.select("person_id", "day", "kind", next_admit.alias("next_admit")) \
        .filter(F.col("kind") == 1).select("person_id", F.col("day").alias("discharge"), "next_admit")
    flagged = stays.join(nexts, ["person_id", "discharge"])
    readmitted = F.coalesce(F.datediff("next_admit", "discharge") <= days, F.lit(False))
    out = flagged.groupBy(F.year("discharge").alias("year"), "disease_name").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(readmitted).alias("readmitted"))
    return out.withColumn("readmission_rate", (F.col("readmitted") / F.col("stays")).cast("double"))


def stays_with_dates(inpatient: DataFrame) -> DataFrame:
    """Stays with both dates valid, with parsed dates, stay_days and the stay year."""
    parsed = inpatient.select("*", stay_date("admit_date").alias("admit"),
                              stay_date("discharge_date").alias("discharge"))
    parsed = parsed.filter(F.col("admit").isNotNull() & F.col("discharge").isNotNull())
    return parsed.withColumn("stay_days", days_between("admit", "discharge").cast("int")) \
        .withColumn("year", stay_year("admit_date"))


def stay_length_distribution(inpatient: DataFrame) -> DataFrame:
    """Stays per admission year and length-of-stay band, with the mean length."""
    stays = stays_with_dates(inpatient.select("admit_date", "discharge_date"))
    return stays.groupBy(F.year("admit").alias("year"), stay_band("stay_days").alias("stay_band")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg("stay_days").cast("double").alias("mean_days"))


def chronic_stay_share_by_year(inpatient: DataFrame, chronic: DataFrame) -> DataFrame:
    """Share of each admission year's stays whose person holds a registration valid that year."""
    stays = inpatient.filter(F.col("admit_date").isNotNull()).select(
        stay_year("admit_date").alias("year"), "person_id", money0("pooled_paid").alias("paid"))
    covered = chronic_person_years(chronic, stays.select("year", "person_id").distinct()) \
        .withColumn("chronic", F.lit(1))
    flagged = stays.join(covered, ["year", "person_id"], "left")
    is_chronic = F.col("chronic").isNotNull()
    counts = flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(is_chronic).alias("chronic_stays"),
        F.sum(F.when(is_chronic, F.col("paid")).otherwise(F.lit(0).cast("decimal(18,2)")))
         .cast("decimal(28,2)").alias("pooled_chronic"))
    return counts.select("year", "stays", "chronic_stays",
                         (F.col("chronic_stays") / F.col("stays")).cast("double").alias("share"), "pooled_chronic")


def top_hospitals_by_spending(inpatient: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hospitals with the largest pooled payments per admission year, ties kept."""
    stays = inpatient.filter(F.col("admit_date").isNotNull())
    sums = stays.groupBy(stay_year("admit_date").alias("year"), "hospital_id").agg(
        F.sum(money0("pooled_paid")).cast("decimal(28,2)").alias("pooled_paid"),
        F.count(F.lit(1)).alias("stays"))
    return top_k(sums, ["year"], "pooled_paid", k).select("year", "rank", "hospital_id", "pooled_paid", "stays")


def disease_cost_by_year(inpatient: DataFrame) -> DataFrame:
    """Total fees, pooled payments and stays per admission year and exact disease name."""
    return inpatient.groupBy(stay_year("admit_date").alias("year"), "disease_name").agg(
        F.sum(money0("total_fee")).cast("decimal(28,2)").alias("total_fee"),
        F.sum(money0("pooled_paid")).cast("decimal(28,2)").alias("pooled_paid"),
        F.count(F.lit(1)).alias("visits"))


def disease_cost_ranks(inpatient: DataFrame) -> DataFrame:
    """``disease_cost_by_year`` with competition ranks by total fee, pooled payment and stays."""
    costs = disease_cost_by_year(inpatient)
    for measure, name in (("total_fee", "rank_total"), ("pooled_paid", "rank_pooled"), ("visits", "rank_visits")):
        costs = rank_desc(costs, ["year"], measure, name)
    return costs


def top_diseases_by_year(inpatient: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest diseases of each admission year by total fee, ties kept."""
    costs = disease_cost_by_year(inpatient.filter(F.col("admit_date").isNotNull())) \
        .filter(F.col("year").isNotNull())
    return top_k(costs, ["year"], "total_fee", k).select("year", "rank", "disease_name", "total_fee", "visits")


def disease_cohorts(inpatient: DataFrame, diseases: Sequence[str] = COHORT_DISEASES) -> DataFrame:
    """Visit ids of every stay whose disease name is exactly one of ``diseases``."""
    return inpatient.filter(F.col("disease_name").isin(*diseases)).select("disease_name", "visit_id")


def disease_group_costs_by_year(inpatient: DataFrame) -> DataFrame:
    """Stays and pooled payments per admission year and ICD chapter group."""
    stays = inpatient.filter(F.col("admit_date").isNotNull())
    return stays.groupBy(stay_year("admit_date").alias("year"), dx_group("disease_code").alias("dx_group")).agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum(money0("pooled_paid")).cast("decimal(28,2)").alias("pooled_paid"))


def stay_cost_quantiles_by_disease(inpatient: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile pooled payment per disease.

    The quantile sketches merge across tasks, so a disease holding most stays
    is still summarised without gathering its rows in one place.
    """
    stays = inpatient.filter(F.col("pooled_paid").isNotNull())
    q = F.percentile_approx("pooled_paid", [0.5, 0.9, 0.99], accuracy)
    out = stays.groupBy("disease_name").agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return out.select("disease_name", "stays", *[F.col("q")[i].cast("decimal(18,2)").alias(n)
                                                 for i, n in enumerate(("p50", "p90", "p99"))])


def _age_sql(fact: str) -> str:
    return f"""
SELECT f.year, {S.age_band('f.year - m.birth_year')} AS age_band,
       CAST(sum(f.pooled_paid) AS DECIMAL(28,2)) AS pooled_paid, count(*) AS visits
FROM ({fact}) f JOIN {S.MEMBERS} m USING (person_id)
WHERE m.birth_year IS NOT NULL AND f.year - m.birth_year BETWEEN 0 AND 149
GROUP BY 1, 2
"""


INPATIENT_BY_AGE_SQL = _age_sql(
    f"SELECT {S.stay_year('admit_date')} AS year, person_id, pooled_paid FROM inpatient"
    " WHERE pooled_paid IS NOT NULL AND admit_date IS NOT NULL")

OUTPATIENT_BY_AGE_SQL = _age_sql(
    f"SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id, pooled_paid FROM {S.OUTPATIENT}"
    " WHERE pooled_paid IS NOT NULL AND period IS NOT NULL")

PER_CAPITA_SPENDING_BY_AGE_BAND_SQL = f"""
WITH p AS ({AGE_BAND_DISTRIBUTION_SQL}), i AS ({INPATIENT_BY_AGE_SQL}), o AS ({OUTPATIENT_BY_AGE_SQL})
SELECT p.year, p.age_band, p.members,
       CAST(coalesce(i.pooled_paid, 0) AS DECIMAL(28,2)) AS in_pooled,
       CAST(coalesce(o.pooled_paid, 0) AS DECIMAL(28,2)) AS out_pooled,
       CAST(coalesce(i.pooled_paid, 0) + coalesce(o.pooled_paid, 0) AS DOUBLE) / p.members AS per_capita
FROM p LEFT JOIN i USING (year, age_band) LEFT JOIN o USING (year, age_band)
"""

SPENDING_BY_HOSPITAL_GRADE_SQL = f"""
SELECT {S.stay_year('admit_date')} AS year, {S.grade_label('hospital_grade')} AS grade, count(*) AS stays,
       CAST(sum(coalesce(total_fee, 0)) AS DECIMAL(28,2)) AS total_fee,
       CAST(sum(coalesce(pooled_paid, 0)) AS DECIMAL(28,2)) AS pooled_paid
FROM inpatient GROUP BY 1, 2
"""

DRUG_SHARE_BY_HOSPITAL_GRADE_SQL = f"""
SELECT {S.stay_year('admit_date')} AS year, {S.grade_label('hospital_grade')} AS grade, count(*) AS stays,
       CAST(sum(coalesce(total_fee, 0)) AS DECIMAL(28,2)) AS total_fee,
       CAST(sum(coalesce(drug_fee, 0)) AS DECIMAL(28,2)) AS drug_fee,
       CASE WHEN sum(coalesce(total_fee, 0)) <> 0
            THEN CAST(sum(coalesce(drug_fee, 0)) AS DOUBLE) / CAST(sum(coalesce(total_fee, 0)) AS DOUBLE) END AS drug_share
FROM inpatient GROUP BY 1, 2
"""

CLAIM_LAG_BY_YEAR_SQL = f"""
WITH s AS (SELECT {S.stay_date('discharge_date')} AS d,
                  DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) AS r,
                  coalesce(pooled_paid, 0) AS p FROM inpatient),
l AS (SELECT CAST(year(d) AS INTEGER) AS year, CAST(r - d AS INTEGER) AS lag, p FROM s WHERE d IS NOT NULL)
SELECT year, count(*) AS stays, avg(lag) AS mean_lag_days, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag > 200) AS late_claims,
       CAST(coalesce(sum(p) FILTER (WHERE lag > 200), 0) AS DECIMAL(28,2)) AS late_pooled,
       count(*) FILTER (WHERE lag > 200) / count(*) AS late_share
FROM l GROUP BY 1
"""

REIMBURSEMENT_BY_HOSPITAL_GRADE_SQL = f"""
SELECT {S.stay_year('admit_date')} AS year, {S.grade_label('hospital_grade')} AS grade, count(*) AS stays,
       avg(CAST(CASE WHEN reimburse_ratio > 1 THEN reimburse_ratio / 100 ELSE reimburse_ratio END AS DOUBLE)) AS mean_ratio,
       CAST(sum(coalesce(total_fee, 0)) AS DECIMAL(28,2)) AS total_fee,
       CAST(sum(coalesce(pooled_paid, 0)) AS DECIMAL(28,2)) AS pooled_paid,
       CASE WHEN sum(coalesce(total_fee, 0)) <> 0
            THEN CAST(sum(coalesce(pooled_paid, 0)) AS DOUBLE) / CAST(sum(coalesce(total_fee, 0)) AS DOUBLE) END AS pooled_share
FROM inpatient GROUP BY 1, 2
"""

HOSPITAL_COST_INDEX_SQL = f"""
WITH s AS (SELECT {S.stay_year('admit_date')} AS year, hospital_id, disease_name, coalesce(total_fee, 0) AS fee
           FROM inpatient WHERE admit_date IS NOT NULL),
d AS (SELECT year, disease_name, CAST(sum(fee) AS DOUBLE) / count(*) AS mean_fee FROM s GROUP BY 1, 2),
h AS (SELECT year, hospital_id, disease_name, count(*) AS n, sum(fee) AS actual FROM s GROUP BY 1, 2, 3),
j AS (SELECT h.year, h.hospital_id, h.n, h.actual, h.n * d.mean_fee AS expected
      FROM h JOIN d ON h.year IS NOT DISTINCT FROM d.year AND h.disease_name IS NOT DISTINCT FROM d.disease_name),
o AS (SELECT year, hospital_id, CAST(sum(n) AS BIGINT) AS stays, CAST(sum(actual) AS DECIMAL(28,2)) AS actual_fee,
             sum(expected) AS expected_fee FROM j GROUP BY 1, 2)
SELECT *, CASE WHEN expected_fee <> 0 THEN CAST(actual_fee AS DOUBLE) / expected_fee END AS cost_index FROM o
"""

READMISSIONS_WITHIN_30_DAYS_SQL = f"""
WITH p AS (SELECT person_id, disease_name, {S.stay_date('admit_date')} AS admit,
                  {S.stay_date('discharge_date')} AS discharge FROM inpatient),
s AS (SELECT * FROM p WHERE admit IS NOT NULL AND discharge IS NOT NULL AND discharge >= admit),
a AS (SELECT DISTINCT person_id, admit FROM p WHERE admit IS NOT NULL),
f AS (SELECT s.*, EXISTS (SELECT 1 FROM a WHERE a.person_id = s.person_id AND a.admit > s.discharge
                                             AND a.admit <= s.discharge + 30) AS r FROM s)
SELECT CAST(year(discharge) AS INTEGER) AS year, disease_name, count(*) AS stays,
       count(*) FILTER (WHERE r) AS readmitted, count(*) FILTER (WHERE r) / count(*) AS readmission_rate
FROM f GROUP BY 1, 2
"""

STAY_LENGTH_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT {S.stay_date('admit_date')} AS a, {S.stay_date('discharge_date')} AS d FROM inpatient),
t AS (SELECT year(a) AS year, CAST(d - a AS INTEGER) AS days FROM s WHERE a IS NOT NULL AND d IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year,
       CASE WHEN days < 7 THEN 'l_o_w' WHEN days <= 14 THEN 'l_w_w' WHEN days <= 21 THEN 'l_t_w'
            WHEN days <= 30 THEN 'l_o_m' ELSE 'm_o_m' END AS stay_band,
       count(*) AS stays, avg(days) AS mean_days
FROM t GROUP BY 1, 2
"""

CHRONIC_STAY_SHARE_BY_YEAR_SQL = f"""
WITH s AS (SELECT {S.stay_year('admit_date')} AS year, person_id, coalesce(pooled_paid, 0) AS paid
           FROM inpatient WHERE admit_date IS NOT NULL),
r AS (SELECT DISTINCT person_id, {S.stay_year('start_date')} AS sy, {S.stay_year('end_date')} AS ey FROM chronic),
f AS (SELECT s.*, EXISTS (SELECT 1 FROM r WHERE r.person_id = s.person_id AND r.sy <= s.year AND r.ey >= s.year) AS c
      FROM s)
SELECT year, count(*) AS stays, count(*) FILTER (WHERE c) AS chronic_stays,
       count(*) FILTER (WHERE c) / count(*) AS share,
       CAST(coalesce(sum(paid) FILTER (WHERE c), 0) AS DECIMAL(28,2)) AS pooled_chronic
FROM f GROUP BY 1
"""

TOP_HOSPITALS_BY_SPENDING_SQL = f"""
WITH h AS (SELECT {S.stay_year('admit_date')} AS year, hospital_id,
                  CAST(sum(coalesce(pooled_paid, 0)) AS DECIMAL(28,2)) AS pooled_paid, count(*) AS stays
           FROM inpatient WHERE admit_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY pooled_paid DESC) AS INTEGER) AS rank FROM h)
SELECT year, rank, hospital_id, pooled_paid, stays FROM r WHERE rank <= 10
"""

DISEASE_COST_BY_YEAR_SQL = f"""
SELECT {S.stay_year('admit_date')} AS year, disease_name,
       CAST(sum(coalesce(total_fee, 0)) AS DECIMAL(28,2)) AS total_fee,
       CAST(sum(coalesce(pooled_paid, 0)) AS DECIMAL(28,2)) AS pooled_paid, count(*) AS visits
FROM inpatient GROUP BY 1, 2
"""

DISEASE_COST_RANKS_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY total_fee DESC) AS INTEGER) AS rank_total,
       CAST(rank() OVER (PARTITION BY year ORDER BY pooled_paid DESC) AS INTEGER) AS rank_pooled,
       CAST(rank() OVER (PARTITION BY year ORDER BY visits DESC) AS INTEGER) AS rank_visits
FROM ({DISEASE_COST_BY_YEAR_SQL})
"""

TOP_DISEASES_BY_YEAR_SQL = f"""
SELECT year, rank_total AS rank, disease_name, total_fee, visits FROM ({DISEASE_COST_RANKS_SQL})
WHERE year IS NOT NULL AND rank_total <= 10
"""

DISEASE_COHORTS_SQL = """
SELECT disease_name, visit_id FROM inpatient WHERE disease_name IN ('脑梗死', '高血压', '腰椎间盘突出')
"""

DISEASE_GROUP_COSTS_BY_YEAR_SQL = f"""
SELECT {S.stay_year('admit_date')} AS year, {S.dx_group('disease_code')} AS dx_group, count(*) AS stays,
       CAST(sum(coalesce(pooled_paid, 0)) AS DECIMAL(28,2)) AS pooled_paid
FROM inpatient WHERE admit_date IS NOT NULL GROUP BY 1, 2
"""
