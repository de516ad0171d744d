"""Membership and age structure: status, enrollment presence and churn, age distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import period_year, stay_year
from fundlens.functions.rules import age_band, is_retired
from fundlens.operators.dedup import distinct_by
from fundlens.plans import sql_common as S
from fundlens.plans.ledger import BASIC_COVER, REGULAR_PAYMENT, in_scheme, in_years, payer_years
from fundlens.plans.people import demographics


def working_vs_retired(contributions: DataFrame, members: DataFrame,
                       insurance_type: str = BASIC_COVER) -> DataFrame:
    """Distinct payers per year split by status, derived from age and sex.

    Payer-years are reduced before the member join, so the join sees at most one
    row per person and year.
    """
    people = payer_years(contributions, insurance_type).join(demographics(members), "person_id")
    status = is_retired(F.col("year") - F.col("birth_year"), "sex")
    return people.groupBy("year", status.alias("is_retired")).agg(F.count(F.lit(1)).alias("members"))


def dependency_ratio_by_year(contributions: DataFrame, members: DataFrame,
                             insurance_type: str = BASIC_COVER) -> DataFrame:
    """Retired payers per 100 working payers, for years with working payers."""
    counts = working_vs_retired(contributions, members, insurance_type).groupBy("year").agg(
        F.sum(F.when(F.col("is_retired") == 0, F.col("members")).otherwise(0)).cast("bigint").alias("working"),
        F.sum(F.when(F.col("is_retired") == 1, F.col("members")).otherwise(0)).cast("bigint").alias("retired"))
    return counts.filter(F.col("working") > 0).select(
        "year", "working", "retired",
        (F.col("retired") * 100.0 / F.col("working")).cast("double").alias("retired_per_100"))


def enrollment_matrix(contributions: DataFrame, first: int = 2000, last: int = 2015,
                      insurance_type: str = BASIC_COVER) -> DataFrame:
    """Per person, a 0/1 presence flag for each year ``first``..``last``.

    Everyone with a ledger row appears, including people seen only outside the range.
    """
    rows = in_scheme(contributions, insurance_type).select("person_id", period_year("period").alias("year"))
    flags = [F.max(F.when(F.col("year") == y, 1).otherwise(0)).cast("int").alias(f"y{y}")
             for y in range(first, last + 1)]
    return rows.groupBy("person_id").agg(*flags)


def enrollment_churn(contributions: DataFrame, first: int = 2000, last: int = 2015,
                     insurance_type: str = BASIC_COVER) -> DataFrame:
    """People joining and lapsing each year ``first + 1``..``last``.

    Each person's present years are compared with their neighbours: a join is a
    present year whose previous year is absent, a lapse the first absent year
    after a present one. A person has at most one row per year, so the window
    groups are small.
    """
    present = payer_years(contributions, insurance_type).filter(F.col("year").between(first, last))
    w = Window.partitionBy("person_id").orderBy("year")
    marks = present.select(
        "year",
        F.lag("year").over(w).alias("prev"),
        F.lead("year").over(w).alias("next"))
    joins = marks.filter((F.col("year") > first) & (F.col("prev").isNull() | (F.col("prev") != F.col("year") - 1))) \
        .select("year", F.lit(1).alias("j"), F.lit(0).alias("l"))
    lapses = marks.filter((F.col("year") < last) & (F.col("next").isNull() | (F.col("next") != F.col("year") + 1))) \
        .select((F.col("year") + 1).alias("year"), F.lit(0).alias("j"), F.lit(1).alias("l"))
    events = joins.unionByName(lapses).groupBy("year").agg(
        F.sum("j").cast("bigint").alias("joined"), F.sum("l").cast("bigint").alias("lapsed"))
    spark = contributions.sparkSession
    years = spark.range(first + 1, last + 1).select(F.col("id").cast("int").alias("year"))
    return years.join(events, "year", "left").select(
        "year", F.coalesce("joined", F.lit(0)).cast("bigint").alias("joined"),
        F.coalesce("lapsed", F.lit(0)).cast("bigint").alias("lapsed"))


def payer_ages(contributions: DataFrame, members: DataFrame, payment_type: str,
                insurance_type: str) -> DataFrame:
    people = payer_years(contributions, insurance_type, payment_type).join(demographics(members), "person_id")
    return people.select("year", "person_id", (F.col("year") - F.col("birth_year")).cast("int").alias("age"))


def age_histogram(contributions: DataFrame, members: DataFrame, payment_type: str = REGULAR_PAYMENT,
                  insurance_type: str = BASIC_COVER) -> DataFrame:
    """Distinct regular payers per year and exact age, with no range check."""
    ages = payer_ages(contributions, members, payment_type, insurance_type)
    return ages.groupBy("year", "age").agg(F.count(F.lit(1)).alias("members"))


def age_band_distribution(contributions: DataFrame, members: DataFrame, payment_type: str = REGULAR_PAYMENT,
                          insurance_type: str = BASIC_COVER) -> DataFrame:
    """Distinct regular payers per year and age band; ages outside 0-149 are dropped."""
    ages = payer_ages(contributions, members, payment_type, insurance_type)
    banded = ages.select("year", age_band("age").alias("age_band")).filter(F.col("age_band").isNotNull())
    return banded.groupBy("year", "age_band").agg(F.count(F.lit(1)).alias("members"))


def entry_age_distribution(contributions: DataFrame, members: DataFrame, payment_type: str = REGULAR_PAYMENT,
                           insurance_type: str = BASIC_COVER) -> DataFrame:
    """People counted once, in the year and age band of their first regular payment."""
    first = payer_years(contributions, insurance_type, payment_type).groupBy("person_id") \
        .agg(F.min("year").alias("year"))
    people = first.join(demographics(members), "person_id")
    banded = people.select("year", age_band(F.col("year") - F.col("birth_year")).alias("age_band")) \
        .filter(F.col("age_band").isNotNull())
    return banded.groupBy("year", "age_band").agg(F.count(F.lit(1)).alias("members"))


def age_projection(contributions: DataFrame, members: DataFrame, base_year: int = 2015, years: int = 1,
                   payment_type: str = REGULAR_PAYMENT, insurance_type: str = BASIC_COVER) -> DataFrame:
    """The base year's regular payers aged by ``years``, with no entries or deaths, in ten bands.

    Ages that leave 0-149 are counted in the top band; every band appears.
    """
    hist = age_histogram(in_years(contributions, base_year, base_year), members, payment_type, insurance_type)
    aged = hist.select(age_band(F.col("age") + years, out_of_range="top").alias("age_band"), "members")
    sums = aged.groupBy("age_band").agg(F.sum("members").alias("members"))
    bands = contributions.sparkSession.range(10).select(F.col("id").cast("int").alias("age_band"))
    return bands.join(sums, "age_band", "left").select(
        "age_band", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"))


def registrations(chronic: DataFrame) -> DataFrame:
    """Chronic registrations once each, with start and end years from the date text."""
    regs = distinct_by(chronic, ["reg_id"])
    return regs.select("reg_id", "person_id", "disease_code",
                       stay_year("start_date").alias("start_year"), stay_year("end_date").alias("end_year"))


def chronic_members_in_year(chronic: DataFrame, year: int = 2015) -> DataFrame:
    """Distinct people with a registration valid in ``year``; an open end fails."""
    regs = registrations(chronic)
    valid = regs.filter((F.col("start_year") <= year) & (F.col("end_year") >= year))
    return valid.select("person_id").distinct()


def chronic_person_years(chronic: DataFrame, person_years: DataFrame) -> DataFrame:
    """The (year, person_id) pairs of ``person_years`` covered by a valid registration."""
    regs = registrations(chronic).select("person_id", "start_year", "end_year").distinct()
    cond = ((person_years["person_id"] == regs["person_id"])
            & (regs["start_year"] <= person_years["year"]) & (regs["end_year"] >= person_years["year"]))
    return person_years.join(regs, cond, "left_semi")


PAYER_AGES_SQL = f"""
  SELECT DISTINCT CAST(substr(c.period, 1, 4) AS INTEGER) AS year, c.person_id,
         CAST(substr(c.period, 1, 4) AS INTEGER) - m.birth_year AS age, m.sex
  FROM contributions c JOIN {S.MEMBERS} m USING (person_id)
  WHERE c.insurance_type = '310' AND c.payment_type = '10' AND m.birth_year IS NOT NULL"""

WORKING_VS_RETIRED_SQL = f"""
WITH py AS (SELECT DISTINCT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id
            FROM contributions WHERE insurance_type = '310')
SELECT py.year, CAST(py.year - m.birth_year >= CASE WHEN m.sex = '1' THEN 60 ELSE 50 END AS INTEGER) AS is_retired,
       count(*) AS members
FROM py JOIN {S.MEMBERS} m USING (person_id) WHERE m.birth_year IS NOT NULL GROUP BY 1, 2
"""

DEPENDENCY_RATIO_BY_YEAR_SQL = f"""
WITH w AS ({WORKING_VS_RETIRED_SQL}),
c AS (SELECT year, CAST(coalesce(sum(members) FILTER (WHERE is_retired = 0), 0) AS BIGINT) AS working,
             CAST(coalesce(sum(members) FILTER (WHERE is_retired = 1), 0) AS BIGINT) AS retired
      FROM w GROUP BY 1)
SELECT year, working, retired, 100.0 * retired / working AS retired_per_100 FROM c WHERE working > 0
"""

ENROLLMENT_MATRIX_SQL = "SELECT person_id, " + ", ".join(
    f"CAST(max(CASE WHEN substr(period, 1, 4) = '{y}' THEN 1 ELSE 0 END) AS INTEGER) AS y{y}"
    for y in range(2000, 2016)) + " FROM contributions WHERE insurance_type = '310' GROUP BY 1"

ENROLLMENT_CHURN_SQL = """
WITH p AS (SELECT DISTINCT person_id, CAST(substr(period, 1, 4) AS INTEGER) AS year
           FROM contributions WHERE insurance_type = '310'),
y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2001, 2016))
SELECT y.year,
  (SELECT count(*) FROM p a WHERE a.year = y.year
     AND NOT EXISTS (SELECT 1 FROM p b WHERE b.person_id = a.person_id AND b.year = y.year - 1)) AS joined,
  (SELECT count(*) FROM p a WHERE a.year = y.year - 1
     AND NOT EXISTS (SELECT 1 FROM p b WHERE b.person_id = a.person_id AND b.year = y.year)) AS lapsed
FROM y
"""

AGE_HISTOGRAM_SQL = f"SELECT year, CAST(age AS INTEGER) AS age, count(*) AS members FROM ({PAYER_AGES_SQL}) GROUP BY 1, 2"

AGE_BAND_DISTRIBUTION_SQL = f"""
SELECT year, {S.age_band('age')} AS age_band, count(*) AS members
FROM ({PAYER_AGES_SQL}) WHERE age BETWEEN 0 AND 149 GROUP BY 1, 2
"""

ENTRY_AGE_DISTRIBUTION_SQL = f"""
WITH f AS (SELECT person_id, min(CAST(substr(period, 1, 4) AS INTEGER)) AS year
           FROM contributions WHERE insurance_type = '310' AND payment_type = '10' GROUP BY 1),
a AS (SELECT f.year, f.year - m.birth_year AS age FROM f JOIN {S.MEMBERS} m USING (person_id)
      WHERE m.birth_year IS NOT NULL)
SELECT year, {S.age_band('age')} AS age_band, count(*) AS members FROM a WHERE age BETWEEN 0 AND 149 GROUP BY 1, 2
"""

AGE_PROJECTION_SQL = f"""
WITH h AS ({AGE_HISTOGRAM_SQL}),
b AS (SELECT coalesce({S.age_band('age + 1')}, 9) AS age_band, members FROM h WHERE year = 2015),
bands AS (SELECT CAST(range AS INTEGER) AS age_band FROM range(10))
SELECT bands.age_band, CAST(coalesce(sum(b.members), 0) AS BIGINT) AS members
FROM bands LEFT JOIN b USING (age_band) GROUP BY 1
"""

CHRONIC_MEMBERS_IN_YEAR_SQL = f"""
SELECT DISTINCT person_id FROM chronic
WHERE {S.stay_year('start_date')} <= 2015 AND {S.stay_year('end_date')} >= 2015
"""
