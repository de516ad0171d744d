"""Regular payers by age for the coming years, from how people joined, stayed and left before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.rules import age_band
from fundlens.plans.ledger import BASIC_COVER, REGULAR_PAYMENT, in_years
from fundlens.plans.membership import AGE_BAND_DISTRIBUTION_SQL, AGE_HISTOGRAM_SQL, PAYER_AGES_SQL, payer_ages
from fundlens.plans import sql_common as S

OLDEST = 149


def payer_moves(contributions: DataFrame, members: DataFrame, base_year: int = 2015, history: int = 3) -> DataFrame:
    """Per age, over the year pairs up to ``base_year``: payers (``present``), those of them who also paid in
    the next year (``stayed``), and people who paid in the second year only (``joined``, at their age then).
    """
    first = base_year - history
    ages = payer_ages(in_years(contributions, first, base_year), members, REGULAR_PAYMENT, BASIC_COVER)
    # A person has one row per year of the history at most.
    person = Window.partitionBy("person_id").orderBy("year")
    seen = ages.filter(F.col("age").between(0, OLDEST)).select(
        "year", "age", F.lead("year").over(person).alias("next"), F.lag("year").over(person).alias("previous"))
    is_start, is_end = F.col("year") < base_year, F.col("year") > first
    stayed = F.col("next") == F.col("year") + 1
    known_before = F.coalesce(F.col("previous") == F.col("year") - 1, F.lit(False))
    return seen.groupBy("age").agg(F.count_if(is_start).alias("present"), F.count_if(is_start & stayed).alias("stayed"),
                                   F.count_if(is_end & ~known_before).alias("joined"))


def membership_projection(report: DataFrame, moves: DataFrame, base_year: int = 2015, years: int = 5,
                          history: int = 3) -> DataFrame:
    """Expected payers per following year and age band, beside ageing alone and the real counts.

    ``report`` holds members per year and exact age. Each year everyone grows a year older, the part
    of their band that used to stay is kept, and the usual joiners are added.
    """
    bands = moves.groupBy(age_band("age").alias("age_band")).agg(F.sum("present").alias("n"), F.sum("stayed").alias("k"))
    # Three lists of at most 150 ages or ten bands.
    stay = {r["age_band"]: r["k"] / r["n"] for r in bands.filter("n > 0").collect()}
    joined = {r["age"]: r["joined"] / history for r in moves.filter("joined > 0").collect()}
    counts = {r["age"]: float(r["members"]) for r in report.filter(
        (F.col("year") == base_year) & F.col("age").between(0, OLDEST)).collect()}
    rows = []
    for year in range(base_year + 1, base_year + years + 1):
        kept = {age + 1: n * stay.get(_band(age), 1.0) for age, n in counts.items() if age < OLDEST}
        counts = {age: kept.get(age, 0.0) + joined.get(age, 0.0) for age in sorted(kept.keys() | joined.keys())}
        rows += [(year, band, sum(n for age, n in counts.items() if _band(age) == band)) for band in range(10)]
    spark = report.sparkSession
    expected = spark.createDataFrame([(y, b, float(n)) for y, b, n in rows], "year int, age_band int, expected double")

    ahead = report.filter(F.col("year") == base_year).select(
        F.explode(F.sequence(F.lit(1), F.lit(years))).alias("k"), "age", "members")
    aged = ahead.groupBy((F.col("k") + base_year).alias("year"),
                         age_band(F.col("age") + F.col("k"), out_of_range="top").alias("age_band")).agg(F.sum("members").alias("aged_only"))
    banded = report.filter(F.col("age").between(0, OLDEST)).groupBy("year", age_band("age").alias("age_band"))
    actual = banded.agg(F.sum("members").alias("found"))
    known = actual.select("year", F.lit(0).alias("none")).distinct()
    return expected.join(aged, ["year", "age_band"], "left").join(actual, ["year", "age_band"], "left") \
        .join(known, "year", "left").select("year", "age_band", "expected",
                                            F.coalesce("aged_only", F.lit(0)).cast("bigint").alias("aged_only"),
                                            F.coalesce("found", "none").cast("bigint").alias("actual"))


def _band(age: int) -> int:
    """The age band of ``rules.age_band`` for ages from 0 to 149."""
    return 0 if age < 20 else min(age // 10 - 1, 9)


MEMBERSHIP_PROJECTION_SQL = f"""
WITH RECURSIVE p AS (SELECT year, person_id, age FROM ({PAYER_AGES_SQL}) WHERE age BETWEEN 0 AND 149 AND year BETWEEN 2012 AND 2015),
s AS (SELECT {S.age_band('p.age')} AS age_band, count(q.person_id) / CAST(count(*) AS DOUBLE) AS stay
      FROM p LEFT JOIN p q ON q.person_id = p.person_id AND q.year = p.year + 1 WHERE p.year < 2015 GROUP BY 1),
j AS (SELECT p.age, count(*) / 3.0 AS joined FROM p LEFT JOIN p q ON q.person_id = p.person_id AND q.year = p.year - 1
      WHERE p.year > 2012 AND q.person_id IS NULL GROUP BY 1),
h AS ({AGE_HISTOGRAM_SQL}),
a AS (SELECT CAST(range AS INTEGER) AS age FROM range(150)),
e AS (SELECT 2015 AS year, a.age, CAST(coalesce(h.members, 0) AS DOUBLE) AS n FROM a LEFT JOIN h ON h.age = a.age AND h.year = 2015
      UNION ALL
      SELECT e.year + 1, a.age, coalesce(e.n * CASE WHEN e.age = a.age - 1 THEN coalesce(s.stay, 1) END, 0) + coalesce(j.joined, 0)
      FROM a JOIN e ON e.age = CASE WHEN a.age = 0 THEN 149 ELSE a.age - 1 END
      LEFT JOIN s ON s.age_band = {S.age_band('e.age')} LEFT JOIN j ON j.age = a.age WHERE e.year < 2020),
x AS (SELECT year, {S.age_band('age')} AS age_band, sum(n) AS expected FROM e WHERE year > 2015 GROUP BY 1, 2),
o AS (SELECT 2015 + k AS year, coalesce({S.age_band('age + k')}, 9) AS age_band, sum(members) AS aged_only
      FROM h, (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS k) WHERE year = 2015 GROUP BY 1, 2),
r AS ({AGE_BAND_DISTRIBUTION_SQL})
SELECT CAST(x.year AS INTEGER) AS year, x.age_band, x.expected, CAST(coalesce(o.aged_only, 0) AS BIGINT) AS aged_only,
       CASE WHEN x.year IN (SELECT year FROM r) THEN coalesce(r.members, 0) END AS actual
FROM x LEFT JOIN o USING (year, age_band) LEFT JOIN r USING (year, age_band)
"""
