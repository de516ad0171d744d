"""Whether patients were entitled to their stays: cover for the month, and chronic registrations on the day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import period_month, stay_date
from fundlens.operators.dedup import distinct_by
from fundlens.plans import sql_common as S
from fundlens.plans.ledger import BASIC_COVER, in_scheme


def _in_force(registrations: DataFrame, days: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """How many registrations are in force on each of the ``days`` of their keys.

    Beginnings and ends are summed per day and then added up along the calendar, so no stay is paired
    with a registration and a key has at most one row per day.
    """
    change = lambda day, by: registrations.select(*keys, day.alias("day"), F.lit(by).alias("change"))
    changes = change(F.col("first_day"), 1).unionByName(change(F.date_add("last_day", 1), -1)) \
        .unionByName(days.select(*keys, "day", F.lit(0).alias("change")))
    per_day = changes.groupBy(*keys, "day").agg(F.sum("change").alias("change"))
    until = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(*keys, "day", F.sum("change").over(until).alias(name))


def stay_entitlement(inpatient: DataFrame, contributions: DataFrame, chronic: DataFrame,
                     insurance_type: str = BASIC_COVER) -> DataFrame:
    """Every stay with its cover and the person's registrations in force on the day of admission.

    ``cover`` is ``paid`` when a payment for the month of admission was posted before the claim came in,
    ``paid_later`` when all of them came after it, and ``unpaid`` without one. ``same_disease`` says whether
    a registration in force has the stay's three-character code. All are NULL without a valid date.
    """
    stays = inpatient.select("visit_id", "person_id", stay_date("admit_date").alias("day"), "pooled_paid", "received_at",
                             F.substring("disease_code", 1, 3).alias("disease_code"))
    stays = stays.withColumn("month", F.date_format("day", "yyyyMM"))
    posted = in_scheme(contributions, insurance_type).groupBy("person_id", period_month("period").alias("month")) \
        .agg(F.min("posted_at").alias("first_posted"))

    held = distinct_by(chronic, ["reg_id"]).select("person_id", "disease_code", stay_date("start_date").alias("first_day"),
                                                   stay_date("end_date").alias("last_day"))
    held = held.filter(F.col("first_day") <= F.col("last_day"))
    days = stays.dropna(subset=["day"])
    by_person = _in_force(held, days.select("person_id", "day").distinct(), ["person_id"], "registrations")
    by_code = _in_force(held, days.select("person_id", "disease_code", "day").dropna().distinct(),
                        ["person_id", "disease_code"], "same")
    found = stays.join(posted, ["person_id", "month"], "left").join(by_person, ["person_id", "day"], "left") \
        .join(by_code, ["person_id", "disease_code", "day"], "left")
    dated = lambda value: F.when(F.col("day").isNotNull(), value)
    cover = F.when(F.col("first_posted") < F.col("received_at"), "paid") \
        .when(F.col("first_posted").isNotNull(), "paid_later").otherwise("unpaid")
    return found.select("visit_id", "person_id", F.col("day").alias("admit_date"), "pooled_paid", dated(cover).alias("cover"),
                        dated(F.col("registrations")).cast("bigint").alias("registrations"),
                        dated((F.coalesce("same", F.lit(0)) > 0).cast("int")).alias("same_disease"))


STAY_ENTITLEMENT_SQL = f"""
WITH s AS (SELECT *, {S.stay_date('admit_date')} AS day FROM inpatient),
p AS (SELECT person_id, substr(period, 1, 6) AS month, min(posted_at) AS posted
      FROM contributions WHERE insurance_type = '310' GROUP BY 1, 2),
r AS (SELECT s.visit_id, count(DISTINCT c.reg_id) AS n, max(CASE WHEN c.disease_code = substr(s.disease_code, 1, 3) THEN 1 ELSE 0 END) AS same
      FROM s JOIN chronic c ON c.person_id = s.person_id AND s.day BETWEEN {S.stay_date('c.start_date')} AND {S.stay_date('c.end_date')}
      GROUP BY 1)
SELECT s.visit_id, s.person_id, s.day AS admit_date, s.pooled_paid,
       CASE WHEN s.day IS NULL THEN NULL WHEN p.posted < s.received_at THEN 'paid' WHEN p.posted IS NOT NULL THEN 'paid_later'
            ELSE 'unpaid' END AS cover,
       CASE WHEN s.day IS NOT NULL THEN coalesce(r.n, 0) END AS registrations,
       CASE WHEN s.day IS NOT NULL THEN coalesce(r.same, 0) END AS same_disease
FROM s LEFT JOIN p ON p.person_id = s.person_id AND p.month = strftime(s.day, '%Y%m') LEFT JOIN r USING (visit_id)
"""
