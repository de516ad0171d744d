"""Claim audits: bills against claims, overlapping stays, item prices, and the reserve for late claims."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import stay_date, stay_year
from fundlens.functions.rules import fee_amount, fee_is_malformed
from fundlens.plans import sql_common as S
from fundlens.plans.claims import utc_date
from fundlens.plans.fees import fee_breakdown
from fundlens.plans.ledger import money0

_QUANTITY = r"^[0-9]+(\.[0-9]+)?$"


def stay_bill_reconciliation(inpatient: DataFrame, stay_lines: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Every stay's claimed fees beside the sum of its billed lines.

    The status is ``no_stay`` for lines without a stay, ``no_lines`` for stays
    without a readable line, ``match`` when total and drug fees agree to the cent,
    and ``differs`` otherwise, a missing claimed fee included.
    """
    claimed = inpatient.select("visit_id", F.col("total_fee").alias("claimed_total"),
                               F.col("drug_fee").alias("claimed_drug"), F.lit(True).alias("has_stay"))
    billed = fee_breakdown(stay_lines, drug_catalog).select(
        "visit_id", F.col("total").alias("billed_total"), F.col("drug").alias("billed_drug"),
        F.lit(True).alias("has_lines"))
    same = (F.col("claimed_total") == F.col("billed_total")) & (F.col("claimed_drug") == F.col("billed_drug"))
    status = (F.when(F.col("has_stay").isNull(), "no_stay").when(F.col("has_lines").isNull(), "no_lines")
              .when(same, "match").otherwise("differs"))
    return claimed.join(billed, "visit_id", "full").select(
        "visit_id", "claimed_total", "billed_total", "claimed_drug", "billed_drug", status.alias("status"))


def _with_overlaps(stays: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add how many other stays with equal ``keys`` each stay overlaps.

    They are the stays admitted before its discharge, less those discharged by
    its admission. Both are running counts over days, so no pairs are formed.
    """
    one, none = F.lit(1), F.lit(0)
    same_day = (F.col("admit_date") == F.col("discharge_date")).cast("int")
    events = stays.select(*keys, F.col("admit_date").alias("day"), one.alias("came"), none.alias("went"),
                          same_day.alias("same_day")).unionByName(
        stays.select(*keys, F.col("discharge_date").alias("day"), none.alias("came"), one.alias("went"),
                     none.alias("same_day")))
    daily = events.groupBy(*keys, "day").agg(*[F.sum(c).alias(c) for c in ("came", "went", "same_day")])
    w = Window.partitionBy(*keys).orderBy("day")
    counts = daily.select(
        *keys, "day", F.coalesce(F.sum("came").over(w.rowsBetween(Window.unboundedPreceding, -1)), none).alias("_came"),
        # Stays without a night on this very day have not been counted as admitted before it.
        F.sum("went").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_went"), F.col("same_day").alias("_same_day"))
    out = stays.join(counts.select(*keys, F.col("day").alias("discharge_date"), "_came"), [*keys, "discharge_date"]) \
        .join(counts.select(*keys, F.col("day").alias("admit_date"), "_went", "_same_day"), [*keys, "admit_date"])
    others = F.col("_came") - F.col("_went") + F.when(same_day == 1, F.col("_same_day")).otherwise(F.lit(-1))
    return out.withColumn(name, others.cast("bigint")).drop("_came", "_went", "_same_day")


def overlapping_stays(inpatient: DataFrame) -> DataFrame:
    """Stays during which the same person was admitted elsewhere or again.

    Two stays overlap when each begins before the day the other ends, so a
    transfer is none. Stays need two valid dates in order. ``elsewhere`` counts
    the overlapping stays at other hospitals.
    """
    stays = inpatient.select("visit_id", "person_id", "hospital_id", stay_date("admit_date").alias("admit_date"),
                             stay_date("discharge_date").alias("discharge_date"), "pooled_paid") \
        .filter(F.col("discharge_date") >= F.col("admit_date"))
    counted = _with_overlaps(stays, ["person_id"], "overlaps").filter(F.col("overlaps") > 0)
    # All of a stay's partners overlap something too, so the others can be left out here.
    counted = _with_overlaps(counted, ["person_id", "hospital_id"], "here")
    return counted.select("visit_id", "person_id", "hospital_id", "admit_date", "discharge_date", "pooled_paid",
                          "overlaps", (F.col("overlaps") - F.col("here")).alias("elsewhere"))


def item_prices_by_hospital(inpatient: DataFrame, stay_lines: DataFrame) -> DataFrame:
    """Each hospital's yearly unit price of every billed item against the price over all hospitals.

    Lines need a readable positive fee and quantity, and a stay with an
    admission date. They are summed per stay and item before they meet the stays.
    """
    quantity = F.trim("quantity")
    units = F.when(quantity.rlike(_QUANTITY), quantity.try_cast("double"))
    lines = stay_lines.filter(~fee_is_malformed("fee")).select(
        "visit_id", "item_id", units.alias("units"), fee_amount("fee").alias("fee"))
    billed = lines.filter((F.col("units") > 0) & (F.col("fee") > 0)).groupBy("visit_id", "item_id").agg(
        F.sum("units").alias("units"), F.sum("fee").alias("fee"))
    stays = inpatient.filter(F.col("admit_date").isNotNull()).select(
        "visit_id", "hospital_id", stay_year("admit_date").alias("year"))
    sums = billed.join(stays, "visit_id").groupBy("year", "item_id", "hospital_id").agg(
        F.sum("units").alias("units"), F.sum("fee").cast("decimal(28,2)").alias("fee"))
    everywhere = Window.partitionBy("year", "item_id")
    unit_price = F.col("fee").cast("double") / F.col("units")
    usual_price = F.sum("fee").over(everywhere).cast("double") / F.sum("units").over(everywhere)
    return sums.select("*", unit_price.alias("unit_price"), usual_price.alias("usual_price")) \
        .withColumn("price_ratio", F.col("unit_price") / F.col("usual_price"))


def claims_reserve_by_year(inpatient: DataFrame, valuation_year: int = 2016) -> DataFrame:
    """Reserve for inpatient claims not yet received at a year's end, by the chain-ladder method.

    Claims are summed per admission year and year of receipt first; all further
    steps work on that triangle, which the calendar bounds. ``received_later``
    shows what really came after the valuation year.
    """
    v = valuation_year
    claims = inpatient.select(stay_year("admit_date").alias("year"), F.year(utc_date(F.col("received_at"))).alias("got"),
                              money0("pooled_paid").alias("paid")).filter(F.col("year") <= v)
    zero = F.lit(0).cast("decimal(28,2)")
    part = lambda known: F.sum(F.when(known, F.col("paid")).otherwise(zero)).cast("decimal(28,2)")
    sums = claims.groupBy("year", "got").agg(F.sum("paid").cast("decimal(28,2)").alias("paid"))
    origins = sums.groupBy("year").agg(part(F.col("got") <= v).alias("received"), part(F.col("got") > v).alias("received_later"))

    increments = sums.filter(F.col("got") <= v).groupBy(
        "year", F.greatest(F.col("got") - F.col("year"), F.lit(0)).alias("delay")).agg(F.sum("paid").alias("paid"))
    cells = origins.select("year", F.explode(F.sequence(F.lit(0), v - F.col("year"))).alias("delay")) \
        .join(increments, ["year", "delay"], "left")
    by_delay = Window.partitionBy("year").orderBy("delay")
    so_far = F.sum(F.coalesce("paid", zero)).over(by_delay)
    triangle = cells.select("year", "delay", so_far.alias("now")).withColumn("next", F.lead("now").over(by_delay))
    now, after = F.sum("now"), F.sum("next")
    factors = triangle.filter(F.col("next").isNotNull()).groupBy("delay").agg(
        F.when(now != 0, after.cast("double") / now.cast("double")).otherwise(1.0).alias("factor"))

    # The earliest year has the longest row of the triangle, so its factors are all there are.
    open_delays = origins.select("year", F.explode(F.sequence(v - F.col("year"), F.lit(v))).alias("delay"))
    growth = open_delays.join(factors, "delay").groupBy("year").agg(F.product("factor").alias("growth"))
    ultimate = F.col("received").cast("double") * F.coalesce("growth", F.lit(1.0))
    return origins.join(growth, "year", "left").select(
        "year", "received", ultimate.alias("ultimate"),
        F.round(ultimate - F.col("received").cast("double"), 2).alias("reserve"), "received_later")


STAY_BILL_RECONCILIATION_SQL = f"""
SELECT visit_id, i.total_fee AS claimed_total, f.total AS billed_total, i.drug_fee AS claimed_drug, f.drug AS billed_drug,
       CASE WHEN i.person_id IS NULL THEN 'no_stay' WHEN f.total IS NULL THEN 'no_lines'
            WHEN i.total_fee = f.total AND i.drug_fee = f.drug THEN 'match' ELSE 'differs' END AS status
FROM inpatient i FULL JOIN {S.FEES} f USING (visit_id)
"""

OVERLAPPING_STAYS_SQL = f"""
WITH p AS (SELECT visit_id, person_id, hospital_id, {S.stay_date('admit_date')} AS admit_date,
                  {S.stay_date('discharge_date')} AS discharge_date, pooled_paid FROM inpatient),
s AS (SELECT * FROM p WHERE discharge_date >= admit_date)
SELECT a.*, count(*) AS overlaps, count(*) FILTER (WHERE b.hospital_id <> a.hospital_id) AS elsewhere
FROM s a JOIN s b ON a.person_id = b.person_id AND a.visit_id <> b.visit_id
  AND a.admit_date < b.discharge_date AND b.admit_date < a.discharge_date
GROUP BY ALL
"""

ITEM_PRICES_BY_HOSPITAL_SQL = f"""
WITH l AS (SELECT visit_id, item_id, amount, CASE WHEN regexp_full_match(trim(quantity), '[0-9]+(\\.[0-9]+)?')
                                                  THEN CAST(trim(quantity) AS DOUBLE) END AS q FROM {S.LINES} WHERE NOT bad),
h AS (SELECT {S.stay_year('i.admit_date')} AS year, item_id, hospital_id, sum(q) AS units,
             CAST(sum(amount) AS DECIMAL(28,2)) AS fee
      FROM l JOIN inpatient i USING (visit_id) WHERE q > 0 AND amount > 0 AND i.admit_date IS NOT NULL GROUP BY 1, 2, 3),
u AS (SELECT year, item_id, CAST(sum(fee) AS DOUBLE) / sum(units) AS usual_price FROM h GROUP BY 1, 2)
SELECT h.*, CAST(fee AS DOUBLE) / units AS unit_price, usual_price, CAST(fee AS DOUBLE) / units / usual_price AS price_ratio
FROM h JOIN u ON h.year IS NOT DISTINCT FROM u.year AND h.item_id = u.item_id
"""

CLAIMS_RESERVE_BY_YEAR_SQL = f"""
WITH s AS (SELECT {S.stay_year('admit_date')} AS o, CAST(year(timezone('UTC', received_at)) AS INTEGER) AS r,
                  coalesce(pooled_paid, 0) AS p FROM inpatient),
y AS (SELECT o, coalesce(sum(p) FILTER (WHERE r <= 2016), 0) AS received,
             coalesce(sum(p) FILTER (WHERE r > 2016), 0) AS received_later FROM s WHERE o <= 2016 GROUP BY 1),
c AS (SELECT y.o, d.range AS d, (SELECT coalesce(sum(p), 0) FROM s WHERE s.o = y.o AND r <= 2016
                                 AND greatest(r - s.o, 0) <= d.range) AS total
      FROM y JOIN range(0, 100) d ON y.o + d.range <= 2016),
f AS (SELECT a.d, CASE WHEN sum(a.total) = 0 THEN 1 ELSE CAST(sum(b.total) AS DOUBLE) / CAST(sum(a.total) AS DOUBLE) END AS f
      FROM c a JOIN c b ON a.o = b.o AND b.d = a.d + 1 GROUP BY 1),
u AS (SELECT *, CAST(received AS DOUBLE) * coalesce((SELECT product(f) FROM f WHERE d >= 2016 - y.o), 1) AS ultimate FROM y)
SELECT o AS year, received, ultimate, round(ultimate - CAST(received AS DOUBLE), 2) AS reserve, received_later FROM u
"""
