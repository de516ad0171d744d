"""Billed lines of a stay: fee parsing, categories, per-stay breakdowns and top items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import stay_year
from fundlens.functions.rules import FEE_CATEGORIES, fee_amount, fee_category, fee_is_malformed
from fundlens.operators.joins import code_set
from fundlens.operators.ranking import top_k
from fundlens.plans import sql_common as S

BAD_FEE = "bad_fee"


def categorised_lines(stay_lines: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Every billed line with ``amount`` (parsed fee, 0 when blank), ``category`` and ``malformed``.

    Catalog membership is a join against the distinct drug ids; Spark broadcasts
    them while they are small.
    """
    drugs = code_set(drug_catalog).withColumn("_drug", F.lit(True))
    lines = stay_lines.join(drugs, "item_id", "left")
    is_drug = F.coalesce(F.col("_drug"), F.lit(False))
    return lines.select(
        "visit_id", "item_id", "item_name", "quantity", "fee",
        fee_is_malformed("fee").alias("malformed"),
        fee_amount("fee").alias("amount"),
        fee_category(is_drug, "item_name").alias("category"))


def stay_line_rejects(stay_lines: DataFrame) -> DataFrame:
    """Lines whose fee text is present but not a plain decimal amount, kept for review."""
    return stay_lines.filter(fee_is_malformed("fee")).select(
        "visit_id", "item_id", "item_name", "fee", F.lit(BAD_FEE).alias("reason"))


def typed_lines(stay_lines: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Well-formed lines with a decimal fee and their category; repeats are kept."""
    lines = categorised_lines(stay_lines, drug_catalog).filter(~F.col("malformed"))
    return lines.select("visit_id", "item_id", "item_name", "quantity",
                        F.col("amount").alias("fee"), "category")


def breakdown_of(lines: DataFrame) -> DataFrame:
    """Per-visit category sums of typed lines (``fee``, ``category``)."""
    zero = F.lit(0).cast("decimal(18,2)")
    sums = [F.sum(F.when(F.col("category") == c, F.col("fee")).otherwise(zero)).cast("decimal(28,2)").alias(c)
            for c in FEE_CATEGORIES]
    return lines.groupBy("visit_id").agg(F.sum("fee").cast("decimal(28,2)").alias("total"), *sums)


def fee_breakdown(stay_lines: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Each stay's billed amount split into drug, treatment, bed, surgery, nursing and material.

    Every line counts, repeats included; malformed fees are left out (see
    ``stay_line_rejects``).
    """
    return breakdown_of(typed_lines(stay_lines, drug_catalog))


def fee_mix_by_disease(inpatient: DataFrame, stay_lines: DataFrame, drug_catalog: DataFrame) -> DataFrame:
    """Fee categories summed per admission year and disease, for stays with billed lines."""
    fees = fee_breakdown(stay_lines, drug_catalog)
    stays = inpatient.select("visit_id", stay_year("admit_date").alias("year"), "disease_name")
    joined = stays.join(fees, "visit_id")
    money = ["total", *FEE_CATEGORIES]
    return joined.groupBy("year", "disease_name").agg(
        F.count(F.lit(1)).alias("stays"), *[F.sum(c).cast("decimal(28,2)").alias(c) for c in money])


def top_billed_items(stay_lines: DataFrame, drug_catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` items with the largest billed amount within each fee category, ties kept."""
    lines = typed_lines(stay_lines, drug_catalog)
    per_item = lines.groupBy("category", "item_id").agg(
        F.sum("fee").cast("decimal(28,2)").alias("fee"), F.count(F.lit(1)).alias("lines"))
    return top_k(per_item, ["category"], "fee", k).select("category", "rank", "item_id", "fee", "lines")


def catalog_code_sets(drug_catalog: DataFrame, treatment_catalog: DataFrame) -> DataFrame:
    """Distinct (catalog, item_id) of the drug and treatment catalogs."""
    drugs = code_set(drug_catalog).select(F.lit("drug").alias("catalog"), "item_id")
    treatments = code_set(treatment_catalog).select(F.lit("treatment").alias("catalog"), "item_id")
    return drugs.unionByName(treatments)


FEE_BREAKDOWN_SQL = f"SELECT * FROM {S.FEES}"

STAY_LINE_REJECTS_SQL = f"SELECT visit_id, item_id, item_name, fee, 'bad_fee' AS reason FROM {S.LINES} WHERE bad"

INGEST_STAY_LINES_SQL = f"""
SELECT visit_id, item_id, item_name, quantity, amount AS fee, category FROM {S.LINES} WHERE NOT bad
"""

FEE_MIX_BY_DISEASE_SQL = f"""
SELECT {S.stay_year('i.admit_date')} AS year, i.disease_name, count(*) AS stays,
       CAST(sum(f.total) AS DECIMAL(28,2)) AS total, CAST(sum(f.drug) AS DECIMAL(28,2)) AS drug,
       CAST(sum(f.treatment) AS DECIMAL(28,2)) AS treatment, CAST(sum(f.bed) AS DECIMAL(28,2)) AS bed,
       CAST(sum(f.surgery) AS DECIMAL(28,2)) AS surgery, CAST(sum(f.nursing) AS DECIMAL(28,2)) AS nursing,
       CAST(sum(f.material) AS DECIMAL(28,2)) AS material
FROM inpatient i JOIN {S.FEES} f USING (visit_id) GROUP BY 1, 2
"""

TOP_BILLED_ITEMS_SQL = f"""
WITH t AS (SELECT category, item_id, CAST(sum(amount) AS DECIMAL(28,2)) AS fee, count(*) AS lines
           FROM {S.LINES} WHERE NOT bad GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY category ORDER BY fee DESC) AS INTEGER) AS rank FROM t)
SELECT category, rank, item_id, fee, lines FROM r WHERE rank <= 20
"""

CATALOG_CODE_SETS_SQL = """
SELECT DISTINCT 'drug' AS catalog, item_id FROM drug_catalog
UNION ALL
SELECT DISTINCT 'treatment' AS catalog, item_id FROM treatment_catalog
"""
