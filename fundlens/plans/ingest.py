"""Typed tables from the raw extracts: parsed dates, years, fees and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import birth_year, period_month, period_year, stay_date, stay_year
from fundlens.plans import sql_common as S
from fundlens.plans.membership import registrations

INPATIENT_COLUMNS = ["visit_id", "person_id", "hospital_id", "hospital_grade", "total_fee", "drug_fee",
                     "deductible", "reimburse_ratio", "pooled_paid", "admit_date", "discharge_date", "stay_year",
                     "disease_code", "disease_name", "received_at"]

LEDGER_COLUMNS = ["record_id", "person_id", "employer_id", "period", "year", "insurance_type", "payment_type",
                  "wage", "contribution_base", "amount", "pooled_in", "personal_in", "posted_at"]

OUTPATIENT_COLUMNS = ["visit_id", "person_id", "hospital_id", "total_fee", "pooled_paid", "period", "month",
                      "year", "received_at"]


def typed_inpatient(inpatient: DataFrame) -> DataFrame:
    """Every stay with typed admission and discharge dates and the stay year.

    Unparsable dates become NULL here; ``inpatient_date_rejects`` lists them.
    Text columns are kept exactly as exported.
    """
    return inpatient.select(
        "visit_id", "person_id", "hospital_id", "hospital_grade", "total_fee", "drug_fee", "deductible",
        "reimburse_ratio", "pooled_paid",
        stay_date("admit_date").alias("admit_date"), stay_date("discharge_date").alias("discharge_date"),
        stay_year("admit_date").alias("stay_year"), "disease_code", "disease_name", "received_at")


def inpatient_date_rejects(inpatient: DataFrame) -> DataFrame:
    """Stays whose present admission or discharge text is not a calendar date, with the reason."""
    bad_admit = F.col("admit_date").isNotNull() & stay_date("admit_date").isNull()
    bad_discharge = F.col("discharge_date").isNotNull() & stay_date("discharge_date").isNull()
    reason = F.when(bad_admit, "bad_admit_date").otherwise("bad_discharge_date")
    return inpatient.filter(bad_admit | bad_discharge).withColumn("reason", reason)


def typed_registrations(chronic: DataFrame) -> DataFrame:
    """One row per registration with start and end years."""
    return registrations(chronic)


def ledger_rows(contributions: DataFrame) -> DataFrame:
    """Ledger rows with the period's year, in ledger column order."""
    return contributions.withColumn("year", period_year("period")).select(*LEDGER_COLUMNS)


def outpatient_rows(outpatient: DataFrame) -> DataFrame:
    """Outpatient rows with the period's month and year split out."""
    return outpatient.withColumn("month", period_month("period")) \
        .withColumn("year", period_year("period")).select(*OUTPATIENT_COLUMNS)


def member_versions(members: DataFrame) -> DataFrame:
    """Member rows with the parsed birth year, one per (person, updated_at)."""
    return members.withColumn("birth_year", birth_year("birth_date")).select(
        "person_id", "identity_code", "employer_type", "birth_date", "birth_year", "sex", "updated_at")


def fund_assumptions_rows(fund_assumptions: DataFrame) -> DataFrame:
    return fund_assumptions.select(F.col("year").cast("int"), F.col("annual_wage").cast("decimal(18,5)"),
                                   F.col("working").cast("int"), F.col("retired").cast("int"))


def yearly_figures(average_wage: DataFrame, wage_benchmark: DataFrame, fund_assumptions: DataFrame) -> DataFrame:
    """All yearly wages and planning figures in one row per year; NULL where a source lacks the year."""
    planned = fund_assumptions.withColumnRenamed("annual_wage", "planned_wage")
    return average_wage.join(wage_benchmark, "year", "full").join(planned, "year", "full").select(
        "year", "annual_wage", "monthly_wage", "planned_wage", "working", "retired")


INGEST_INPATIENT_SQL = f"""
SELECT visit_id, person_id, hospital_id, hospital_grade, total_fee, drug_fee, deductible, reimburse_ratio, pooled_paid,
       {S.stay_date('admit_date')} AS admit_date, {S.stay_date('discharge_date')} AS discharge_date,
       {S.stay_year('admit_date')} AS stay_year, disease_code, disease_name,
       timezone('UTC', received_at) AS received_at
FROM inpatient
"""

INGEST_CHRONIC_SQL = """
SELECT DISTINCT reg_id, person_id, disease_code,
       (2000 + TRY_CAST(NULLIF(regexp_extract(string_split(start_date, '-')[-1], '([0-9]{2})', 1), '') AS INTEGER)) AS start_year,
       (2000 + TRY_CAST(NULLIF(regexp_extract(string_split(end_date, '-')[-1], '([0-9]{2})', 1), '') AS INTEGER)) AS end_year
FROM chronic
"""

LEDGER_MERGE_SQL = """
SELECT DISTINCT record_id, person_id, employer_id, period, CAST(substr(period, 1, 4) AS INTEGER) AS year,
       insurance_type, payment_type, wage, contribution_base, amount, pooled_in, personal_in,
       timezone('UTC', posted_at) AS posted_at
FROM contributions
"""

OUTPATIENT_MERGE_SQL = """
SELECT DISTINCT visit_id, person_id, hospital_id, total_fee, pooled_paid, period, substr(period, 1, 6) AS month,
       CAST(substr(period, 1, 4) AS INTEGER) AS year, timezone('UTC', received_at) AS received_at
FROM outpatient
"""

FUND_ASSUMPTIONS_LOAD_SQL = "SELECT year, annual_wage, working, retired FROM fund_assumptions"

YEARLY_FIGURES_SQL = """
SELECT year, a.annual_wage, b.monthly_wage, f.annual_wage AS planned_wage, f.working, f.retired
FROM average_wage a FULL JOIN wage_benchmark b USING (year) FULL JOIN fund_assumptions f USING (year)
"""
