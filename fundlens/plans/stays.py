"""The stay pipeline: one row per hospital stay with patient, wage, hospital, diagnosis and fees.

Five outputs share it: the one-year and multi-year categorical profiles (input to
pattern mining), the one-year and one-disease numeric feature tables (input to
the cost models), and the one-disease review listing. Every variant keeps stays
with both dates valid, a member version with a birth year and a wage.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import stay_year
from fundlens.functions.rules import (DX_GROUPS, age_band, code_as_int, dx_group, employer_label, grade_code,
                                      grade_label, icd3, month_label, risk_label, sex_label, status_label,
                                      stay_band, wage_level)
from fundlens.operators.joins import rows_of
from fundlens.plans import sql_common as S
from fundlens.plans.claims import stays_with_dates
from fundlens.plans.fees import fee_breakdown
from fundlens.plans.ledger import in_years, money0, wage_per_person, wage_per_person_year
from fundlens.plans.membership import CHRONIC_MEMBERS_IN_YEAR_SQL, chronic_members_in_year
from fundlens.plans.people import latest_members

# Disease covered by the single-disease cost model and review listing: lumbar disc herniation.
LUMBAR_DISC_HERNIATION = "腰椎间盘突出"
# Regional average annual wage that the one-year profiles compare 12 x the monthly wage with.
PROFILE_ANNUAL_WAGE = 41121

FEE_FEATURES = ["treatment", "bed", "surgery", "nursing", "material"]
DX_COLUMNS = [f"dx_{i:02d}" for i in range(DX_GROUPS)]


def _people(members: DataFrame) -> DataFrame:
    return latest_members(members).filter(F.col("birth_year").isNotNull()) \
        .select("person_id", "identity_code", "employer_type", "sex", "birth_year")


def _year_ledger(contributions: DataFrame, year: int) -> DataFrame:
    return in_years(contributions, year, year)


def _age_group(age) -> F.Column:
    return F.concat(F.lit("age_"), age_band(age, out_of_range="zero").cast("string"))


def stay_profiles_for_year(inpatient: DataFrame, contributions: DataFrame, members: DataFrame,
                           year: int = 2015, annual_wage: float = PROFILE_ANNUAL_WAGE) -> DataFrame:
    """Categorical profile of each stay admitted in ``year``."""
    stays = stays_with_dates(inpatient.filter(stay_year("admit_date") == year))
    wages = wage_per_person_year(_wanted_payments(_year_ledger(contributions, year), stays)) \
        .filter(F.col("year") == year).select("person_id", "wage")
    rows = stays.join(_people(members).join(wages, "person_id"), "person_id")
    age = F.lit(year) - F.col("birth_year")
    return rows.select(
        "visit_id", "person_id", "identity_code", "employer_type",
        _age_group(age).alias("age_group"), sex_label("sex").alias("sex"),
        wage_level(F.col("wage") * 12, F.lit(Decimal(str(annual_wage)))).alias("wage_level"),
        grade_label("hospital_grade").alias("grade"), icd3("disease_code").alias("icd3"))


def stay_profiles(inpatient: DataFrame, contributions: DataFrame, members: DataFrame, wage_benchmark: DataFrame,
                  first: int = 2007, last: int = 2015) -> DataFrame:
    """Multi-year categorical profile of each stay with a diagnosis code, against the year's wage benchmark."""
    stays = stays_with_dates(inpatient.filter(F.col("disease_code").isNotNull()
                                              & stay_year("admit_date").between(first, last)))
    wages = wage_per_person_year(in_years(contributions, first, last))
    bench = wage_benchmark.select("year", F.col("monthly_wage").alias("m"))
    people = wages.join(_people(members), "person_id").join(bench, "year")
    rows = stays.join(people, ["year", "person_id"])
    age = F.col("year") - F.col("birth_year")
    return rows.select(
        "visit_id", "person_id", status_label(age, "sex").alias("status"),
        employer_label("employer_type").alias("employer"), _age_group(age).alias("age_group"),
        sex_label("sex").alias("sex"), wage_level("wage", "m").alias("wage_level"),
        grade_label("hospital_grade").alias("grade"), stay_band("stay_days").alias("stay_band"),
        month_label("admit").alias("month"), icd3("disease_code").alias("icd3"),
        risk_label(money0("pooled_paid"), "wage").alias("risk"))


def _numeric_codes() -> list:
    return [code_as_int("identity_code").alias("identity_code"),
            code_as_int("employer_type").alias("employer_type")]


def _stay_money() -> list:
    return [money0("drug_fee").alias("drug_fee"), money0("deductible").alias("deductible"),
            F.coalesce(F.col("reimburse_ratio"), F.lit(0).cast("decimal(9,4)")).alias("reimburse_ratio")]


def _fees(stays: DataFrame | None, stay_lines: DataFrame, drug_catalog: DataFrame,
          breakdown: DataFrame | None) -> DataFrame:
    """Fee categories per visit; only the lines of ``stays`` are summed when it is given."""
    if breakdown is None:
        lines = stay_lines if stays is None else rows_of(stay_lines, stays, "visit_id", ["item_id", "fee"])
        breakdown = fee_breakdown(lines, drug_catalog)
    return breakdown.select("visit_id", *FEE_FEATURES)


def _wanted_payments(contributions: DataFrame, stays: DataFrame) -> DataFrame:
    """The payments of people who have one of ``stays``."""
    return rows_of(contributions, stays, "person_id", ["record_id"])


def stay_features_for_year(inpatient: DataFrame, contributions: DataFrame, members: DataFrame,
                           chronic: DataFrame, stay_lines: DataFrame, drug_catalog: DataFrame,
                           year: int = 2015, breakdown: DataFrame | None = None) -> DataFrame:
    """One numeric feature row per stay admitted in ``year``, with the pooled payment as label.

    ``breakdown`` may pass a stored fee breakdown (as written by the fee
    breakdown job) so the billed lines are not summed again.
    """
    stays = stays_with_dates(inpatient.filter(stay_year("admit_date") == year))
    wages = wage_per_person_year(_wanted_payments(_year_ledger(contributions, year), stays)) \
        .filter(F.col("year") == year).select("person_id", "wage")
    fees = _fees(stays, stay_lines, drug_catalog, breakdown)
    chronic_people = chronic_members_in_year(chronic, year).withColumn("_chronic", F.lit(1))
    people = _people(members).join(wages, "person_id").join(chronic_people, "person_id", "left")
    rows = stays.join(people, "person_id").join(fees, "visit_id")
    group = dx_group("disease_code")
    return rows.select(
        "visit_id", *_numeric_codes(), (F.lit(year) - F.col("birth_year")).cast("int").alias("age"),
        code_as_int("sex").alias("sex"), "wage", grade_code("hospital_grade").alias("grade_code"), "stay_days",
        *_stay_money(), F.coalesce("_chronic", F.lit(0)).cast("int").alias("is_chronic"),
        *[F.coalesce((group == i).cast("int"), F.lit(0)).alias(c) for i, c in enumerate(DX_COLUMNS)],
        *FEE_FEATURES, money0("pooled_paid").alias("pooled_paid"))


def _disease_stays(inpatient: DataFrame, contributions: DataFrame, members: DataFrame, chronic: DataFrame,
                   stay_lines: DataFrame, drug_catalog: DataFrame, disease: str | None,
                   breakdown: DataFrame | None = None) -> DataFrame:
    if disease is not None:
        inpatient = inpatient.filter(F.col("disease_name") == disease)
    stays = stays_with_dates(inpatient)
    if disease is not None:
        contributions = _wanted_payments(contributions, stays)
    fees = _fees(stays if disease is not None else None, stay_lines, drug_catalog, breakdown)
    chronic_people = chronic.select("person_id").distinct().withColumn("_chronic", F.lit(1))
    people = _people(members).join(wage_per_person(contributions), "person_id") \
        .join(chronic_people, "person_id", "left")
    return (stays.join(people, "person_id").join(fees, "visit_id")
            .withColumn("age", (F.col("year") - F.col("birth_year")).cast("int"))
            .withColumn("is_chronic", F.coalesce("_chronic", F.lit(0)).cast("int")))


def stay_features_for_disease(inpatient: DataFrame, contributions: DataFrame, members: DataFrame,
                              chronic: DataFrame, stay_lines: DataFrame, drug_catalog: DataFrame,
                              disease: str = LUMBAR_DISC_HERNIATION, breakdown: DataFrame | None = None) -> DataFrame:
    """Numeric feature rows for every stay of one disease over all years (no diagnosis groups)."""
    rows = _disease_stays(inpatient, contributions, members, chronic, stay_lines, drug_catalog, disease, breakdown)
    return rows.select(
        "visit_id", *_numeric_codes(), "age", code_as_int("sex").alias("sex"), "wage",
        grade_code("hospital_grade").alias("grade_code"), "stay_days", *_stay_money(), "is_chronic",
        *FEE_FEATURES, money0("pooled_paid").alias("pooled_paid"))


def stay_listing(inpatient: DataFrame, contributions: DataFrame, members: DataFrame, chronic: DataFrame,
                 stay_lines: DataFrame, drug_catalog: DataFrame, disease: str | None = None,
                 breakdown: DataFrame | None = None) -> DataFrame:
    """Review listing rows keyed by ``visit_id``: one disease, or every stay when ``disease`` is None."""
    rows = _disease_stays(inpatient, contributions, members, chronic, stay_lines, drug_catalog, disease, breakdown)
    return rows.select("visit_id", *_listing_columns())


def stay_details_for_disease(inpatient: DataFrame, contributions: DataFrame, members: DataFrame,
                             chronic: DataFrame, stay_lines: DataFrame, drug_catalog: DataFrame,
                             disease: str = LUMBAR_DISC_HERNIATION) -> DataFrame:
    """Review listing of one disease's stays with raw codes, hospital and dates, ordered by person."""
    rows = stay_listing(inpatient, contributions, members, chronic, stay_lines, drug_catalog, disease)
    return rows.drop("visit_id").orderBy("person_id")


def _listing_columns() -> list:
    return [
        "person_id", "identity_code", "employer_type", "age", "sex", "wage", "hospital_id",
        grade_code("hospital_grade").alias("grade_code"), "stay_days", *_stay_money(), "is_chronic",
        F.col("admit").alias("admit_date"), F.col("discharge").alias("discharge_date"), "disease_name",
        *FEE_FEATURES, money0("pooled_paid").alias("pooled_paid")]


def _code_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN coalesce(TRY_CAST({c} AS INTEGER), 0) ELSE 0 END"


_STAYS = f"""(SELECT i.*, {S.stay_date('admit_date')} AS admit, {S.stay_date('discharge_date')} AS discharge,
    {S.stay_year('admit_date')} AS year FROM inpatient i)"""

_STAYS_OK = f"(SELECT *, CAST(discharge - admit AS INTEGER) AS stay_days FROM {_STAYS} WHERE admit IS NOT NULL AND discharge IS NOT NULL)"

_WAGE_YEAR = """(SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year, person_id,
    CAST(arg_min(coalesce(wage, 0), (period, coalesce(wage, 0))) AS DECIMAL(18,2)) AS wage
  FROM contributions WHERE insurance_type = '310' GROUP BY 1, 2)"""

_WAGE_ANY = """(SELECT person_id, CAST(arg_min(coalesce(wage, 0), (period, coalesce(wage, 0))) AS DECIMAL(18,2)) AS wage
  FROM contributions WHERE insurance_type = '310' GROUP BY 1)"""


def _age_group_sql(age: str) -> str:
    return f"'age_' || CAST(coalesce({S.age_band(age)}, 0) AS VARCHAR)"


def _wage_level_sql(w: str, m: str) -> str:
    return f"CASE WHEN {w} < {m} THEN 'lower' WHEN {w} <= 3 * {m} THEN 'middle' ELSE 'higher' END"


STAY_PROFILES_FOR_YEAR_SQL = f"""
SELECT s.visit_id, s.person_id, m.identity_code, m.employer_type, {_age_group_sql('2015 - m.birth_year')} AS age_group,
       CASE WHEN m.sex = '1' THEN 'man' ELSE 'woman' END AS sex,
       {_wage_level_sql('12 * w.wage', '41121')} AS wage_level,
       {S.grade_label('s.hospital_grade')} AS grade, substr(s.disease_code, 1, 3) AS icd3
FROM {_STAYS_OK} s JOIN {S.MEMBERS} m USING (person_id) JOIN {_WAGE_YEAR} w ON w.person_id = s.person_id AND w.year = 2015
WHERE s.year = 2015 AND m.birth_year IS NOT NULL
"""

STAY_PROFILES_SQL = f"""
SELECT s.visit_id, s.person_id,
       CASE WHEN s.year - m.birth_year >= CASE WHEN m.sex = '1' THEN 60 ELSE 50 END THEN 'retired' ELSE 'working' END AS status,
       CASE m.employer_type WHEN '10' THEN 'qy' WHEN '30' THEN 'jg' WHEN '50' THEN 'sydw' WHEN '99' THEN 'gt'
            WHEN '62' THEN 'hytc' ELSE 'other' END AS employer,
       {_age_group_sql('s.year - m.birth_year')} AS age_group,
       CASE WHEN m.sex = '1' THEN 'man' ELSE 'woman' END AS sex,
       {_wage_level_sql('w.wage', 'b.monthly_wage')} AS wage_level,
       {S.grade_label('s.hospital_grade')} AS grade,
       CASE WHEN s.stay_days < 7 THEN 'l_o_w' WHEN s.stay_days <= 14 THEN 'l_w_w' WHEN s.stay_days <= 21 THEN 'l_t_w'
            WHEN s.stay_days <= 30 THEN 'l_o_m' ELSE 'm_o_m' END AS stay_band,
       strftime(s.admit, '%b') AS month, substr(s.disease_code, 1, 3) AS icd3,
       CASE WHEN coalesce(s.pooled_paid, 0) < 3 * w.wage THEN 'low_risk'
            WHEN coalesce(s.pooled_paid, 0) < 9 * w.wage THEN 'middle_risk' ELSE 'high_risk' END AS risk
FROM {_STAYS_OK} s JOIN {S.MEMBERS} m USING (person_id)
JOIN {_WAGE_YEAR} w ON w.person_id = s.person_id AND w.year = s.year
JOIN wage_benchmark b ON b.year = s.year
WHERE s.year BETWEEN 2007 AND 2015 AND s.disease_code IS NOT NULL AND m.birth_year IS NOT NULL
"""

_MONEY_SQL = """CAST(coalesce(s.drug_fee, 0) AS DECIMAL(18,2)) AS drug_fee,
       CAST(coalesce(s.deductible, 0) AS DECIMAL(18,2)) AS deductible,
       CAST(coalesce(s.reimburse_ratio, 0) AS DECIMAL(9,4)) AS reimburse_ratio"""

_FEES_SQL = "f.treatment, f.bed, f.surgery, f.nursing, f.material"

STAY_FEATURES_FOR_YEAR_SQL = f"""
WITH c AS ({CHRONIC_MEMBERS_IN_YEAR_SQL})
SELECT s.visit_id, {_code_int('m.identity_code')} AS identity_code, {_code_int('m.employer_type')} AS employer_type,
       CAST(2015 - m.birth_year AS INTEGER) AS age, {_code_int('m.sex')} AS sex, w.wage,
       {S.grade_code('s.hospital_grade')} AS grade_code, s.stay_days, {_MONEY_SQL},
       CASE WHEN s.person_id IN (SELECT person_id FROM c) THEN 1 ELSE 0 END AS is_chronic,
       {", ".join(f"CASE WHEN {S.dx_group('s.disease_code')} = {i} THEN 1 ELSE 0 END AS dx_{i:02d}" for i in range(18))},
       {_FEES_SQL}, CAST(coalesce(s.pooled_paid, 0) AS DECIMAL(18,2)) AS pooled_paid
FROM {_STAYS_OK} s JOIN {S.MEMBERS} m USING (person_id)
JOIN {_WAGE_YEAR} w ON w.person_id = s.person_id AND w.year = 2015
JOIN {S.FEES} f ON f.visit_id = s.visit_id
WHERE s.year = 2015 AND m.birth_year IS NOT NULL
"""

_DISEASE_FROM = f"""
FROM {_STAYS_OK} s JOIN {S.MEMBERS} m USING (person_id)
JOIN {_WAGE_ANY} w ON w.person_id = s.person_id
JOIN {S.FEES} f ON f.visit_id = s.visit_id
WHERE s.disease_name = '腰椎间盘突出' AND m.birth_year IS NOT NULL
"""

_DISEASE_CHRONIC = "CASE WHEN s.person_id IN (SELECT person_id FROM chronic) THEN 1 ELSE 0 END AS is_chronic"

STAY_FEATURES_FOR_DISEASE_SQL = f"""
SELECT s.visit_id, {_code_int('m.identity_code')} AS identity_code, {_code_int('m.employer_type')} AS employer_type,
       CAST(s.year - m.birth_year AS INTEGER) AS age, {_code_int('m.sex')} AS sex, w.wage,
       {S.grade_code('s.hospital_grade')} AS grade_code, s.stay_days, {_MONEY_SQL}, {_DISEASE_CHRONIC},
       {_FEES_SQL}, CAST(coalesce(s.pooled_paid, 0) AS DECIMAL(18,2)) AS pooled_paid
{_DISEASE_FROM}"""

STAY_DETAILS_FOR_DISEASE_SQL = f"""
SELECT s.person_id, m.identity_code, m.employer_type, CAST(s.year - m.birth_year AS INTEGER) AS age, m.sex, w.wage,
       s.hospital_id, {S.grade_code('s.hospital_grade')} AS grade_code, s.stay_days, {_MONEY_SQL}, {_DISEASE_CHRONIC},
       s.admit AS admit_date, s.discharge AS discharge_date, s.disease_name,
       {_FEES_SQL}, CAST(coalesce(s.pooled_paid, 0) AS DECIMAL(18,2)) AS pooled_paid
{_DISEASE_FROM}"""
