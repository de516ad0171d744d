"""The member master: each person's latest version, and demographics joined to facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import birth_year
from fundlens.operators.dedup import latest_by

MEMBER_COLUMNS = ["person_id", "identity_code", "employer_type", "birth_date", "sex", "updated_at"]


def latest_members(members: DataFrame) -> DataFrame:
    """One row per person: the version with the latest ``updated_at``, plus ``birth_year``."""
    latest = latest_by(members, "person_id", "updated_at", MEMBER_COLUMNS)
    return latest.select(
        "person_id", "identity_code", "employer_type", "birth_date",
        birth_year("birth_date").alias("birth_year"), "sex", "updated_at")


def demographics(members: DataFrame) -> DataFrame:
    """person_id, sex and birth_year of people whose latest version has a birth year."""
    return (latest_members(members).select("person_id", "sex", "birth_year")
            .filter(F.col("birth_year").isNotNull()))


MEMBER_MASTER_SQL = """
SELECT person_id, identity_code, employer_type, birth_date,
       CASE WHEN regexp_full_match(substr(birth_date, 1, 4), '[0-9]{4}') THEN CAST(substr(birth_date, 1, 4) AS INTEGER) END AS birth_year,
       sex, timezone('UTC', updated_at) AS updated_at
FROM members QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC) = 1
"""
