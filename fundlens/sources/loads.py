"""Loads of reviewed or planning files into typed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from fundlens.functions.dates import period_year
from fundlens.plans.ingest import yearly_figures
from fundlens.sources.extracts import read_extract, read_report, read_year_lookup
from fundlens.sources.sinks import write_table

_MONEY = T.DecimalType(18, 2)
_TWO = T.DecimalType(28, 2)

# A reviewed stay listing: the review columns followed by the reviewer's state.
FLAGGED_STAY_SCHEMA = T.StructType([
    T.StructField("person_id", T.StringType()), T.StructField("identity_code", T.StringType()),
    T.StructField("employer_type", T.StringType()), T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()), T.StructField("wage", _MONEY),
    T.StructField("hospital_id", T.StringType()), T.StructField("grade_code", T.IntegerType()),
    T.StructField("stay_days", T.IntegerType()), T.StructField("drug_fee", _MONEY),
    T.StructField("deductible", _MONEY), T.StructField("reimburse_ratio", T.DecimalType(9, 4)),
    T.StructField("is_chronic", T.IntegerType()), T.StructField("admit_date", T.StringType()),
    T.StructField("discharge_date", T.StringType()), T.StructField("disease_name", T.StringType()),
    T.StructField("treatment", _TWO), T.StructField("bed", _TWO), T.StructField("surgery", _TWO),
    T.StructField("nursing", _TWO), T.StructField("material", _TWO), T.StructField("pooled_paid", _MONEY),
    T.StructField("state", T.StringType()),
])

FUND_ASSUMPTIONS_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("annual_wage", T.DecimalType(18, 5)),
    T.StructField("working", T.IntegerType()), T.StructField("retired", T.IntegerType()),
])


def read_flagged_stays(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """A reviewed listing (CSV, dates as ``yyyyMMdd``) as typed rows with parsed dates."""
    from pyspark.sql import functions as F

    from fundlens.sources.sinks import read_csv_output

    raw = read_csv_output(spark, path, FLAGGED_STAY_SCHEMA, header)
    return raw.withColumn("admit_date", F.try_to_date("admit_date", "yyyyMMdd")) \
        .withColumn("discharge_date", F.try_to_date("discharge_date", "yyyyMMdd"))


def load_flagged_stays(spark: SparkSession, path: str, target: str, header: bool = True) -> str:
    """Load a reviewed listing into a typed Parquet table; returns the published version."""
    return write_table(read_flagged_stays(spark, path, header), target)


def load_fund_assumptions(spark: SparkSession, path: str, target: str) -> str:
    """Load the tab-separated planning figures into a typed table."""
    return write_table(read_report(spark, path, FUND_ASSUMPTIONS_SCHEMA, sep="\t"), target)


def load_yearly_figures(spark: SparkSession, wages: str, benchmarks: str, planning: str, target: str) -> str:
    """Load the wage lookups (comma-separated) and planning figures (tab-separated) into one table by year.

    Returns the published version, which takes the place of any earlier one.
    """
    figures = yearly_figures(read_year_lookup(spark, wages), read_year_lookup(spark, benchmarks, "monthly_wage"),
                             read_report(spark, planning, FUND_ASSUMPTIONS_SCHEMA, sep="\t"))
    return write_table(figures, target)


def load_extract(spark: SparkSession, path: str, layout: str, base: str) -> tuple[str, str]:
    """Load a positional text extract into a typed table under ``base``; returns (table, quarantine).

    Short lines and lines with unreadable values go to the quarantine with the reason.
    """
    seen = Observation()
    rows, rejects = read_extract(spark, path, layout, seen=seen)
    return _write_load(rows, rejects, seen, base)


def load_ledger_extract(spark: SparkSession, path: str, base: str) -> tuple[str, str]:
    """``load_extract`` for the payment ledger, with the year of each period; equal lines all stay."""
    seen = Observation()
    rows, rejects = read_extract(spark, path, "contributions", seen=seen)
    first, second, *others = rows.columns
    typed = rows.select(first, second, period_year(second).alias("year"), *others)
    return _write_load(typed, rejects, seen, base)


def _write_load(rows: DataFrame, rejects: DataFrame, seen: Observation, base: str) -> tuple[str, str]:
    """Write the table, which counts the rejects, then the quarantine; without rejects the extract is not read again."""
    table = write_table(rows, os.path.join(base, "table"))
    if seen.get["rejects"] == 0:
        rejects = rejects.limit(0)
    return table, write_table(rejects, os.path.join(base, "quarantine"))
