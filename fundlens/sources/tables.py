"""Declared schemas of the fund's extracts and a reader for a folder of Parquet tables.

Ids and codes are text and compared exactly; money is ``decimal(18,2)``; a blank
source field is ``NULL``. Reading with a declared schema (instead of whatever a
file footer says) keeps every analysis on the same types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    "members": T.StructType([
        T.StructField("person_id", T.StringType()),
        T.StructField("identity_code", T.StringType()),
        T.StructField("employer_type", T.StringType()),
        T.StructField("birth_date", T.StringType()),
        T.StructField("sex", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "contributions": T.StructType([
        T.StructField("record_id", T.LongType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("employer_id", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("insurance_type", T.StringType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("wage", MONEY),
        T.StructField("contribution_base", MONEY),
        T.StructField("amount", MONEY),
        T.StructField("pooled_in", MONEY),
        T.StructField("personal_in", MONEY),
        T.StructField("posted_at", T.TimestampType()),
    ]),
    "inpatient": T.StructType([
        T.StructField("visit_id", T.StringType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("hospital_grade", T.StringType()),
        T.StructField("total_fee", MONEY),
        T.StructField("drug_fee", MONEY),
        T.StructField("deductible", MONEY),
        T.StructField("reimburse_ratio", T.DecimalType(9, 4)),
        T.StructField("pooled_paid", MONEY),
        T.StructField("admit_date", T.StringType()),
        T.StructField("discharge_date", T.StringType()),
        T.StructField("disease_code", T.StringType()),
        T.StructField("disease_name", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "stay_lines": T.StructType([
        T.StructField("visit_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("fee", T.StringType()),
    ]),
    "outpatient": T.StructType([
        T.StructField("visit_id", T.StringType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("hospital_id", T.StringType()),
        T.StructField("total_fee", MONEY),
        T.StructField("pooled_paid", MONEY),
        T.StructField("period", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "chronic": T.StructType([
        T.StructField("reg_id", T.StringType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("disease_code", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
    ]),
    "drug_catalog": T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
    ]),
    "treatment_catalog": T.StructType([
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
    ]),
    "average_wage": T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("annual_wage", MONEY),
    ]),
    "wage_benchmark": T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("monthly_wage", MONEY),
    ]),
    "fund_assumptions": T.StructType([
        T.StructField("year", T.IntegerType()),
        T.StructField("annual_wage", T.DecimalType(18, 5)),
        T.StructField("working", T.IntegerType()),
        T.StructField("retired", T.IntegerType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of one table's Parquet data under a folder of extracts."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract with its declared column types."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the extracts in one folder: ``Tables(spark, root).inpatient``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
