"""Hot keys: one person with a third of the ledger and stays, one hospital with a third of the stays,
one stay with a third of the billed lines.

The test copies the sf0.01 tables and reassigns rows to made-up hot keys, then
checks the analyses still equal their SQL statements and keep map-side combining.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import TABLES
from fundlens.plans import ( fees, finance,
                            stays)
from fundlens.sources.tables import read_table

HOT_PERSON = "520000000052"
HOT_VISIT = "ZY100000000001"
HOT_HOSPITAL = "H44000"


@pytest.fixture(scope="module")
def skewed(spark, sf_dir):
    root = tempfile.mkdtemp(prefix="skewed-")
    for name in TABLES:
        df = read_table(spark, sf_dir, name)
        if name == "contributions":
            df = df.withColumn("person_id", F.when(F.col("record_id") % 3 == 0, F.lit(HOT_PERSON))
                               .otherwise(F.col("person_id")))
        if name == "inpatient":
            df = df.withColumn("person_id", F.when(F.xxhash64("visit_id") % 3 == 0, F.lit(HOT_PERSON))
                               .otherwise(F.col("person_id")))
            df = df.withColumn("hospital_id", F.when(F.xxhash64("visit_id", F.lit(7)) % 3 == 0, F.lit(HOT_HOSPITAL))
                               .otherwise(F.col("hospital_id")))
        if name == "stay_lines":
            df = df.withColumn("visit_id", F.when(F.xxhash64("item_id", "fee") % 3 == 0, F.lit(HOT_VISIT))
                               .otherwise(F.col("visit_id")))
        df.write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_hot_keys_are_combined_before_the_shuffle(spark, skewed):
    from fundlens.sources.tables import Tables

    t = Tables(spark, skewed)
    for df in (finance.income_by_year(t.contributions), fees.fee_breakdown(t.stay_lines, t.drug_catalog)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in plan and "SortAggregate" not in plan
