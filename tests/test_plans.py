"""Physical plan checks: no Python evaluation, catalogs broadcast, filters and columns pushed to the scan."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest

from fundlens.operators import dedup
from fundlens.plans import claims, fees, finance, ledger, membership, stays
from fundlens.sources.tables import Tables


def plans(t: Tables) -> dict:
    return {
        "income_by_year": finance.income_by_year(t.contributions),
        "income_by_month": finance.income_by_month(t.contributions),
        "spending_by_year": finance.spending_by_year(t.inpatient, t.outpatient),
        "working_vs_retired": membership.working_vs_retired(t.contributions, t.members),
        "age_band_distribution": membership.age_band_distribution(t.contributions, t.members),
        "enrollment_churn": membership.enrollment_churn(t.contributions),
        "wage_per_person_year": ledger.wage_per_person_year(t.contributions),
        "wage_distribution": finance.wage_distribution(t.contributions, t.average_wage),
        "contribution_rate_mix": finance.contribution_rate_mix(t.contributions),
        "fee_breakdown": fees.fee_breakdown(t.stay_lines, t.drug_catalog),
        "fee_mix_by_disease": fees.fee_mix_by_disease(t.inpatient, t.stay_lines, t.drug_catalog),
        "top_billed_items": fees.top_billed_items(t.stay_lines, t.drug_catalog),
        "disease_cost_ranks": claims.disease_cost_ranks(t.inpatient),
        "chronic_stay_share_by_year": claims.chronic_stay_share_by_year(t.inpatient, t.chronic),
        "stay_features_for_year": stays.stay_features_for_year(t.inpatient, t.contributions, t.members, t.chronic,
                                                               t.stay_lines, t.drug_catalog),
        "stay_profiles": stays.stay_profiles(t.inpatient, t.contributions, t.members, t.wage_benchmark),
    }


@pytest.fixture(scope="module")
def built(spark, sf_dir):
    return {n: df._jdf.queryExecution().executedPlan().toString() for n, df in plans(Tables(spark, sf_dir)).items()}


def test_no_python_evaluation(built):
    for name, plan in built.items():
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, name


@pytest.mark.parametrize("name", ["fee_breakdown", "top_billed_items", "fee_mix_by_disease"])
def test_catalog_joins_are_broadcast(built, name):
    assert "BroadcastHashJoin" in built[name]


def test_scheme_filter_and_columns_reach_the_scan(built):
    plan = built["income_by_year"]
    assert "EqualTo(insurance_type,310)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "wage" not in read_schema and "employer_id" not in read_schema


def test_year_ranges_reach_the_ledger_scan(built):
    assert "GreaterThanOrEqual(period,2015)" in built["stay_features_for_year"]
    assert "GreaterThanOrEqual(period,2007)" in built["stay_profiles"]


def test_ledger_aggregates_stay_hash_based(built):
    for name in ("income_by_year", "wage_per_person_year", "wage_distribution", "contribution_rate_mix"):
        assert "SortAggregate" not in built[name], name


@pytest.mark.parametrize("income", [finance.income_by_year, finance.income_by_month, finance.income_by_insurance_type])
def test_payers_are_summed_in_more_parts_for_a_larger_ledger(spark, monkeypatch, income):
    monkeypatch.setattr(dedup, "TASK_ROWS", 100)
    rows = [(i, str(i % 900), "310", f"{2010 + i // 2000}01", Decimal(2), Decimal(1)) for i in range(4000)]
    paid = spark.createDataFrame(rows, "record_id long, person_id string, insurance_type string, period string, "
                                       "pooled_in decimal(18,2), personal_in decimal(18,2)")
    report = income(paid)
    parts = re.findall(r"hashpartitioning\([^()]*person_id#\d+, (\d+)\)", report._jdf.queryExecution().executedPlan().toString())
    assert parts and all(int(n) > 4000 / 100 for n in parts)
    assert [(r.pooled_in, r.personal_in, r.members) for r in report.collect()] == [(4000, 2000, 900)] * 2


def test_top_k_limits_before_the_shuffle(built):
    assert "WindowGroupLimit" in built["top_billed_items"]


def test_only_the_wanted_lines_and_payments_are_summed(spark, sf_dir):
    t = Tables(spark, sf_dir)
    args = (t.inpatient, t.contributions, t.members, t.chronic, t.stay_lines, t.drug_catalog)
    for features in (stays.stay_features_for_year(*args), stays.stay_features_for_disease(*args)):
        lines = features._jdf.queryExecution().optimizedPlan().toString().split("\n")
        depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
        for column in ("item_name#", "record_id#"):
            scan = next(i for i, line in enumerate(lines) if "Relation" in line and column in line)
            above, level = [], depth[scan]
            for i in range(scan, -1, -1):
                if depth[i] < level:
                    above.append(lines[i])
                    level = depth[i]
            semi = next(i for i, line in enumerate(above) if "LeftSemi" in line)
            assert not any("Aggregate" in line for line in above[:semi])
