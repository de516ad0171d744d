"""Invariants between analyses, and error bounds of the approximate ones."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from conftest import data_root
from fundlens import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    cache = {}

    def get(name):
        if name not in cache:
            cache[name] = getattr(jobs, name)(spark, folder).collect()
        return cache[name]

    return get


def test_monthly_income_sums_to_yearly(rows):
    months = defaultdict(lambda: [0, 0, 0])
    for r in rows("income_by_month"):
        m = months[int(r.period[:4])]
        m[0] += r.pooled_in
        m[1] += r.personal_in
        m[2] = max(m[2], r.members)
    for y in rows("income_by_year"):
        assert y.total_in == y.pooled_in + y.personal_in
        assert (months[y.year][0], months[y.year][1]) == (y.pooled_in, y.personal_in)
        assert months[y.year][2] <= y.members


def test_insurance_and_payment_types_agree_with_yearly(rows):
    yearly = {r.year: r for r in rows("income_by_year")}
    for r in rows("income_by_insurance_type"):
        if r.insurance_type == "310":
            y = yearly[r.year]
            assert (r.pooled_in, r.personal_in, r.members) == (y.pooled_in, y.personal_in, y.members)
    sums = defaultdict(lambda: [0, 0])
    for r in rows("income_by_payment_type"):
        sums[r.year][0] += r.pooled_in
        sums[r.year][1] += r.personal_in
    assert {y: tuple(v) for y, v in sums.items()} == {y: (r.pooled_in, r.personal_in) for y, r in yearly.items()}
    flat = sorted((n.year, e.payment_type, e.pooled_in, e.personal_in) for n in rows("income_by_payment_type_nested")
                  for e in n.by_type)
    assert flat == sorted((r.year, r.payment_type, r.pooled_in, r.personal_in) for r in rows("income_by_payment_type"))
    for n in rows("income_by_payment_type_nested"):
        assert [e.payment_type for e in n.by_type] == sorted(e.payment_type for e in n.by_type)


def test_churn_balances_payer_counts(rows):
    matrix = rows("enrollment_matrix")
    payers = {y: sum(r[f"y{y}"] for r in matrix) for y in range(2000, 2016)}
    for r in rows("enrollment_churn"):
        assert payers[r.year] - payers[r.year - 1] == r.joined - r.lapsed


def test_fee_categories_sum_to_total(rows):
    for r in rows("fee_breakdown"):
        assert r.total == r.drug + r.treatment + r.bed + r.surgery + r.nursing + r.material


def test_rejects_and_kept_lines_cover_all_lines(spark, folder, rows):
    from fundlens.sources.tables import read_table
    lines = read_table(spark, folder, "stay_lines").count()
    assert len(rows("stay_line_rejects")) + len(rows("ingest_stay_lines")) == lines


def test_feature_tables_have_one_row_per_stay(rows):
    for name in ("stay_features_for_year", "stay_features_for_disease", "stay_profiles", "stay_profiles_for_year"):
        ids = [r.visit_id for r in rows(name)]
        assert len(ids) == len(set(ids)) > 0, name
    for r in rows("stay_features_for_year"):
        assert sum(r[f"dx_{i:02d}"] for i in range(18)) <= 1


def test_details_are_sorted_by_person(rows):
    people = [r.person_id for r in rows("stay_details_for_disease")]
    assert people == sorted(people) and len(people) == len(rows("stay_features_for_disease"))


def test_disease_visits_match_inpatient_visits(rows):
    visits = defaultdict(int)
    for r in rows("disease_cost_by_year"):
        visits[r.year] += r.visits
    for r in rows("spending_by_year"):
        assert visits[r.year] == r.in_visits


def test_approximate_payers_within_bounds(rows):
    exact = {r.period: r.members for r in rows("income_by_month")}
    approx = rows("approx_payers_by_month")
    assert {r.period for r in approx} == set(exact)
    for r in approx:
        e = exact[r.period]
        assert abs(r.approx_members - e) <= (2 if e < 40 else 0.05 * e)


def test_quantiles_within_rank_bounds(spark, folder, rows):
    from pyspark.sql import functions as F
    from fundlens.sources.tables import read_table

    paid = defaultdict(list)
    for r in read_table(spark, folder, "inpatient").filter(F.col("pooled_paid").isNotNull()).collect():
        paid[r.disease_name].append(r.pooled_paid)
    for r in rows("stay_cost_quantiles_by_disease"):
        values = sorted(paid[r.disease_name])
        n = len(values)
        assert r.stays == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_top_k_keeps_ties_and_ranks(rows):
    for name, group, measure, k in (("top_hospitals_by_spending", "year", "pooled_paid", 10),
                                    ("top_billed_items", "category", "fee", 20),
                                    ("top_diseases_by_year", "year", "total_fee", 10)):
        by = defaultdict(list)
        for r in rows(name):
            by[r[group]].append(r)
        for members in by.values():
            for r in members:
                assert r["rank"] == 1 + sum(1 for o in members if o[measure] > r[measure]) and r["rank"] <= k


def test_outlier_flags_have_reasons(rows):
    flags = rows("fee_outlier_flags")
    assert flags and all(r.reasons for r in flags)
    assert len(rows("flagged_stays_export")) == len({r.visit_id for r in flags})
    assert {r.state for r in rows("flagged_stays_table")} == {"flagged", "normal"}


def test_cost_index_redistributes_the_year_total(rows):
    totals = defaultdict(lambda: [0.0, 0.0])
    for r in rows("hospital_cost_index"):
        totals[r.year][0] += float(r.actual_fee)
        totals[r.year][1] += r.expected_fee
    for actual, expected in totals.values():
        assert abs(actual - expected) <= 1e-6 * max(1.0, abs(actual))
