"""Small made-up ledgers and stays for the analyses' boundary decisions."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from fundlens.functions import rules
from fundlens.plans import claims, fees, finance, ledger, membership, patterns, review
from fundlens.sources.tables import SCHEMAS

TS = datetime.datetime(2016, 1, 1)


def ledger_rows(spark, rows):
    """rows: (record_id, person_id, period, payment_type, wage, base, amount, pooled, personal)."""
    full = [(r, p, "DW1", per, "310", pt, *(None if x is None else Decimal(str(x)) for x in money), TS)
            for r, p, per, pt, *money in rows]
    return spark.createDataFrame(full, SCHEMAS["contributions"])


def member_rows(spark, rows):
    """rows: (person_id, birth_date, sex)."""
    return spark.createDataFrame([(p, "11", "10", b, s, TS) for p, b, s in rows], SCHEMAS["members"])


def test_rate_mix_counts_payments_and_retiree_rates_count_people(spark):
    rows = [(i, "P1", f"2015{i:02d}", "10", 3000, 1000, 40, 28, 12) for i in range(1, 13)]
    contributions = ledger_rows(spark, rows)
    members = member_rows(spark, [("P1", "1950-01-01", "1")])
    mix = finance.contribution_rate_mix(contributions).collect()
    assert [(r.year, r.rate_pct, r.payments) for r in mix] == [(2015, 4, 12)]
    retirees = finance.retiree_contribution_rates(contributions, members).collect()
    assert [(r.year, r.rate_pct, r.members) for r in retirees] == [(2015, 4, 1)]


def test_copies_of_a_payment_count_once(spark):
    rows = [(1, "P1", "201501", "10", 1000, 1000, 90, 63, 27)] * 3 + [(2, "P2", "201502", "10", 1000, 1000, 90, None, 27)]
    got = finance.income_by_year(ledger_rows(spark, rows)).first()
    assert (got.pooled_in, got.personal_in, got.total_in, got.members) == \
        (Decimal("63.00"), Decimal("54.00"), Decimal("117.00"), 2)


def test_earliest_period_then_lowest_wage(spark):
    rows = [(1, "P1", "201501", "10", 5000, 1, 1, 1, 1), (2, "P1", "201501", "10", 3000, 1, 1, 1, 1),
            (3, "P1", "201502", "10", 1000, 1, 1, 1, 1), (4, "P2", "201503", "10", None, 1, 1, 1, 1),
            (5, "P3", "201504", "10", -50, 1, 1, 1, 1)]
    got = {r.person_id: r.wage for r in ledger.wage_per_person_year(ledger_rows(spark, rows)).collect()}
    assert got == {"P1": Decimal("3000.00"), "P2": Decimal("0.00"), "P3": Decimal("-50.00")}


def test_wage_bands_put_the_average_in_the_middle(spark):
    wages = {"A": 999, "B": 1000, "C": 3000, "D": 3001}
    rows = [(i, p, "201501", "10", w, 1, 1, 1, 1) for i, (p, w) in enumerate(wages.items())]
    average = spark.createDataFrame([(2015, Decimal("12000"))], SCHEMAS["average_wage"])
    got = finance.wage_distribution(ledger_rows(spark, rows), average).first()
    assert (got.n_low, got.n_mid, got.n_high, got.n_total) == (1, 1, 2, 4)


def test_churn_of_one_person(spark):
    rows = [(i, "P1", f"{y}01", "10", 1, 1, 1, 1, 1) for i, y in enumerate([2000, 2001, 2003, 2015])]
    got = {r.year: (r.joined, r.lapsed) for r in membership.enrollment_churn(ledger_rows(spark, rows)).collect()}
    assert len(got) == 15
    assert got[2002] == (0, 1) and got[2004] == (0, 1) and got[2003] == (1, 0) and got[2015] == (1, 0)
    assert sum(j for j, _ in got.values()) == 2 and sum(lp for _, lp in got.values()) == 2


def test_person_seen_only_outside_range_has_zero_flags(spark):
    got = membership.enrollment_matrix(ledger_rows(spark, [(1, "P9", "199901", "10", 1, 1, 1, 1, 1)])).first()
    assert got.person_id == "P9" and all(got[f"y{y}"] == 0 for y in range(2000, 2016))


def test_projection_with_no_ageing_equals_bands(spark, sf_dir):
    from fundlens.sources.tables import Tables

    t = Tables(spark, sf_dir)
    proj = {r.age_band: r.members for r in membership.age_projection(t.contributions, t.members, years=0).collect()}
    hist = membership.age_histogram(t.contributions, t.members).filter("year = 2015 and age between 0 and 149")
    bands = {r.age_band: r.members for r in membership.age_band_distribution(t.contributions, t.members)
             .filter("year = 2015").collect()}
    assert sum(proj.values()) >= sum(bands.values()) == hist.agg(F.sum("members")).first()[0]
    assert all(proj[b] >= bands.get(b, 0) for b in range(9))


def stay_rows(spark, rows):
    """rows: (visit_id, person_id, pooled_paid, admit, discharge, disease)."""
    full = [(v, p, "H1", "三级", Decimal("100"), None, None, None, None if pp is None else Decimal(pp), a, d,
             "I63", n, TS) for v, p, pp, a, d, n in rows]
    return spark.createDataFrame(full, SCHEMAS["inpatient"])


def test_blank_pooled_amount_counts_in_spending_but_not_by_age(spark):
    stays = stay_rows(spark, [("V1", "P1", None, "5-3月 -15", "9-3月 -15", "脑梗死")])
    visits = spark.createDataFrame([("M1", "P1", "H1", Decimal("10"), Decimal("5"), "20150301", TS)],
                                   SCHEMAS["outpatient"])
    members = member_rows(spark, [("P1", "1950-01-01", "1")])
    spend = finance.spending_by_year(stays, visits).first()
    assert spend.in_visits == 1 and spend.in_pooled == Decimal("0.00")
    assert claims.inpatient_by_age(stays, members).count() == 0


def test_year_with_stays_and_no_visits_has_no_row(spark):
    stays = stay_rows(spark, [("V1", "P1", "1", "5-3月 -14", "9-3月 -14", "x")])
    visits = spark.createDataFrame([("M1", "P1", "H1", Decimal("10"), Decimal("5"), "20150301", TS)],
                                   SCHEMAS["outpatient"])
    assert finance.spending_by_year(stays, visits).count() == 0


def test_two_registrations_flag_one_stay_once(spark):
    stays = stay_rows(spark, [("V1", "P1", "10", "5-3月 -15", "9-3月 -15", "x")])
    chronic = spark.createDataFrame([("R1", "P1", "I10", "1-1月 -14", "31-12月-15"),
                                     ("R2", "P1", "E11", "1-1月 -15", "31-12月-16"),
                                     ("R3", "P2", "E11", "1-1月 -14", None)], SCHEMAS["chronic"])
    share = claims.chronic_stay_share_by_year(stays, chronic).first()
    assert (share.stays, share.chronic_stays, share.share) == (1, 1, 1.0)
    valid = {r.person_id for r in membership.chronic_members_in_year(chronic, 2015).collect()}
    assert valid == {"P1"}


def test_drug_billed_twice_is_one_item_and_stay_without_drug_has_no_basket(spark):
    stays = stay_rows(spark, [("V1", "P1", "1", "5-3月 -15", "9-3月 -15", "脑梗死"),
                              ("V2", "P2", "1", "5-3月 -15", "9-3月 -15", "脑梗死")])
    lines = spark.createDataFrame([("V1", "D1", "aspirin", "1", "1.00"), ("V1", "D1", "aspirin", "1", "1.00"),
                                   ("V2", "T1", "静脉输液", "1", "2.00")], SCHEMAS["stay_lines"])
    catalog = spark.createDataFrame([("D1", "aspirin"), ("D1", "aspirin")], SCHEMAS["drug_catalog"])
    got = patterns.frequent_drug_sets(stays, lines, catalog, min_support=0.1).collect()
    assert [(r.items, r.freq) for r in got] == [(["aspirin"], 1)]
    breakdown = {r.visit_id: (r.total, r.drug) for r in fees.fee_breakdown(lines, catalog).collect()}
    assert breakdown == {"V1": (Decimal("2.00"), Decimal("2.00")), "V2": (Decimal("2.00"), Decimal("0.00"))}


def test_income_scenario_example(spark):
    # One ledger-free year from planning figures: W 50,000, 1,000 working, 500 retired.
    empty = ledger_rows(spark, [])
    plan = spark.createDataFrame([(2030, Decimal("50000"), 1000, 500)], SCHEMAS["fund_assumptions"])
    average = spark.createDataFrame([], SCHEMAS["average_wage"])
    got = finance.income_scenarios(empty, member_rows(spark, []), average, plan).first()
    assert got.scenario == "default" and abs(got.pooled_income_10k - 466.9) < 1e-9


def test_outlier_rules(spark):
    # Made-up stays of one disease: twelve ordinary bills and one far above them;
    # one ordinary stay whose lines add up to much less than its claim.
    stays = []
    lines = []
    for i in range(13):
        billed = Decimal("1000") + i if i < 12 else Decimal("90000")
        claimed = billed if i != 3 else Decimal("5000")
        stays.append((f"V{i}", f"P{i}", "H1", "三级", claimed, None, None, None, Decimal("1"), "5-3月 -15",
                      "9-3月 -15", "I63", "脑梗死", TS))
        lines.append((f"V{i}", "D1", "x", "1", str(billed)))
    inpatient = spark.createDataFrame(stays, SCHEMAS["inpatient"])
    stay_lines = spark.createDataFrame(lines + [("V0", "D1", "x", "1", "N/A")], SCHEMAS["stay_lines"])
    flags = {r.visit_id: r.reasons for r in review.fee_outlier_flags(inpatient, stay_lines).collect()}
    assert flags == {"V12": ["high_billed"], "V3": ["billing_mismatch"]}


def test_merged_ledger_skips_the_payment_shuffle(spark, sf_dir):
    from fundlens import jobs
    from fundlens.sources.tables import Tables

    from conftest import spark_rows

    merged = jobs.ledger_merge(spark, sf_dir)
    raw = Tables(spark, sf_dir).contributions
    fast = finance.income_by_year(merged, unique=True)
    assert spark_rows(fast) == spark_rows(finance.income_by_year(raw))

    def exchanges(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    fresh = finance.income_by_year(merged, unique=True)
    assert exchanges(fresh) == exchanges(finance.income_by_year(raw)) - 1


def test_merged_outpatient_gives_the_same_spending(spark, sf_dir):
    from fundlens import jobs
    from fundlens.sources.tables import Tables

    from conftest import spark_rows

    t = Tables(spark, sf_dir)
    merged = jobs.outpatient_merge(spark, sf_dir)
    assert spark_rows(finance.spending_by_month(t.inpatient, merged, unique_visits=True)) == \
        spark_rows(finance.spending_by_month(t.inpatient, t.outpatient))
    assert spark_rows(claims.outpatient_by_age(merged, t.members, unique_visits=True)) == \
        spark_rows(claims.outpatient_by_age(t.outpatient, t.members))


def test_readmission_windows(spark):
    # Made-up stays of one person (discharge day -> next admission):
    # V1 out 2015-03-09, V2 in the same day (not after), V3 in 30 days later (counts);
    # V3 out 2015-04-10, next admission 31 days later (does not count).
    stays = stay_rows(spark, [("V1", "P1", "1", "5-3月 -15", "9-3月 -15", "a"),
                              ("V2", "P1", "1", "9-3月 -15", "9-3月 -15", "a"),
                              ("V3", "P1", "1", "8-4月 -15", "10-4月 -15", "a"),
                              ("V4", "P1", "1", "11-5月 -15", "12-5月 -15", "a"),
                              ("V5", "P2", "1", "1-1月 -15", "30-2月 -15", "a")])
    got = claims.readmissions_within_30_days(stays).collect()
    assert [(r.year, r.stays, r.readmitted) for r in got] == [(2015, 4, 2)]


def test_stored_breakdown_gives_the_same_features(spark, sf_dir):
    from fundlens import jobs
    from fundlens.plans import stays
    from fundlens.sources.tables import Tables

    from conftest import spark_rows

    t = Tables(spark, sf_dir)
    stored = jobs.fee_breakdown(spark, sf_dir)
    args = (t.inpatient, t.contributions, t.members, t.chronic, t.stay_lines, t.drug_catalog)
    assert spark_rows(stays.stay_features_for_year(*args, breakdown=stored)) == \
        spark_rows(stays.stay_features_for_year(*args))
    assert spark_rows(stays.stay_features_for_disease(*args, breakdown=stored)) == \
        spark_rows(stays.stay_features_for_disease(*args))


def test_an_extreme_bill_of_a_rare_disease_is_flagged(spark):
    bills = [(f"V{i}", "common", "J10", 900 + i) for i in range(40)] + [("R", "rare", "J99", 50_000)]
    inpatient = spark.createDataFrame([(v, "P", "H", d, c, b) for v, d, c, b in bills],
                                      "visit_id string, person_id string, hospital_id string, disease_name string, "
                                      "disease_code string, total_fee int")
    lines = spark.createDataFrame([(v, str(b)) for v, _, _, b in bills], "visit_id string, fee string")
    assert [(r.visit_id, r.reasons) for r in review.fee_outlier_flags(inpatient, lines).collect()] == [("R", ["high_billed"])]


def test_fees_too_large_for_the_money_type_are_malformed(spark):
    row = spark.createDataFrame([("12345678901234567.00",)], "fee string").select(rules.fee_is_malformed("fee")).first()
    assert row[0] is True
