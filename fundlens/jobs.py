"""Folder-level jobs: read the fund's extracts under ``root`` and run one analysis.

Each job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet``
per extract, and returns the analysis as a DataFrame with default parameters.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens import __version__
from fundlens.plans import (accounts, arrears, audits, claims, courses, drivers, entitlement, fees, finance, forecast,
                            ingest, ledger, meetings, membership, names, outlook, patterns, projection, quality,
                            review, stays, summaries)
from fundlens.plans.people import latest_members
from fundlens.session import checkpoint_root, ensure_checkpoint_dir
from fundlens.sources import loads, merges, sinks
from fundlens.sources.files import files_id, latest_version, list_dirs, new_version, path_exists, stable_id
from fundlens.sources.tables import Tables, table_path
from fundlens.streaming import alerts as alert_stream
from fundlens.streaming import fees as fee_stream
from fundlens.streaming import income as income_stream
from fundlens.streaming import spending as spending_stream
from fundlens.streaming.common import SNAPSHOT_BATCHES, read_stream


def income_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly fund income for basic cover; writes the sorted report and returns it as written."""
    return _report(spark, root, "income_by_year", finance.income_by_year(Tables(spark, root).contributions), ["year"])


def income_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fund income for basic cover; writes the sorted report and returns it as written."""
    report = finance.income_by_month(Tables(spark, root).contributions)
    return _report(spark, root, "income_by_month", report, ["period"])


def income_by_insurance_type(spark: SparkSession, root: str) -> DataFrame:
    """Yearly income per insurance type; writes the sorted report and returns it as written."""
    report = finance.income_by_insurance_type(Tables(spark, root).contributions)
    return _report(spark, root, "income_by_insurance_type", report, ["year", "insurance_type"])


def income_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Yearly pooled and personal sums per payment type, without a head count."""
    return finance.income_by_payment_type(Tables(spark, root).contributions)


def income_by_payment_type_nested(spark: SparkSession, root: str) -> DataFrame:
    """One row per year with its payment types as a list sorted by type code."""
    return finance.income_by_payment_type_nested(Tables(spark, root).contributions)


def contribution_rate_mix(spark: SparkSession, root: str) -> DataFrame:
    """Payments (rows) per year and rounded contribution rate; other rates go to bucket 0."""
    return finance.contribution_rate_mix(Tables(spark, root).contributions)


def retiree_contribution_rates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct retired payers per year and exact rate; a person paying two rates counts in both."""
    t = Tables(spark, root)
    return finance.retiree_contribution_rates(t.contributions, t.members)


def income_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Expected pooled income (in 10,000s) per year and policy scenario."""
    t = Tables(spark, root)
    return finance.income_scenarios(t.contributions, t.members, t.average_wage, t.fund_assumptions)


def wage_per_person_year(spark: SparkSession, root: str) -> DataFrame:
    """One monthly wage per (year, person): the wage of the earliest period of the year, the lowest wage among
    rows of that period; NULL wage counts as 0.
    """
    return ledger.wage_per_person_year(Tables(spark, root).contributions)


def wage_per_person(spark: SparkSession, root: str) -> DataFrame:
    """One monthly wage per person over the whole ledger: earliest period, then lowest wage."""
    return ledger.wage_per_person(Tables(spark, root).contributions)


def wage_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Person-years per year below ``low`` x, between, and at least ``high`` x the average monthly wage."""
    t = Tables(spark, root)
    return finance.wage_distribution(t.contributions, t.average_wage)


def spending_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Yearly inpatient and outpatient spending; writes the sorted report and returns it as written."""
    t = Tables(spark, root)
    return _report(spark, root, "spending_by_year", finance.spending_by_year(t.inpatient, t.outpatient), ["year"])


def spending_by_month(spark: SparkSession, root: str) -> DataFrame:
    """``spending_by_year`` per ``yyyyMM`` period; stays without an admission date are dropped."""
    t = Tables(spark, root)
    return finance.spending_by_month(t.inpatient, t.outpatient)


def fund_balance_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Pooled income against pooled spending per year, with the balance and cover ratio."""
    t = Tables(spark, root)
    return finance.fund_balance_by_year(t.contributions, t.inpatient, t.outpatient)


def cost_per_payer_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Pooled spending per distinct payer each year, inpatient and outpatient."""
    t = Tables(spark, root)
    return finance.cost_per_payer_by_year(t.contributions, t.inpatient, t.outpatient)


def late_payments_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Payments posted more than three months after their period, per period year."""
    return finance.late_payments_by_year(Tables(spark, root).contributions)


def approx_payers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct payers per month (HyperLogLog++) and the exact payment count."""
    return finance.approx_payers_by_month(Tables(spark, root).contributions)


def working_vs_retired(spark: SparkSession, root: str) -> DataFrame:
    """Distinct payers per year split by status, derived from age and sex."""
    t = Tables(spark, root)
    return membership.working_vs_retired(t.contributions, t.members)


def dependency_ratio_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Retired payers per 100 working payers, for years with working payers."""
    t = Tables(spark, root)
    return membership.dependency_ratio_by_year(t.contributions, t.members)


def enrollment_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per person, a 0/1 presence flag for each year ``first``..``last``."""
    return membership.enrollment_matrix(Tables(spark, root).contributions)


def enrollment_churn(spark: SparkSession, root: str) -> DataFrame:
    """People joining and lapsing each year ``first + 1``..``last``."""
    return membership.enrollment_churn(Tables(spark, root).contributions)


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct regular payers per year and exact age, with no range check."""
    t = Tables(spark, root)
    return membership.age_histogram(t.contributions, t.members)


def age_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct regular payers per year and age band; ages outside 0-149 are dropped."""
    t = Tables(spark, root)
    return membership.age_band_distribution(t.contributions, t.members)


def entry_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """People counted once, in the year and age band of their first regular payment."""
    t = Tables(spark, root)
    return membership.entry_age_distribution(t.contributions, t.members)


def age_projection(spark: SparkSession, root: str) -> DataFrame:
    """The base year's regular payers aged by ``years``, with no entries or deaths, in ten bands."""
    t = Tables(spark, root)
    return membership.age_projection(t.contributions, t.members)


def chronic_members_in_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct people with a registration valid in ``year``; an open end fails."""
    return membership.chronic_members_in_year(Tables(spark, root).chronic)


def inpatient_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Pooled spending and stays per admission year and age band; stays without a pooled amount are dropped."""
    t = Tables(spark, root)
    return claims.inpatient_by_age(t.inpatient, t.members)


def outpatient_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Pooled spending and visits per year and age band; each visit once."""
    t = Tables(spark, root)
    return claims.outpatient_by_age(t.outpatient, t.members)


def per_capita_spending_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """Pooled inpatient plus outpatient spending per regular payer, per year and age band."""
    t = Tables(spark, root)
    return claims.per_capita_spending_by_age_band(t.contributions, t.members, t.inpatient, t.outpatient)


def spending_by_hospital_grade(spark: SparkSession, root: str) -> DataFrame:
    """Stays, total fees and pooled payments per admission year and hospital grade."""
    t = Tables(spark, root)
    return claims.spending_by_hospital_grade(t.inpatient)


def drug_share_by_hospital_grade(spark: SparkSession, root: str) -> DataFrame:
    """Drug fees as a share of total inpatient fees per admission year and hospital grade."""
    return claims.drug_share_by_hospital_grade(Tables(spark, root).inpatient)


def claim_lag_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Days from discharge to the claim reaching the fund, and late claims, per discharge year."""
    return claims.claim_lag_by_year(Tables(spark, root).inpatient)


def reimbursement_by_hospital_grade(spark: SparkSession, root: str) -> DataFrame:
    """Mean reimbursement ratio and pooled share of fees per admission year and hospital grade."""
    return claims.reimbursement_by_hospital_grade(Tables(spark, root).inpatient)


def hospital_cost_index(spark: SparkSession, root: str) -> DataFrame:
    """Each hospital's inpatient fees against the fees its case mix would predict, per admission year."""
    return claims.hospital_cost_index(Tables(spark, root).inpatient)


def readmissions_within_30_days(spark: SparkSession, root: str) -> DataFrame:
    """Stays followed by another admission within 30 days of discharge, per discharge year and disease."""
    return claims.readmissions_within_30_days(Tables(spark, root).inpatient)


def stay_length_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stays per admission year and length-of-stay band, with the mean length."""
    t = Tables(spark, root)
    return claims.stay_length_distribution(t.inpatient)


def chronic_stay_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of each admission year's stays whose person holds a registration valid that year."""
    t = Tables(spark, root)
    return claims.chronic_stay_share_by_year(t.inpatient, t.chronic)


def top_hospitals_by_spending(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` hospitals with the largest pooled payments per admission year, ties kept."""
    t = Tables(spark, root)
    return claims.top_hospitals_by_spending(t.inpatient)


def disease_cost_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Total fees, pooled payments and stays per admission year and exact disease name."""
    t = Tables(spark, root)
    return claims.disease_cost_by_year(t.inpatient)


def disease_cost_ranks(spark: SparkSession, root: str) -> DataFrame:
    """``disease_cost_by_year`` with competition ranks by total fee, pooled payment and stays."""
    t = Tables(spark, root)
    return claims.disease_cost_ranks(t.inpatient)


def top_diseases_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` costliest diseases of each admission year by total fee, ties kept."""
    t = Tables(spark, root)
    return claims.top_diseases_by_year(t.inpatient)


def disease_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Write one folder of visit ids per disease and return the cohorts as written."""
    out = sinks.write_cohorts(claims.disease_cohorts(Tables(spark, root).inpatient),
                              _table_dir(spark, root, "disease_cohorts"))
    return spark.read.schema("visit_id string, disease_name string").csv(out).select("disease_name", "visit_id")


def disease_group_costs_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Stays and pooled payments per admission year and ICD chapter group."""
    t = Tables(spark, root)
    return claims.disease_group_costs_by_year(t.inpatient)


def stay_cost_quantiles_by_disease(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile pooled payment per disease."""
    t = Tables(spark, root)
    return claims.stay_cost_quantiles_by_disease(t.inpatient)


def fee_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine malformed lines, write the breakdown table and return it as written."""
    t = Tables(spark, root)
    base = _table_dir(spark, root, "fee_breakdown")
    sinks.write_table(fees.stay_line_rejects(t.stay_lines), os.path.join(base, "quarantine"))
    return spark.read.parquet(sinks.write_table(fees.fee_breakdown(t.stay_lines, t.drug_catalog),
                                                os.path.join(base, "table")))


def stay_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose fee text is present but not a plain decimal amount, kept for review."""
    t = Tables(spark, root)
    return fees.stay_line_rejects(t.stay_lines)


def fee_mix_by_disease(spark: SparkSession, root: str) -> DataFrame:
    """Fee categories summed per admission year and disease, for stays with billed lines."""
    t = Tables(spark, root)
    return fees.fee_mix_by_disease(t.inpatient, t.stay_lines, t.drug_catalog)


def top_billed_items(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` items with the largest billed amount within each fee category, ties kept."""
    t = Tables(spark, root)
    return fees.top_billed_items(t.stay_lines, t.drug_catalog)


def catalog_code_sets(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (catalog, item_id) of the drug and treatment catalogs."""
    t = Tables(spark, root)
    return fees.catalog_code_sets(t.drug_catalog, t.treatment_catalog)


def stay_profiles_for_year(spark: SparkSession, root: str) -> DataFrame:
    """Categorical profile of each stay admitted in ``year``."""
    t = Tables(spark, root)
    return stays.stay_profiles_for_year(t.inpatient, t.contributions, t.members)


def stay_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Multi-year categorical profile of each stay with a diagnosis code, against the year's wage benchmark."""
    t = Tables(spark, root)
    return stays.stay_profiles(t.inpatient, t.contributions, t.members, t.wage_benchmark)


def stay_features_for_year(spark: SparkSession, root: str) -> DataFrame:
    """One numeric feature row per stay admitted in ``year``, with the pooled payment as label."""
    t = Tables(spark, root)
    features = stays.stay_features_for_year(t.inpatient, t.contributions, t.members, t.chronic,
                                  t.stay_lines, t.drug_catalog)
    return spark.read.parquet(sinks.write_table(features, os.path.join(
        _features_dir(spark, root, "stay_features_for_year"), "features")))


def stay_features_for_disease(spark: SparkSession, root: str) -> DataFrame:
    """Numeric feature rows for every stay of one disease over all years (no diagnosis groups)."""
    t = Tables(spark, root)
    features = stays.stay_features_for_disease(t.inpatient, t.contributions, t.members, t.chronic,
                                  t.stay_lines, t.drug_catalog)
    return spark.read.parquet(sinks.write_table(features, os.path.join(
        _features_dir(spark, root, "stay_features_for_disease"), "features")))


def stay_details_for_disease(spark: SparkSession, root: str) -> DataFrame:
    """Review listing of one disease's stays with raw codes, hospital and dates, ordered by person."""
    t = Tables(spark, root)
    listing = stays.stay_details_for_disease(t.inpatient, t.contributions, t.members, t.chronic,
                                  t.stay_lines, t.drug_catalog)
    out = sinks.write_listing(listing, _table_dir(spark, root, "stay_details_for_disease"), ["person_id"],
                              ["admit_date", "discharge_date"])
    dates = {"admit_date", "discharge_date"}
    text = T.StructType([T.StructField(f.name, T.StringType()) if f.name in dates else f for f in listing.schema])
    back = sinks.read_listing(spark, out, text)
    return back.select(*[F.to_date(c, "yyyyMMdd").alias(c) if c in dates else F.col(c) for c in back.columns]) \
        .orderBy("person_id")


def frequent_drug_sets(spark: SparkSession, root: str) -> DataFrame:
    """Drug name sets billed together in at least ``min_support`` of the disease's stays with drugs."""
    t = Tables(spark, root)
    sets = patterns.frequent_drug_sets(t.inpatient, t.stay_lines, t.drug_catalog)
    return _written_itemsets(spark, root, "frequent_drug_sets", sets)


def frequent_treatment_sets(spark: SparkSession, root: str) -> DataFrame:
    """Treatment name sets given together in at least ``min_support`` of the disease's stays."""
    t = Tables(spark, root)
    sets = patterns.frequent_treatment_sets(t.inpatient, t.stay_lines, t.treatment_catalog)
    return _written_itemsets(spark, root, "frequent_treatment_sets", sets)


def frequent_drug_sets_by_disease(spark: SparkSession, root: str) -> DataFrame:
    """``frequent_drug_sets`` mined separately for each disease, each with its own threshold."""
    t = Tables(spark, root)
    return patterns.frequent_drug_sets_by_disease(t.inpatient, t.stay_lines, t.drug_catalog)


def frequent_profile_sets(spark: SparkSession, root: str) -> DataFrame:
    """Category combinations shared by at least ``min_support`` of one year's stays."""
    t = Tables(spark, root)
    sets = patterns.frequent_profile_sets(t.inpatient, t.contributions, t.members)
    return _written_itemsets(spark, root, "frequent_profile_sets", sets)


def stay_profile_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which patient and stay categories make another one likely among one year's stays."""
    t = Tables(spark, root)
    return patterns.stay_profile_rules(t.inpatient, t.contributions, t.members)


def frequent_diagnosis_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses that follow one another over the hospital stays of at least one percent of patients."""
    return courses.frequent_diagnosis_sequences(Tables(spark, root).inpatient)


def frequent_profile_sets_all_years(spark: SparkSession, root: str) -> DataFrame:
    """Frequent combinations of the multi-year stay profile categories."""
    t = Tables(spark, root)
    return patterns.frequent_profile_sets_all_years(t.inpatient, t.contributions, t.members, t.wage_benchmark)


def _features_dir(spark: SparkSession, root: str, name: str) -> str:
    """Where a feature table and its model are kept; changed extracts get a new folder."""
    inputs = ("inpatient", "contributions", "members", "chronic", "stay_lines", "drug_catalog")
    return os.path.join(_table_dir(spark, root, name), files_id(spark, [table_path(root, t) for t in inputs]))


def _cost_model(spark: SparkSession, root: str,
                features_job: Callable[[SparkSession, str], DataFrame]) -> tuple[PipelineModel | None, DataFrame]:
    """The forest for a feature table and the table itself, both as stored.

    What is missing is built first, so the importance and prediction jobs share
    one model. Its importances are written after it and mark it as complete: a
    model whose saving was interrupted is passed over.
    """
    folder = _features_dir(spark, root, features_job.__name__)
    stored = latest_version(spark, os.path.join(folder, "features"))
    features = spark.read.parquet(stored) if stored else features_job(spark, root)
    models = os.path.join(folder, "models")
    for version in reversed(list_dirs(spark, models)):
        if path_exists(spark, os.path.join(models, version, "importance", "_SUCCESS")):
            return PipelineModel.load(os.path.join(models, version, "forest")), features
    model = drivers.fit_cost_model(features, checkpoint=False)
    if model is not None:
        version = new_version(models)
        model.write().save(os.path.join(version, "forest"))
        drivers.importance_table(model, features).write.parquet(os.path.join(version, "importance"))
    return model, features


def cost_driver_importance_for_year(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of the 34 stay features in the 2015 pooled-payment forest."""
    return drivers.importance_table(*_cost_model(spark, root, stay_features_for_year))


def cost_predictions_for_year(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out predictions of the 2015 forest, with the actual pooled payment."""
    return drivers.prediction_table(*_cost_model(spark, root, stay_features_for_year))


def cost_driver_importance_for_disease(spark: SparkSession, root: str) -> DataFrame:
    """Impurity importance of the 16 stay features in the lumbar disc herniation pooled-payment forest."""
    return drivers.importance_table(*_cost_model(spark, root, stay_features_for_disease))


def cost_predictions_for_disease(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out predictions of the lumbar disc herniation forest, with the actual pooled payment."""
    return drivers.prediction_table(*_cost_model(spark, root, stay_features_for_disease))


def _report(spark: SparkSession, root: str, name: str, report: DataFrame, order_by: list[str]) -> DataFrame:
    out = sinks.write_report(report, _table_dir(spark, root, name), order_by)
    return sinks.read_csv_output(spark, out, report.schema)


def _written_itemsets(spark: SparkSession, root: str, name: str, sets: DataFrame) -> DataFrame:
    """Write mined sets as text and return them as mined: a name that holds a tab would read back as two."""
    ensure_checkpoint_dir(spark)
    sets = sets.checkpoint()
    sinks.write_itemsets(sets, _table_dir(spark, root, name))
    return sets


def _table_dir(spark: SparkSession, root: str, name: str) -> str:
    """Where a job keeps its maintained table for this input folder.

    The folder is keyed by the input folder and the package version, so a new
    release with a changed stream or table layout starts from a fresh state.
    """
    return os.path.join(checkpoint_root(spark), "tables", name, stable_id(root, __version__))


def fee_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Stays that break at least one rule, with the reasons as a list."""
    t = Tables(spark, root)
    return review.fee_outlier_flags(t.inpatient, t.stay_lines)


def flagged_stays_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the flagged stays' original records to one file and return them as read back."""
    t = Tables(spark, root)
    records = review.flagged_stay_records(t.inpatient, review.fee_outlier_flags(t.inpatient, t.stay_lines))
    out = sinks.write_listing(records, _table_dir(spark, root, "flagged_stays_export"), ["visit_id"])
    return sinks.read_listing(spark, out, records.schema)


def flagged_stays_table(spark: SparkSession, root: str) -> DataFrame:
    """Export the review listing with its state, then load it back into a typed table."""
    t = Tables(spark, root)
    base = _table_dir(spark, root, "flagged_stays")
    billed = spark.read.parquet(sinks.write_table(fees.fee_breakdown(t.stay_lines, t.drug_catalog),
                                                  os.path.join(base, "fees")))
    listing = stays.stay_listing(t.inpatient, t.contributions, t.members, t.chronic, t.stay_lines, t.drug_catalog,
                                 breakdown=billed)
    flags = review.fee_outlier_flags(t.inpatient, t.stay_lines,
                                     billed=billed.select("visit_id", F.col("total").alias("billed")))
    reviewed = review.reviewed_listing(listing, flags).drop("visit_id")
    csv = sinks.write_report(reviewed, os.path.join(base, "listing"), ["person_id"], header=True,
                             date_columns=["admit_date", "discharge_date"])
    table = loads.load_flagged_stays(spark, csv, os.path.join(base, "table"))
    return spark.read.parquet(table)


def person_year_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Write each person's yearly account with the fund and return the table as written."""
    t = Tables(spark, root)
    rows = accounts.person_year_accounts(t.contributions, t.members, t.inpatient, t.outpatient)
    return spark.read.parquet(sinks.write_table(rows, _table_dir(spark, root, "person_year_accounts")))


def next_year_cost_by_person(spark: SparkSession, root: str, year: int = 2015, seed: int = 0) -> DataFrame:
    """Each person's expected pooled spending in the year after ``year``, with what they really cost.

    The model learns from the year before, and is kept beside the accounts.
    """
    t = Tables(spark, root)
    base = _table_dir(spark, root, "next_year_cost_by_person")
    rows = outlook.accounts_around(t.contributions, t.members, t.inpatient, t.outpatient, year)
    yearly = spark.read.parquet(sinks.write_table(rows, os.path.join(base, "accounts")))
    known = outlook.known_of_people(yearly, t.chronic, year - 1)
    model = outlook.fit_cost_outlook(outlook.with_spending(known, yearly, year, "later"), seed)
    if model is not None:
        model.write().save(new_version(os.path.join(base, "models")))
    scored = outlook.with_spending(outlook.known_of_people(yearly, t.chronic, year), yearly, year + 1, "actual")
    return outlook.predicted_costs(model, scored)


def membership_projection(spark: SparkSession, root: str) -> DataFrame:
    """Write the yearly age report and project payers by age band from it for the five years after 2015."""
    t = Tables(spark, root)
    ages = membership.age_histogram(t.contributions, t.members)
    out = sinks.write_report(ages, _table_dir(spark, root, "yearly_ages"), ["year", "age"], header=True)
    report = sinks.read_csv_output(spark, out, ages.schema, header=True)
    return projection.membership_projection(report, projection.payer_moves(t.contributions, t.members))


def stay_entitlement(spark: SparkSession, root: str) -> DataFrame:
    """Every stay with its cover in the month of admission and the registrations in force on the day."""
    t = Tables(spark, root)
    return entitlement.stay_entitlement(t.inpatient, t.contributions, t.chronic)


def payers_from_monthly_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Store a small summary of each month's payers and estimate quarters and years from those alone."""
    path = _table_dir(spark, root, "monthly_payers")
    monthly = summaries.monthly_payer_summaries(Tables(spark, root).contributions)
    merges.put_rows(monthly, path, "month")
    return summaries.payers_by_quarter_and_year(merges.current_rows(spark, path, "month", monthly.schema))


def disease_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Write the disease that each way of writing its name stands for, and return the table as written."""
    mapping = names.disease_name_variants(Tables(spark, root).inpatient)
    return spark.read.parquet(sinks.write_table(mapping, _table_dir(spark, root, "disease_name_variants")))


def income_forecast_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Next year's monthly income per payment type, as known at the end of each year from 2012 to 2016."""
    return forecast.income_forecast_by_payment_type(Tables(spark, root).contributions)


def employer_arrears(spark: SparkSession, root: str) -> DataFrame:
    """Months that each paying unit left out or paid late for its staff, with the amount owed."""
    return arrears.employer_arrears(Tables(spark, root).contributions)


def people_visiting_together(spark: SparkSession, root: str) -> DataFrame:
    """Groups of people who met at the same hospital on at least three days."""
    return meetings.people_visiting_together(Tables(spark, root).outpatient)


def extract_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows, missing values, impossible dates, unreadable fees and ids without a partner in each extract."""
    return quality.extract_quality_report({name: getattr(Tables(spark, root), name) for name in quality.TABLES})


def spending_concentration_by_year(spark: SparkSession, root: str) -> DataFrame:
    """How much of each year's pooled spending goes to its costliest 1, 5, 10 and 20 percent of patients."""
    t = Tables(spark, root)
    return accounts.spending_concentration_by_year(t.inpatient, t.outpatient)


def chronic_cost_by_registered_disease(spark: SparkSession, root: str) -> DataFrame:
    """Yearly pooled spending of people holding each chronic code, split equally among a person's codes."""
    t = Tables(spark, root)
    return accounts.chronic_cost_by_registered_disease(t.chronic, t.inpatient, t.outpatient)


def coverage_spells(spark: SparkSession, root: str) -> DataFrame:
    """Each person's unbroken runs of months paid into basic cover, and the gap before each."""
    return accounts.coverage_spells(Tables(spark, root).contributions)


def fund_projection(spark: SparkSession, root: str) -> DataFrame:
    """Pooled income against pooled spending (in 10,000s) for the planning years."""
    t = Tables(spark, root)
    return accounts.fund_projection(t.contributions, t.members, t.inpatient, t.outpatient, t.fund_assumptions)


def stay_bill_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every stay's claimed fees against its billed lines, with stays or lines that lack the other."""
    t = Tables(spark, root)
    return audits.stay_bill_reconciliation(t.inpatient, t.stay_lines, t.drug_catalog)


def overlapping_stays(spark: SparkSession, root: str) -> DataFrame:
    """Stays during which the same person was also admitted elsewhere or again."""
    return audits.overlapping_stays(Tables(spark, root).inpatient)


def item_prices_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    """Each hospital's yearly unit price of every billed item against the price over all hospitals."""
    t = Tables(spark, root)
    return audits.item_prices_by_hospital(t.inpatient, t.stay_lines)


def claims_reserve_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Chain-ladder reserve for inpatient claims not yet received at the end of 2016, per admission year."""
    return audits.claims_reserve_by_year(Tables(spark, root).inpatient)


def ingest_inpatient(spark: SparkSession, root: str) -> DataFrame:
    """Typed stays with parsed dates and stay year; quarantines unparsable dates, writes the table by stay year."""
    t = Tables(spark, root)
    base = _table_dir(spark, root, "inpatient")
    sinks.write_table(ingest.inpatient_date_rejects(t.inpatient), os.path.join(base, "quarantine"))
    typed = ingest.typed_inpatient(t.inpatient)
    out = sinks.write_table(typed, os.path.join(base, "table"), ["stay_year"])
    return spark.read.schema(typed.schema).parquet(out).select(*ingest.INPATIENT_COLUMNS)


def ingest_stay_lines(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed billed lines with a decimal fee and category; quarantines malformed lines, writes the table."""
    t = Tables(spark, root)
    base = _table_dir(spark, root, "stay_lines")
    sinks.write_table(fees.stay_line_rejects(t.stay_lines), os.path.join(base, "quarantine"))
    out = sinks.write_table(fees.typed_lines(t.stay_lines, t.drug_catalog), os.path.join(base, "table"))
    return spark.read.parquet(out)


def ingest_chronic(spark: SparkSession, root: str) -> DataFrame:
    """One row per registration with start and end years."""
    out = sinks.write_table(ingest.typed_registrations(Tables(spark, root).chronic),
                            os.path.join(_table_dir(spark, root, "chronic"), "table"))
    return spark.read.parquet(out)


def member_master_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store every member version once; the current member table is each person's latest.

    ``table`` names the maintained table, which takes batches from any folder. Without it, each folder has its own.
    """
    versions = ingest.member_versions(Tables(spark, root).members)
    stored = merges.insert_new(spark, versions, table or _table_dir(spark, root, "member_versions"),
                               ["person_id", "updated_at"])
    return latest_members(stored)


def ledger_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Insert payments not yet stored into the year-partitioned ledger; returns the ledger, each payment once.

    ``table`` names the maintained table, which takes batches from any folder. Without it, each folder has its own.
    """
    rows = ingest.ledger_rows(Tables(spark, root).contributions)
    stored = merges.insert_new(spark, rows, table or _table_dir(spark, root, "ledger"), ["record_id"], ["year"])
    return stored.select(*ingest.LEDGER_COLUMNS)


def outpatient_merge(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Insert visits not yet stored into the outpatient table with month and year; returns it, each visit once.

    ``table`` names the maintained table, which takes batches from any folder. Without it, each folder has its own.
    """
    rows = ingest.outpatient_rows(Tables(spark, root).outpatient)
    stored = merges.insert_new(spark, rows, table or _table_dir(spark, root, "outpatient"), ["visit_id"], ["year"])
    return stored.select(*ingest.OUTPATIENT_COLUMNS)


def fund_assumptions_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the yearly planning figures into a typed table and return it as stored."""
    rows = ingest.fund_assumptions_rows(Tables(spark, root).fund_assumptions)
    out = sinks.write_table(rows, os.path.join(_table_dir(spark, root, "fund_assumptions"), "table"))
    return spark.read.parquet(out)


def income_by_month_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the monthly income stream over the ledger until caught up; return the maintained table."""
    base = _table_dir(spark, root, "income_by_month_stream")
    ledger_stream = read_stream(spark, root, "contributions")
    income_stream.maintain_monthly_income(ledger_stream, os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    income_stream.compact_monthly_income(spark, os.path.join(base, "table"), SNAPSHOT_BATCHES)
    return income_stream.current_monthly_income(spark, os.path.join(base, "table"))


def spending_by_month_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run both claim streams until caught up; return the maintained monthly spending table."""
    base = _table_dir(spark, root, "spending_by_month_stream")
    spending_stream.maintain_monthly_spending(read_stream(spark, root, "inpatient"),
                                              read_stream(spark, root, "outpatient"),
                                              os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    spending_stream.compact_monthly_spending(spark, os.path.join(base, "table"), SNAPSHOT_BATCHES)
    return spending_stream.current_monthly_spending(spark, os.path.join(base, "table"))


def fee_breakdown_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the billed-line stream until caught up; return the maintained per-stay breakdown."""
    base = _table_dir(spark, root, "fee_breakdown_stream")
    fee_stream.maintain_fee_breakdown(read_stream(spark, root, "stay_lines"), Tables(spark, root).drug_catalog,
                                      os.path.join(base, "table"), os.path.join(base, "quarantine"),
                                      os.path.join(base, "checkpoint"))
    fee_stream.compact_fee_breakdown(spark, os.path.join(base, "table"), SNAPSHOT_BATCHES)
    return fee_stream.current_fee_breakdown(spark, os.path.join(base, "table"))


def high_cost_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run both claim streams until caught up; return the alerts about people at the high-risk limit."""
    base, t = _table_dir(spark, root, "high_cost_alerts_stream"), Tables(spark, root)
    alert_stream.maintain_alerts(read_stream(spark, root, "inpatient"), read_stream(spark, root, "outpatient"),
                                 ledger.wage_per_person_year(t.contributions), base)
    alert_stream.compact_alerts(spark, base, SNAPSHOT_BATCHES)
    return alert_stream.current_alerts(spark, base)
