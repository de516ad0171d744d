"""Round trips through the text extracts, report sinks and typed loads."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.plans import finance
from fundlens.sources import extracts, loads, merges, sinks
from fundlens.sources.files import latest_version


def _write_text(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_positional_extract_with_blanks_short_rows_and_chinese_text(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    # Made-up extract lines in the fund's positional layout.
    path = _write_text(folder, "inpatient.txt", [
        ",P1,V1,H1,,三级,9000,,,,3000,,,,600,0.85,,7140,,,,5-3月 -15,12-3月 -15,,,,I63.9,脑梗死",
        ",P2,V2,H2,,二级 ,,,,,,,,,,,,,,,,,,,,,,",
        ",P3,V3,H3,,三级,12.5元,,,,,,,,,,,,,,,,,,,,,x",
        "too,short"])
    rows, rejects = extracts.read_extract(spark, path, "inpatient")
    got = {r.visit_id: r for r in rows.collect()}
    assert set(got) == {"V1", "V2"}
    assert got["V1"].pooled_paid == Decimal("7140.00") and got["V1"].disease_name == "脑梗死"
    assert got["V2"].total_fee is None and got["V2"].hospital_grade == "二级 "
    assert sorted(r.reason for r in rejects.collect()) == ["bad_value", "short_row"]


def test_ledger_extract_to_report_end_to_end(spark):
    folder = tempfile.mkdtemp(prefix="ledger-")
    path = _write_text(folder, "ledger.txt", ["P1,,201503,310,10,3000,3000,270,,,189,81",
                                              "P2,,201504,310,10,3000,3000,270,,,,81"])
    rows, _ = extracts.read_extract(spark, path, "contributions")
    ledger = rows.withColumn("record_id", F.monotonically_increasing_id())
    report = finance.income_by_year(ledger)
    out = sinks.write_report(report, os.path.join(folder, "report"), ["year"])
    text = spark.read.text(out).collect()
    assert [r.value for r in text] == ["2015,351.00,189.00,162.00,2"]
    back = extracts.read_report(spark, out, "year int, total_in decimal(28,2), pooled_in decimal(28,2), "
                                            "personal_in decimal(28,2), members bigint")
    assert back.first().total_in == Decimal("351.00")


def test_code_sets_and_year_lookups(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    codes = _write_text(folder, "medicine.txt", ["D1,aspirin", "D1,aspirin", "D2,x"])
    assert sorted(r.item_id for r in extracts.read_code_set(spark, codes).collect()) == ["D1", "D2"]
    wages = _write_text(folder, "wage.txt", ["2014,50000", "2015,52000.5"])
    got = extracts.read_year_lookup(spark, wages).collect()
    assert [(r.year, r.annual_wage) for r in got] == [(2014, Decimal("50000.00")), (2015, Decimal("52000.50"))]


def test_itemsets_cohorts_and_listing_sinks(spark):
    folder = tempfile.mkdtemp(prefix="sinks-")
    sets = spark.createDataFrame([(["a", "b"], 3), (["c"], 5)], "items array<string>, freq bigint")
    out = sinks.write_itemsets(sets, os.path.join(folder, "sets"))
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["3\ta\tb", "5\tc"]
    cohorts = spark.createDataFrame([("脑梗死", "V1"), ("高血压", "V2"), ("脑梗死", "V3")], "disease_name string, visit_id string")
    out = sinks.write_cohorts(cohorts, os.path.join(folder, "cohorts"))
    assert sorted(f for f in os.listdir(out) if f.startswith("disease_name=")) == \
        ["disease_name=脑梗死", "disease_name=高血压"]
    out2 = sinks.write_cohorts(cohorts, os.path.join(folder, "cohorts"))
    assert latest_version(spark, os.path.join(folder, "cohorts")) == out2
    listing = spark.createDataFrame([("P2", "2015-03-05"), ("P1", "2015-12-01")], "p string, d string") \
        .withColumn("d", F.to_date("d"))
    out = sinks.write_listing(listing, os.path.join(folder, "listing"), ["p"], ["d"])
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    assert [r.value for r in spark.read.text(out).collect()] == ["p,d", "P1,20151201", "P2,20150305"]


def test_flagged_stays_and_planning_loads(spark):
    folder = tempfile.mkdtemp(prefix="loads-")
    row = ",".join(["P1", "11", "10", "65", "1", "3000.00", "H1", "3", "7", "100.00", "600.00", "0.8500", "1",
                    "20150305", "20150312", "脑梗死", "1.00", "2.00", "3.00", "4.00", "5.00", "7140.00", "flagged"])
    listing = _write_text(folder, "listing.csv", [",".join(f.name for f in loads.FLAGGED_STAY_SCHEMA), row])
    table = loads.load_flagged_stays(spark, listing, os.path.join(folder, "flagged"))
    got = spark.read.parquet(table).first()
    assert got.admit_date.isoformat() == "2015-03-05" and got.state == "flagged" and got.pooled_paid == Decimal("7140.00")
    tsv = _write_text(folder, "plan.tsv", ["2016\t35160.20000\t1480000\t520000"])
    got = spark.read.parquet(loads.load_fund_assumptions(spark, tsv, os.path.join(folder, "plan"))).first()
    assert (got.year, got.annual_wage, got.working) == (2016, Decimal("35160.20000"), 1480000)


def test_insert_new_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="merge-")
    batch = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k long, v string")
    path = os.path.join(folder, "t")
    merges.insert_new(spark, batch, path, ["k"])
    merges.insert_new(spark, batch, path, ["k"])
    overlap = spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string")
    got = merges.insert_new(spark, overlap, path, ["k"])
    assert sorted((r.k, r.v) for r in got.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_overlapping_batch_folders_fill_one_ledger(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="batches-")
    rows = spark.read.parquet(os.path.join(small_dir, "contributions.parquet"))
    for name, part in (("a", "record_id % 3 < 2"), ("b", "record_id % 3 > 0"), ("none", "false")):
        rows.where(part).write.parquet(os.path.join(folder, name, "contributions.parquet"))
    want = {r.record_id for r in rows.select("record_id").collect()}
    for order in ("ab", "baa"):
        table = os.path.join(folder, f"ledger-{order}")
        assert jobs.ledger_merge(spark, os.path.join(folder, "none"), table).count() == 0
        for name in order:
            ledger = jobs.ledger_merge(spark, os.path.join(folder, name), table)
        got = [r.record_id for r in ledger.collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_an_extract_load_keeps_its_rejects(spark, tmp_path):
    # Made-up lines: one of 28 empty fields, one cut short.
    spark.createDataFrame([("," * 27,), ("cut,short",)], "value string").write.text(str(tmp_path / "extract"))
    table, quarantine = loads.load_extract(spark, str(tmp_path / "extract"), "inpatient", str(tmp_path / "loaded"))
    assert spark.read.parquet(table).count() == 1
    assert [tuple(r) for r in spark.read.parquet(quarantine).collect()] == [("cut,short", "short_row")]


def _load_with_plans(monkeypatch, load, *args):
    """A load's table and quarantine, with the plan that wrote each."""
    plans, write = [], loads.write_table

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(loads, "write_table", noted)
    return *load(*args), *plans


def test_a_ledger_load_parses_lines_once_and_reads_clean_extracts_once(spark, tmp_path, monkeypatch):
    # Made-up ledger lines: two equal ones, one of blanks but for its period, and four that do not fit.
    clean = ["P1,,201503,310,10,3000,3000,270,,,189,81"] * 2 + [",,2015,,,,,,,,,"]
    bad = {"": "short_row", "P2,,201503": "short_row", "," * 12: "long_row", "P2,,,310,10,1,1,1,,,1,x": "bad_value"}
    for name, lines in (("clean", clean), ("mixed", [*clean, *bad])):
        path = str(tmp_path / name)
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
        table, quarantine, first, second = _load_with_plans(monkeypatch, loads.load_ledger_extract, spark, path,
                                                            str(tmp_path / f"{name}-loaded"))
        rows = spark.read.parquet(table).orderBy("period").collect()
        assert [(r.person_id, r.year, r.personal_in) for r in rows] == [(None, 2015, None), *[("P1", 2015, 81)] * 2]
        rejects = spark.read.parquet(quarantine)
        assert rejects.columns == ["line", "reason"]
        assert dict(map(tuple, rejects.collect())) == (bad if name == "mixed" else {})
        assert not any("split(" in x for x in first.splitlines() if "Filter" in x)
        assert ("Scan text" in second) == (name == "mixed")


def test_a_billed_line_load_parses_lines_once_and_reads_clean_extracts_once(spark, tmp_path, monkeypatch):
    # Made-up billed lines: two equal ones, one of blanks, and four that do not fit.
    clean = ["V1,I1,　bed ,,2,,,10.5"] * 2 + ["," * 7]
    bad = {"": "short_row", "V2,I1": "short_row", "V2,I1,x,,1,,,1,024.00": "long_row", "V2,I1,x,,1,,,ten": "bad_value"}
    for name, lines in (("clean", clean), ("mixed", [*clean, *bad])):
        path = str(tmp_path / name)
        spark.createDataFrame([(x,) for x in lines], "value string").write.text(path)
        table, quarantine, *plans = _load_with_plans(monkeypatch, loads.load_extract, spark, path, "stay_lines",
                                                     str(tmp_path / f"{name}-loaded"))
        rows = spark.read.parquet(table).orderBy("visit_id").collect()
        assert [tuple(r) for r in rows] == [(None, None, None, None, Decimal("0.00")),
                                            *[("V1", "I1", "　bed ", "2", Decimal("10.50"))] * 2]
        rejects = spark.read.parquet(quarantine)
        assert rejects.columns == ["line", "reason"]
        assert dict(map(tuple, rejects.collect())) == (bad if name == "mixed" else {})
        assert not any("split(" in x for plan in plans for x in plan.splitlines() if "Filter" in x)
        assert ("Scan text" in plans[1]) == (name == "mixed")
