"""Disease names, monthly payer summaries and income forecasts."""

from __future__ import annotations

import collections
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck_for
from fundlens import jobs
from fundlens.plans import forecast, names, summaries
from fundlens.sources import merges
from fundlens.sources.tables import Tables


def differs_by_one(a, b):
    """Whether one character was added, left out or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_mapping(rows):
    """Each written (name, code) with its disease and stays, by comparing all names of a group."""
    clean = lambda n: "".join(unicodedata.normalize("NFKC", n or "").split("(")[0].split()).upper()
    written = collections.Counter(rows)
    groups = collections.defaultdict(collections.Counter)
    for (name, code), n in written.items():
        if code is not None and clean(name):
            groups[code[:3].upper()][clean(name)] += n
    disease = {}
    for group, counted in groups.items():
        ranked = sorted(counted, key=lambda x: (-counted[x], x))
        for k, name in enumerate(ranked):
            above = next((b for b in ranked[:k] if len(name) >= 4 and differs_by_one(name, b)), None)
            disease[group, name] = disease[group, above] if above else name
        disease[group, ""] = ranked[0]
    return {(name, code): (clean(name) or None if code is None else disease.get((code[:3].upper(), clean(name))), n)
            for (name, code), n in written.items()}


@pytest.mark.parametrize("folder", ["made up", "odd", "sf0.01"])
def test_names_join_their_disease(spark, folder):
    if folder == "made up":
        # Chains of misspellings, short names, full-width brackets, long notes and missing names.
        rows = ([("lung cancer", "C34.1")] * 9 + [("Lung  Canser", "c34.9")] * 4 + [("LUNGKANSER", "C34")] * 2
                + [("UNGKANSER（note）", "C34")] + [("flu", "J11")] * 3 + [("flx", "J11")] * 2 + [(None, "J11.0"), ("", "J11"), (None, "X")]
                + [("lung cancer", None), (None, None), ("(only a note)", "C34"), ("ｆｌｕｓ", "J11"), ("heart" + "x" * 3000, "J11")])
        stays = spark.createDataFrame(rows, "disease_name string, disease_code string")
    else:
        stays = Tables(spark, f"{data_root()}/{folder}").inpatient
        rows = [tuple(r) for r in stays.select("disease_name", "disease_code").collect()]
    found = {(r["disease_name"], r["disease_code"]): (r["disease"], r["stays"]) for r in names.disease_name_variants(stays).collect()}
    assert found == plain_mapping(rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_payer_estimates_are_close(spark, folder):
    found = {(r["grain"], r["period"]): r["approx_members"] for r in
             jobs.payers_from_monthly_summaries(spark, f"{data_root()}/{folder}").collect()}
    exact = dict(((g, p), n) for g, p, n in duck_for(f"{data_root()}/{folder}").sql("""
        WITH m AS (SELECT person_id, substr(period, 1, 4) AS y, (CAST(substr(period, 5, 2) AS INTEGER) + 2) // 3 AS q FROM contributions
                   WHERE insurance_type = '310' AND regexp_matches(period, '^[0-9]{4}(0[1-9]|1[0-2])'))
        SELECT 'year', y, count(DISTINCT person_id) FROM m GROUP BY ALL UNION ALL
        SELECT 'quarter', y || 'Q' || q, count(DISTINCT person_id) FROM m GROUP BY ALL""").fetchall())
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(2, 0.05 * n) for k, n in exact.items())


def test_a_month_is_replaced_by_itself(spark, tmp_path):
    def store(rows):
        paid = spark.createDataFrame(rows, "person_id string, period string").withColumn("insurance_type", F.lit("310"))
        monthly = summaries.monthly_payer_summaries(paid)
        merges.put_rows(monthly, str(tmp_path / "t"), "month")
        current = merges.current_rows(spark, str(tmp_path / "t"), "month", monthly.schema)
        return {r["period"]: r["approx_members"] for r in summaries.payers_by_quarter_and_year(current).collect()}

    people = [(str(i), "201501") for i in range(9)] + [(str(i), "201504") for i in range(5, 15)]
    assert store(people) == store(people * 2) == {"2015Q1": 9, "2015Q2": 10, "2015": 15}
    assert store([("1", "201504")]) == {"2015Q1": 9, "2015Q2": 1, "2015": 9}


def test_forecasts_beat_last_year_and_ignore_later_rows(spark):
    ledger = Tables(spark, f"{data_root()}/sf0.1").contributions
    rows = forecast.income_forecast_by_payment_type(ledger).collect()
    error = lambda name: sum(abs(float(r[name]) - float(r["actual"])) for r in rows if r["actual"] is not None)
    assert error("forecast") < 0.7 * error("last_year")
    assert all(np.isfinite(r["forecast"]) for r in rows)
    want = duck_for(f"{data_root()}/sf0.1").sql("""
        WITH l AS (SELECT DISTINCT record_id, payment_type, substr(period, 1, 6) AS p, coalesce(pooled_in, 0) AS x, year(posted_at) AS y
                   FROM contributions WHERE insurance_type = '310'),
        o AS (SELECT unnest(range(2012, 2017)) AS o), m AS (SELECT unnest(range(1, 13)) AS m)
        SELECT o, t, CAST(o + 1 AS VARCHAR) || lpad(CAST(m AS VARCHAR), 2, '0') AS p,
               (SELECT coalesce(sum(x), 0) FROM l WHERE payment_type = t AND y <= o AND l.p = CAST(o AS VARCHAR) || lpad(CAST(m AS VARCHAR), 2, '0')),
               (SELECT CASE WHEN count(*) > 0 THEN coalesce(sum(x) FILTER (WHERE payment_type = t), 0) END FROM l
                WHERE l.p = CAST(o + 1 AS VARCHAR) || lpad(CAST(m AS VARCHAR), 2, '0'))
        FROM o, m, (SELECT DISTINCT payment_type AS t FROM l) WHERE EXISTS (SELECT 1 FROM l WHERE payment_type = t AND y <= o)""").fetchall()
    assert {(r["origin"], r["payment_type"], r["period"], r["last_year"], r["actual"]) for r in rows} == {tuple(w) for w in want}

    early = forecast.income_forecast_by_payment_type(ledger.filter("posted_at < '2014-01-01'").repartition(7), origins=[2013])
    assert {(r["payment_type"], r["period"]): r["forecast"] for r in early.collect()} == {
        (r["payment_type"], r["period"]): r["forecast"] for r in rows if r["origin"] == 2013}


def test_unusual_incomes_have_finite_forecasts():
    for income in (np.zeros((1, 12, 1)), np.full((1, 12, 1), 5.0), -np.ones((4, 12, 4)), np.eye(12)[None].repeat(3, 0)[:, :, :3]):
        ahead = forecast.year_ahead(income)
        assert len(ahead) == 12 and np.isfinite(ahead).all() and (ahead >= 0).all()
    assert forecast.year_ahead(np.full((1, 12, 1), 5.0)) == pytest.approx([5.0] * 12)
