"""Expected costs of people, and courses of illness."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck_for
from fundlens import jobs
from fundlens.plans import accounts, courses, outlook
from fundlens.sources.tables import Tables

YEAR = 2014


def predictions(tables, year=YEAR, seed=0):
    """Predictions from tables given by name, as {person: (prediction, actual)}."""
    yearly = outlook.accounts_around(*(tables[t] for t in ("contributions", "members", "inpatient", "outpatient")), year)
    yearly = yearly.cache()
    known = outlook.known_of_people(yearly, tables["chronic"], year - 1)
    model = outlook.fit_cost_outlook(outlook.with_spending(known, yearly, year, "later"), seed)
    scored = outlook.with_spending(outlook.known_of_people(yearly, tables["chronic"], year), yearly, year + 1, "actual")
    rows = outlook.predicted_costs(model, scored).collect()
    assert len({r["person_id"] for r in rows}) == len(rows)
    return {r["person_id"]: (r["prediction"], r["actual"]) for r in rows}


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    t = Tables(spark, sf_dir)
    return {n: getattr(t, n) for n in ("contributions", "members", "inpatient", "outpatient", "chronic")}


def test_later_rows_and_row_order_change_no_prediction(tables):
    before = predictions(tables)
    later = {"contributions": F.col("period") >= str(YEAR + 1), "outpatient": F.col("period") >= str(YEAR + 1),
             "inpatient": F.col("admit_date").rlike(r"-(1[5-9]|99)$"), "chronic": F.col("start_date").rlike(r"-1[5-9]$")}
    cut = {n: t.filter(~F.coalesce(later[n], F.lit(False))) if n in later else t for n, t in tables.items()}
    cut = {n: t.orderBy(F.rand(3)).repartition(5) for n, t in cut.items()}
    after = predictions(cut)
    assert {p: x for p, (x, _) in before.items()} == {p: x for p, (x, _) in after.items()}
    assert all(math.isfinite(x) and x >= 0 for x, _ in before.values())
    assert {a for _, a in after.values()} == {0} and any(a for _, a in before.values())


def test_people_and_their_costs_come_from_the_accounts(spark, sf_dir):
    rows = {r["person_id"]: r["actual"] for r in jobs.next_year_cost_by_person(spark, sf_dir).collect()}
    want = duck_for(sf_dir).sql(f"""WITH a AS ({accounts.PERSON_YEAR_ACCOUNTS_SQL})
        SELECT a.person_id, coalesce(b.in_pooled + b.out_pooled, 0) FROM a LEFT JOIN a b ON b.person_id = a.person_id AND b.year = 2016
        WHERE a.year = 2015""").fetchall()
    assert rows == dict(want)


def test_costly_people_are_found(spark):
    rows = list(jobs.next_year_cost_by_person(spark, os.path.join(data_root(), "sf0.1")).collect())
    rows.sort(key=lambda r: (-r["prediction"], r["person_id"]))
    mean = lambda part: float(sum(r["actual"] for r in part)) / len(part)
    assert len(rows) > 2000 and mean(rows[:len(rows) // 10]) > 1.2 * mean(rows[len(rows) // 10:])


def test_without_costs_to_learn_from_predictions_are_zero(tables):
    none = tables | {"inpatient": tables["inpatient"].limit(0), "outpatient": tables["outpatient"].limit(0)}
    assert {x for x, _ in predictions(none).values()} == {0.0}


def contains(history, sequence):
    """Whether the steps of a sequence can be matched to days of a history in order."""
    days = iter(history)
    return all(any(set(step) <= set(day) for day in days) for step in sequence)


def test_diagnosis_sequences_equal_enumeration(spark, sf_dir):
    rng = random.Random(6)
    stays, histories = [], collections.defaultdict(lambda: collections.defaultdict(set))
    for person in range(60):
        for _ in range(rng.randint(1, 5)):
            day, code = rng.randint(1, 4), rng.choice(["I63.9", "I10", "M51.2", "i10"])
            stays.append((str(person), f"{day}-3月 -15", code))
            histories[str(person)][day].add(code[:3])
    odd = [("a", "30-2月 -15", "I10"), ("b", None, "I10"), ("c", "1-3月 -15", None)]
    frame = spark.createDataFrame(stays * 2 + odd, "person_id string, admit_date string, disease_code string")
    found = {tuple(map(tuple, r["sequence"])): r["people"] for r in courses.frequent_diagnosis_sequences(frame, 0.2, 5).collect()}

    told = [[sorted(days[d]) for d in sorted(days)] for days in histories.values()]
    codes = sorted({c for h in told for day in h for c in day})
    steps = [s for size in (1, 2, 3) for s in itertools.combinations(codes, size)]
    want, longer = {}, [()]
    while longer:
        grown = [old + (s,) for old in longer for s in steps]
        counts = {s: sum(contains(h, s) for h in told) for s in grown}
        longer = [s for s, n in counts.items() if n >= 12]
        want |= {s: counts[s] for s in longer}
    assert found == want and any(len(s) > 1 for s in want)
    assert courses.frequent_diagnosis_sequences(frame.limit(3)).collect() == []
