"""Frequent itemsets against exact level-wise enumeration over the same baskets."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from conftest import data_root, duck_for
from fundlens import jobs
from fundlens.operators.itemsets import frequent_itemsets


def enumerate_frequent(baskets: list[frozenset], min_support: float) -> dict[tuple, int]:
    """Exact frequent sets by candidate extension; fine for small test baskets."""
    need = math.ceil(min_support * len(baskets))
    singles = Counter(i for b in baskets for i in b)
    level = {frozenset([i]): c for i, c in singles.items() if c >= need}
    out = dict(level)
    while level:
        items = sorted({i for s in level for i in s})
        candidates = {s | {i} for s in level for i in items if i > max(s)}
        candidates = {c for c in candidates if all(c - {x} in level for x in c)}
        counts = {c: sum(1 for b in baskets if c <= b) for c in candidates}
        level = {c: n for c, n in counts.items() if n >= need}
        out.update(level)
    return {tuple(sorted(s)): n for s, n in out.items()}


def _baskets(con, catalog, disease):
    rows = con.execute(f"""
        SELECT list(DISTINCT l.item_name) FROM stay_lines l JOIN inpatient i USING (visit_id)
        WHERE i.disease_name = '{disease}' AND l.item_name IS NOT NULL
          AND l.item_id IN (SELECT item_id FROM {catalog}) GROUP BY l.visit_id""").fetchall()
    return [frozenset(r[0]) for r in rows]


def _as_dict(df):
    return {tuple(r["items"]): r["freq"] for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drug_sets_match_enumeration(spark, folder):
    root = f"{data_root()}/{folder}"
    want = enumerate_frequent(_baskets(duck_for(root), "drug_catalog", "脑梗死"), 0.1)
    assert _as_dict(jobs.frequent_drug_sets(spark, root)) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_treatment_sets_match_enumeration(spark, folder):
    root = f"{data_root()}/{folder}"
    want = enumerate_frequent(_baskets(duck_for(root), "treatment_catalog", "脑梗死"), 0.01)
    assert _as_dict(jobs.frequent_treatment_sets(spark, root)) == want


def test_drug_sets_by_disease(spark, sf_dir):
    con = duck_for(sf_dir)
    got = {}
    for r in jobs.frequent_drug_sets_by_disease(spark, sf_dir).collect():
        got.setdefault(r["disease_name"], {})[tuple(r["items"])] = r["freq"]
    for disease in ("脑梗死", "高血压", "腰椎间盘突出"):
        assert got[disease] == enumerate_frequent(_baskets(con, "drug_catalog", disease), 0.1)


def test_profile_sets_match_enumeration(spark, sf_dir):
    profiles = jobs.stay_profiles_for_year(spark, sf_dir).collect()
    baskets = [frozenset(v for v in (p["age_group"], p["sex"], p["wage_level"], p["grade"], p["icd3"])
                         if v is not None) for p in profiles]
    assert _as_dict(jobs.frequent_profile_sets(spark, sf_dir)) == enumerate_frequent(baskets, 0.3)


def test_all_year_profile_sets_match_enumeration(spark, sf_dir):
    cols = ["status", "employer", "age_group", "sex", "wage_level", "grade", "stay_band", "month", "icd3", "risk"]
    baskets = [frozenset(p[c] for c in cols) for p in jobs.stay_profiles(spark, sf_dir).collect()]
    assert _as_dict(jobs.frequent_profile_sets_all_years(spark, sf_dir)) == enumerate_frequent(baskets, 0.3)


def test_threshold_is_ceiling_and_repeats_count_once(spark):
    # Five baskets, support 0.5 -> an item needs ceil(2.5) = 3 baskets.
    baskets = spark.createDataFrame([(["a", "b"],), (["a"],), (["a", "b"],), (["b", "c"],), (["c"],)], "items array<string>")
    got = _as_dict(frequent_itemsets(baskets, 0.5))
    assert got == {("a",): 3, ("b",): 3}
    assert got == enumerate_frequent([frozenset(r[0]) for r in baskets.collect()], 0.5)
