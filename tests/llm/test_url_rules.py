"""URL filters on made-up addresses."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from fundlens.llm import url_rules

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("shop.net/a/", "block"), ("shop.net/a/b", "allow")]


def test_hosts_and_folders_follow_the_longest_rule(spark):
    cases = [("http://Example.ORG/es/1?q#f", "example.org", "/es/1", "example.org/es/", "block"),
             ("x://www.example.org/en", "www.example.org", "/en", "org/", "allow"),
             ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
             ("http://shop.net/a/bc://d/", "shop.net", "/a/bc://d/", "shop.net/a/b", "allow"),
             ("http://shop.net/a/", "shop.net", "/a/", "shop.net/a/", "block"),
             ("http://example.org", "example.org", "", None, "allow"), ("http://É.org?/es", "É.org", "", None, "allow"),
             ("example.org/es/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow")]
    pages = spark.createDataFrame([(url, "h", "k", 1, i) for i, (url, *_) in enumerate(cases * 2)],
                                  "url string, host string, key string, rows int, page int")
    none = url_rules.mine_rules(pages.select("url", F.lit(True).alias("bad")).limit(5))
    judged = url_rules.judge_urls(pages, none, RULES)
    assert judged.columns == ["page", "host", "path", "rule", "verdict"]
    rows = judged.orderBy("page.page").collect()
    assert [(r["page"]["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == cases * 2


def labelled_urls():
    """Made-up URLs that are bad when they hold both `casino` and `win`, or `malware`, and seldom else."""
    rng = random.Random(8)
    out = []
    for i in range(1500):
        parts = [w for w in ("casino", "win", "news", "blog") if rng.random() < 0.4] + ["malware"] * (rng.random() < 0.05)
        bad = {"casino", "win"} <= set(parts) or "malware" in parts or rng.random() < 0.05
        out.append((f"http://{rng.choice('abc')}.example/{'/'.join(parts)}/{i}", bad))
    return out


def test_rules_are_those_of_plain_counting(spark):
    urls = labelled_urls()
    found = url_rules.mine_rules(spark.createDataFrame(urls + [(None, True), ("http://casino/win", None)], "url string, bad boolean"),
                                 min_confidence=0.8, min_support=0.01)
    sets = [({t for t in url.split("//")[1].replace(".", "/").split("/") if t}, bad) for url, bad in urls]
    tokens = {t for s, _ in sets for t in s if not t.isdigit()}
    want = {}
    for size in range(1, 5):
        for combination in map(frozenset, itertools.combinations(tokens, size)):
            holds = [bad for s, bad in sets if combination <= s]
            if sum(holds) >= 20 and sum(holds) >= 0.8 * len(holds) and not any(w <= combination for w in want):
                want[combination] = sum(holds) / len(holds)
    assert {frozenset({"casino", "win"}), frozenset({"malware"})} <= set(want)
    rules = {frozenset(r["tokens"]): r["confidence"] for r in found.collect()}
    assert rules.keys() == want.keys() and all(abs(rules[k] - want[k]) < 1e-9 for k in want)


def test_urls_that_hold_all_tokens_of_a_rule_are_blocked(spark):
    rules = spark.createDataFrame([(["casino", "win"], "win", 0.9), (["malware"], "malware", 0.9)], url_rules._RULES)
    cases = {"http://win.example/Casino/1": "block", "http://a.example/casino": "allow", "http://a.example/win": "allow",
             "http://malware.org/1": "allow", "http://malware.net": "block", "malware": "block", "http://a.example/casino-win": "allow",
             "http://a.example/" + "x/" * 50_000 + "malware": "block", "http://a.example/?win&casino": "block"}
    pages = spark.createDataFrame([(u,) for u in cases for _ in range(3)], "url string")
    judged = url_rules.judge_urls(pages, rules, RULES).collect()
    assert len(judged) == 3 * len(cases)
    assert {r["page"]["url"]: r["verdict"] for r in judged} == cases
    assert url_rules.judge_urls(pages.limit(0), rules, RULES).collect() == []
