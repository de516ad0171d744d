"""Property checks: column rules against independent Python versions on generated values."""

from __future__ import annotations

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.functions import dates, rules
from fundlens.plans.ledger import wage_per_person

MONEY = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2,
                    allow_nan=False, allow_infinity=False)


def half_away(q: Fraction) -> int:
    n = abs(q)
    r = int(n) + (1 if n - int(n) >= Fraction(1, 2) else 0)
    return r if q >= 0 else -r


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(MONEY, MONEY), min_size=1, max_size=200))
def test_rate_rounds_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(18,2), b decimal(18,2)")
    got = [r[0] for r in df.select(rules.rate_pct("a", "b")).collect()]
    want = [None if b == 0 else half_away(Fraction(a) * 100 / Fraction(b)) for a, b in pairs]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 35), st.integers(1, 13), st.integers(0, 99), st.booleans()),
                min_size=1, max_size=200))
def test_stay_dates_parse_like_the_calendar(spark, parts):
    texts = [f"{d:02d}-{m:02d}月-{y:02d}" if padded else f"{d}-{m}月 -{y:02d}" for d, m, y, padded in parts]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(dates.stay_date("t")).collect()]

    def expected(d, m, y):
        try:
            return datetime.date(2000 + y, m, d)
        except ValueError:
            return None

    assert got == [expected(d, m, y) for d, m, y, _ in parts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-20, 220), min_size=1, max_size=200))
def test_age_bands(spark, ages):
    got = [r[0] for r in spark.createDataFrame([(a,) for a in ages], "a int").select(rules.age_band("a")).collect()]
    want = [None if a < 0 or a > 149 else 0 if a < 20 else 9 if a >= 100 else a // 10 - 1 for a in ages]
    assert got == want


PERIODS = st.text(alphabet="0123456789", min_size=6, max_size=9)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), PERIODS, MONEY), min_size=1, max_size=200))
def test_wage_of_the_earliest_period_then_lowest_wage(spark, rows):
    df = spark.createDataFrame(rows, "person_id int, period string, wage decimal(18,2)")
    got = {r.person_id: r.wage for r in wage_per_person(df, insurance_type=None).collect()}
    want = {}
    for g, p, w in rows:
        if g not in want or (p, w) < want[g]:
            want[g] = (p, w)
    assert got == {g: w for g, (_, w) in want.items()}


FEE_TEXT = st.one_of(st.text(alphabet=" -0123456789.,元NA/", max_size=8), st.none())
FEE_RE = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")


@settings(max_examples=5, deadline=None)
@given(st.lists(FEE_TEXT, min_size=1, max_size=200))
def test_fee_text_rules(spark, fees):
    df = spark.createDataFrame([(f,) for f in fees], "f string")
    got = df.select(rules.fee_is_malformed("f").alias("bad"), rules.fee_amount("f").alias("amt")).collect()
    for fee, row in zip(fees, got):
        blank = fee is None or fee.strip(" ") == ""
        bad = not blank and FEE_RE.fullmatch(fee.strip(" ")) is None
        assert row.bad == bad, fee
        if blank:
            assert row.amt == 0
        elif not bad:
            assert row.amt == Decimal(fee.strip(" ")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
