"""Hand-computed cases for the column rules and the boundary decisions of the analyses."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundlens.functions import dates, rules


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def apply(spark, values, fn, kind="string"):
    return [r[0] for r in one_column(spark, values, kind).select(fn(F.col("v"))).collect()]


def test_stay_dates(spark):
    got = apply(spark, ["5-3月 -15", "05-12月-99", "31-2月-15", None, "24-05月-15", "30-2月 -15"], dates.stay_date)
    assert got == [datetime.date(2015, 3, 5), datetime.date(2099, 12, 5), None, None,
                   datetime.date(2015, 5, 24), None]


def test_stay_year_ignores_calendar_validity(spark):
    assert apply(spark, ["30-2月 -15", "05-12月-99", None], dates.stay_year) == [2015, 2099, None]


def test_stay_period(spark):
    assert apply(spark, ["5-3月 -15", "12-11月-15"], dates.stay_period) == ["201503", "201511"]


def test_birth_year(spark):
    got = apply(spark, ["1961-03-07", "1961-3-7", "19610307", "0000-00-00", None, "61-03-07"], dates.birth_year)
    assert got == [1961, 1961, 1961, 0, None, None]


def test_age_bands(spark):
    ages = [0, 19, 20, 99, 100, 149, -1, 150]
    assert apply(spark, ages, rules.age_band, "int") == [0, 0, 1, 8, 9, 9, None, None]
    assert apply(spark, ages, lambda c: rules.age_band(c, "zero"), "int")[-2:] == [0, 0]
    assert apply(spark, ages, lambda c: rules.age_band(c, "top"), "int")[-2:] == [9, 9]


def test_retirement(spark):
    df = spark.createDataFrame([(59, "1"), (60, "1"), (49, "2"), (50, "2"), (50, None)], "age int, sex string")
    assert [r[0] for r in df.select(rules.is_retired("age", "sex")).collect()] == [0, 1, 0, 1, 1]


def test_rate_rounding(spark):
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in
                                [("85", "1000"), ("145", "1000"), ("-25", "1000"), ("-3", "1000"), ("10", "0")]],
                               "a decimal(18,2), b decimal(18,2)")
    assert [r[0] for r in df.select(rules.rate_pct("a", "b")).collect()] == [9, 15, -3, 0, None]


def test_wage_levels_and_bands(spark):
    df = spark.createDataFrame([(Decimal(w),) for w in ("999", "1000", "3000", "3001")], "w decimal(18,2)")
    got = [r[0] for r in df.select(rules.wage_level("w", F.lit(Decimal("1000")))).collect()]
    assert got == ["lower", "middle", "middle", "higher"]


def test_stay_bands(spark):
    got = apply(spark, [6, 7, 14, 15, 21, 22, 30, 31], rules.stay_band, "int")
    assert got == ["l_o_w", "l_w_w", "l_w_w", "l_t_w", "l_t_w", "l_o_m", "l_o_m", "m_o_m"]


def test_risk(spark):
    df = spark.createDataFrame([(Decimal(p),) for p in ("2999", "3000", "8999", "9000")], "p decimal(18,2)")
    got = [r[0] for r in df.select(rules.risk_label("p", F.lit(Decimal("1000")))).collect()]
    assert got == ["low_risk", "middle_risk", "middle_risk", "high_risk"]


def test_diagnosis_groups(spark):
    codes = ["D47.9", "D48", "H59.1", "H60", "L40", "M51", "E11", "a01", None, "B20", "T14", "Z00"]
    assert apply(spark, codes, rules.dx_group) == [1, 2, 5, 6, 10, 11, None, None, None, 0, 17, None]


def test_grades(spark):
    grades = ["无等级", "一级", "二级", "三级", "社区", "三级甲等", "二级 ", None]
    assert apply(spark, grades, rules.grade_label) == ["None", "One", "Two", "Three", "Four", "Five", "Five", "Five"]
    assert apply(spark, grades, rules.grade_code) == [0, 1, 2, 3, 4, 5, 5, 5]


def test_month_and_employer_labels(spark):
    assert apply(spark, [datetime.date(2015, 12, 1)], rules.month_label, "date") == ["Dec"]
    assert apply(spark, ["10", "30", "50", "99", "62", "70", None], rules.employer_label) == \
        ["qy", "jg", "sydw", "gt", "hytc", "other", "other"]


def test_fee_text(spark):
    fees = [" 35.50 ", "-4.00", "--", "N/A", "12.5元", "1,024.00", None, "  ", "7", "1..5"]
    assert apply(spark, fees, rules.fee_is_malformed) == [False, False, True, True, True, True, False, False,
                                                         False, True]
    amounts = apply(spark, fees, rules.fee_amount)
    assert amounts[0] == Decimal("35.50") and amounts[1] == Decimal("-4.00")
    assert amounts[6] == Decimal("0") and amounts[7] == Decimal("0") and amounts[8] == Decimal("7")


def test_fee_categories(spark):
    df = spark.createDataFrame([(True, "手术材料"), (False, "手术材料"), (False, "普通床位费"), (False, "一级护理"),
                                (False, "卫生材料"), (False, None), (False, "静脉输液")], "d boolean, n string")
    got = [r[0] for r in df.select(rules.fee_category("d", "n")).collect()]
    assert got == ["drug", "surgery", "bed", "nursing", "material", "treatment", "treatment"]


@pytest.mark.parametrize("code,expected", [("11", 11), (None, 0), ("9x", 0), ("070", 70)])
def test_codes_as_integers(spark, code, expected):
    assert apply(spark, [code], rules.code_as_int) == [expected]
