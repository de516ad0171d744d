"""Business rules of the fund's reports, as column expressions.

The labels and codes below are the report vocabulary the fund's downstream
readers expect, so they are kept verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hospital grade names as exported, with the report label and numeric code of each.
# Any other text (NULL, 三级甲等, '二级 ' with a space, 其他) is grade 5 'Five'.
GRADES = [("无等级", "None", 0), ("一级", "One", 1), ("二级", "Two", 2),
          ("三级", "Three", 3), ("社区", "Four", 4)]
OTHER_GRADE = ("Five", 5)

# Employer type codes and their report labels; any other code is 'other'.
EMPLOYERS = [("10", "qy"), ("30", "jg"), ("50", "sydw"), ("99", "gt"), ("62", "hytc")]

# Fee categories of a billed line, tested in this order after catalog drugs:
# the first word found in the item name decides.
NAME_CATEGORIES = [("床位", "bed"), ("手术", "surgery"), ("护理", "nursing"), ("材料", "material")]
FEE_CATEGORIES = ["drug", "treatment", "bed", "surgery", "nursing", "material"]

# Month labels of the multi-year stay profile.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Diagnosis groups: the first rule that holds gives the slot. Codes are read by
# their first character; D and H are split on their first three characters.
DX_GROUPS = 18

# Fee text accepted as money: an optional '-', digits, and optionally '.' with one
# or two digits, after surrounding spaces are removed.
FEE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: Column | str, out_of_range: str = "drop") -> Column:
    """Ten age bands: 0 for 0-19, 1..8 for the decades 20-99, 9 for 100-149.

    ``out_of_range`` says what an age outside 0-149 becomes: ``"drop"`` gives
    NULL (the caller filters), ``"zero"`` band 0 and ``"top"`` band 9.
    """
    age = _col(age)
    band = (F.when(age < 20, F.lit(0))
            .when(age < 100, (F.floor(age / 10) - 1).cast("int"))
            .otherwise(F.lit(9)))
    valid = age.between(0, 149)
    fallback = {"drop": F.lit(None), "zero": F.lit(0), "top": F.lit(9)}[out_of_range]
    return F.when(valid, band).when(age.isNotNull(), fallback).cast("int")


def is_retired(age: Column | str, sex: Column | str) -> Column:
    """1 from age 60 for sex '1' (male), from 50 for any other sex, NULL included."""
    limit = F.when(_col(sex) == "1", F.lit(60)).otherwise(F.lit(50))
    return (_col(age) >= limit).cast("int")


def rate_pct(amount: Column | str, base: Column | str) -> Column:
    """amount x 100 / base as a whole percent, rounded half away from zero.

    Decimal division keeps 17 fractional digits here, so ties (145/1000 gives
    15, -25/1000 gives -3) round exactly. NULL when either is NULL or the base is 0.
    """
    base = _col(base)
    return F.when(base != 0, F.round(_col(amount) * 100 / base, 0).cast("bigint"))


def grade_label(grade: Column | str) -> Column:
    """Report label of a hospital grade, compared exactly (spaces included)."""
    expr = None
    for name, label, _ in GRADES:
        cond = _col(grade) == name
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER_GRADE[0])


def grade_code(grade: Column | str) -> Column:
    """Numeric code 0-5 of a hospital grade."""
    expr = None
    for name, _, code in GRADES:
        cond = _col(grade) == name
        expr = F.when(cond, code) if expr is None else expr.when(cond, code)
    return expr.otherwise(OTHER_GRADE[1]).cast("int")


def employer_label(code: Column | str) -> Column:
    expr = None
    for value, label in EMPLOYERS:
        cond = _col(code) == value
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("other")


def sex_label(sex: Column | str) -> Column:
    return F.when(_col(sex) == "1", "man").otherwise("woman")


def status_label(age: Column | str, sex: Column | str) -> Column:
    return F.when(is_retired(age, sex) == 1, "retired").otherwise("working")


def wage_level(wage: Column | str, benchmark: Column | str) -> Column:
    """'lower' below the benchmark, 'middle' up to three times it inclusive, else 'higher'."""
    wage, benchmark = _col(wage), _col(benchmark)
    return (F.when(wage < benchmark, "lower")
            .when(wage <= benchmark * 3, "middle")
            .otherwise("higher"))


def stay_band(days: Column | str) -> Column:
    """Length-of-stay band: under 7, 7-14, 15-21, 22-30 and over 30 days."""
    days = _col(days)
    return (F.when(days < 7, "l_o_w").when(days <= 14, "l_w_w").when(days <= 21, "l_t_w")
            .when(days <= 30, "l_o_m").otherwise("m_o_m"))


def risk_label(paid: Column | str, wage: Column | str) -> Column:
    """Cost risk of a stay against the person's monthly wage."""
    paid, wage = _col(paid), _col(wage)
    return (F.when(paid < wage * 3, "low_risk").when(paid < wage * 9, "middle_risk")
            .otherwise("high_risk"))


def month_label(date: Column | str) -> Column:
    return F.date_format(_col(date), "MMM")


def icd3(code: Column | str) -> Column:
    """First three characters of a diagnosis code; NULL stays NULL."""
    return F.substring(_col(code), 1, 3)


def dx_group(code: Column | str) -> Column:
    """One of 18 ICD chapter groups, or NULL (E, U-Z, lower case, NULL).

    0 A or B; 1 C, or D below D48; 2 other D; 3 F; 4 G; 5 H up to H59;
    6 other H; 7 I; 8 J; 9 K; 10 L; 11 M; 12 N; 13 O; 14 P; 15 Q; 16 R; 17 S or T.
    """
    code = _col(code)
    c = F.substring(code, 1, 1)
    t = F.substring(code, 1, 3)
    return (F.when(c.isin("A", "B"), 0)
            .when((c == "C") | ((c == "D") & (t < "D48")), 1)
            .when(c == "D", 2)
            .when(c == "F", 3)
            .when(c == "G", 4)
            .when((c == "H") & (t <= "H59"), 5)
            .when(c == "H", 6)
            .when(c == "I", 7)
            .when(c == "J", 8)
            .when(c == "K", 9)
            .when(c == "L", 10)
            .when(c == "M", 11)
            .when(c == "N", 12)
            .when(c == "O", 13)
            .when(c == "P", 14)
            .when(c == "Q", 15)
            .when(c == "R", 16)
            .when(c.isin("S", "T"), 17)
            .cast("int"))


def code_as_int(code: Column | str) -> Column:
    """A code as an integer for models: 0 when NULL or not all digits."""
    code = _col(code)
    return F.coalesce(F.when(code.rlike(r"^[0-9]+$"), code.try_cast("int")), F.lit(0))


def fee_is_blank(fee: Column | str) -> Column:
    return _col(fee).isNull() | (F.trim(_col(fee)) == "")


def fee_is_malformed(fee: Column | str) -> Column:
    """True for fee text that is present but not a plain decimal amount, or too large for the money type."""
    fee = _col(fee)
    return ~fee_is_blank(fee) & (~F.trim(fee).rlike(FEE_PATTERN) | F.trim(fee).try_cast("decimal(18,2)").isNull())


def fee_amount(fee: Column | str) -> Column:
    """Parsed fee of a well-formed line: 0 for NULL or blank text."""
    fee = _col(fee)
    return F.when(fee_is_blank(fee), F.lit(0).cast("decimal(18,2)")).otherwise(
        F.trim(fee).try_cast("decimal(18,2)"))


def fee_category(is_drug: Column | str, name: Column | str) -> Column:
    """Category of a billed line: catalog drugs first, then words in the name, else treatment."""
    name = _col(name)
    expr = F.when(_col(is_drug), "drug")
    for word, label in NAME_CATEGORIES:
        expr = expr.when(name.contains(word), label)
    return expr.otherwise("treatment")
