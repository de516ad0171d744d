"""Dates and periods as the fund's systems export them.

Stay and registration dates are ``d-M-yy`` with a month that may carry
non-digits, such as ``05-3月 -15`` or ``24-05月-15``; the century is always 20.
Ledger periods are ``yyyyMM`` text; outpatient periods ``yyyyMMdd`` or ``yyyyMM``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stay_year(text: Column | str) -> Column:
    """2000 plus the two digits after the last '-'; NULL for NULL text.

    The calendar validity of the whole date is not checked, so a stay dated
    ``30-2月 -15`` still belongs to 2015.
    """
    tail = F.substring_index(_col(text), "-", -1)
    yy = F.regexp_extract(tail, r"(\d{2})", 1)
    return F.when(yy != "", (F.lit(2000) + yy.cast("int")).cast("int"))


def stay_month(text: Column | str) -> Column:
    """The digits of the text between the first and second '-' (as text)."""
    return F.regexp_replace(F.split_part(_col(text), F.lit("-"), F.lit(2)), r"[^0-9]", "")


def stay_day(text: Column | str) -> Column:
    """The digits before the first '-' (as text)."""
    return F.regexp_extract(_col(text), r"^\s*(\d+)-", 1)


def stay_date(text: Column | str) -> Column:
    """Parse a ``d-M-yy`` stay date; NULL when absent or not a calendar date."""
    text = _col(text)
    iso = F.concat_ws("-", stay_year(text).cast("string"), stay_month(text), stay_day(text))
    return F.when(text.isNotNull(), F.try_to_date(iso, "yyyy-M-d"))


def stay_period(text: Column | str) -> Column:
    """``yyyyMM`` of a stay date: its year followed by the month padded to two digits."""
    text = _col(text)
    return F.concat(stay_year(text).cast("string"), F.lpad(stay_month(text), 2, "0"))


def period_year(period: Column | str) -> Column:
    """First four characters of a period as an integer."""
    return F.substring(_col(period), 1, 4).try_cast("int")


def period_month(period: Column | str) -> Column:
    """First six characters of a period (``yyyyMM``)."""
    return F.substring(_col(period), 1, 6)


def birth_year(birth_date: Column | str) -> Column:
    """First four characters of a birth date as an integer when all are digits.

    ``0000-00-00`` gives 0, an undelimited ``19610307`` gives 1961, and a value
    such as ``1961-3-7`` also gives 1961; anything else is NULL.
    """
    head = F.substring(_col(birth_date), 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end; the same day is 0 and negatives stay."""
    return F.datediff(_col(end), _col(start))
