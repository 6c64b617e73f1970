"""Calendar expressions: period parsing, month arithmetic and formation dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymm(period) -> Column:
    """First day of the month written as a 'yyyyMM' string; null when invalid."""
    p = F.trim(_col(period))
    return F.when(p.rlike(r"^[0-9]{6}$"), F.try_to_date(p, "yyyyMM"))


def parse_yyyymmdd(period) -> Column:
    """The day written as a 'yyyyMMdd' string; null when it is not a real date."""
    p = F.trim(_col(period))
    return F.when(p.rlike(r"^[0-9]{8}$"), F.try_to_date(p, "yyyyMMdd"))


def month_start(date) -> Column:
    return F.trunc(_col(date), "month")


def month_index(date) -> Column:
    """Months since year 0: consecutive calendar months differ by exactly one."""
    d = _col(date)
    return F.year(d) * 12 + F.month(d) - 1


def month_from_index(index) -> Column:
    i = _col(index)
    return F.make_date(F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"),
                       F.lit(1))


def years_between(later, earlier) -> Column:
    """Day difference divided by 365."""
    return F.datediff(_col(later), _col(earlier)) / 365.0


def holding_formation_date(month) -> Column:
    """1 July of the holding year a return month belongs to (July to June)."""
    return F.make_date(F.year(F.add_months(_col(month), -6)), F.lit(7), F.lit(1))


def relative_months(month, event_month) -> Column:
    """Whole calendar months from ``event_month`` to ``month`` (negative before)."""
    return (month_index(month) - month_index(event_month)).cast("int")
