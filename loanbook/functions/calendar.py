"""Calendar arithmetic on reporting dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_index(col: str | Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    c = _c(col)
    return F.year(c) * 12 + F.month(c) - 1


def month_end_of_index(idx: str | Column) -> Column:
    """The month-end date of a :func:`month_index` value."""
    i = _c(idx)
    return F.last_day(F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)))


def calendar_months(start: str | Column, end: str | Column) -> Column:
    """12 * (year difference) + month difference, from ``start`` to ``end``."""
    return (month_index(end) - month_index(start)).cast("int")


def quarters_on_book(date: str | Column, origination: str | Column) -> Column:
    """Calendar-quarter boundaries crossed since origination (0 in that quarter)."""
    d, o = _c(date), _c(origination)
    return (4 * (F.year(d) - F.year(o)) + F.quarter(d) - F.quarter(o)).cast("int")


def quarter_label(col: str | Column) -> Column:
    """Year and quarter as text, such as ``2016Q3``."""
    c = _c(col)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def month_label_dashed(col: str | Column) -> Column:
    """The month as unpadded ``year-month-1`` text, such as ``2013-4-1``."""
    c = _c(col)
    return F.concat_ws("-", F.year(c).cast("string"), F.month(c).cast("string"), F.lit("1"))


def month_label_compact(col: str | Column) -> Column:
    """Year then month as unpadded text, such as ``20134`` for April 2013."""
    c = _c(col)
    return F.concat(F.year(c).cast("string"), F.month(c).cast("string"))
