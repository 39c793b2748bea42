"""Expressions that turn the bank's text fields into typed values.

The bank writes dates as ``yyyyMMdd`` (zero for none) and numbers with a
decimal comma, an optional sign and leading zeros (``+0000162130,44``).
Each parser comes with a validity test so that cleaning jobs can reject or
quarantine a malformed value instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER_PATTERN = r"^[+-]?[0-9]+(,[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+(,0+)?$"
DATE_PATTERN = r"^[0-9]{8}$"
ZERO_DATE_PATTERN = r"^(0|00000000)$"


def stripped(col: str | Column) -> Column:
    """Leading and trailing white space removed (tabs and carriage returns too);
    an empty result becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    s = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(s != "", s)


def number_text_ok(s: Column, whole: bool = False) -> Column:
    """True when stripped text is NULL or a well-formed decimal-comma number."""
    return s.isNull() | s.rlike(WHOLE_PATTERN if whole else NUMBER_PATTERN)


def to_number(s: Column, dtype: T.DataType) -> Column:
    """Decimal-comma text to ``dtype``; NULL for NULL or malformed text."""
    dec = F.translate(s, ",", ".")
    if isinstance(dtype, T.IntegralType):
        return dec.try_cast(T.DecimalType(38, 10)).try_cast(dtype)
    return dec.try_cast(dtype)


def number_ok(s: Column, dtype: T.DataType) -> Column:
    """The text is NULL, or it has the agreed form and fits ``dtype``."""
    whole = isinstance(dtype, T.IntegralType)
    return s.isNull() | (number_text_ok(s, whole) & to_number(s, dtype).isNotNull())


def to_date(s: Column) -> Column:
    """``yyyyMMdd`` text to a date; zero and NULL give NULL, so does a bad date."""
    return F.when(~s.rlike(ZERO_DATE_PATTERN), F.try_to_date(s, "yyyyMMdd"))


def date_ok(s: Column) -> Column:
    """The text is NULL, ``0`` or ``00000000``, or a real calendar date as ``yyyyMMdd``."""
    return (
        s.isNull()
        | s.rlike(ZERO_DATE_PATTERN)
        | (s.rlike(DATE_PATTERN) & F.try_to_date(s, "yyyyMMdd").isNotNull())
    )
