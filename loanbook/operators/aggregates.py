"""Aggregation helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.schemas import SUM


def dsum(col: str | Column) -> Column:
    """Exact decimal sum that skips NULLs and is NULL over only NULLs."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    n = (F.col(num) if isinstance(num, str) else num).cast("double")
    d = (F.col(den) if isinstance(den, str) else den).cast("double")
    return F.when(d != 0, n / d)


def clamp01(c: Column) -> Column:
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def annualise(rate: Column, periods: int) -> Column:
    """A per-period rate compounded to a year: ``1 - (1 - rate)^periods``."""
    return F.lit(1.0) - F.pow(F.lit(1.0) - rate, F.lit(float(periods)))


def loans_and_sums(df: DataFrame, keys: list[str], sums: dict[str, str | Column]) -> DataFrame:
    """Per group of ``keys``: ``n_loans`` (distinct base loans) and the exact
    sums of ``sums``.

    The first level groups by base loan and the keys; on a tape already
    partitioned by base loan it needs no exchange, and it turns the distinct
    count into a plain count at the second level.  Partial sums keep SQL's
    NULL rules: a group whose values are all NULL sums to NULL.
    """
    first = df.groupBy("baseloanid", *keys).agg(
        *[F.sum(c if isinstance(c, Column) else F.col(c)).alias(n) for n, c in sums.items()]
    )
    return first.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_loans"), *[F.sum(n).cast(SUM).alias(n) for n in sums]
    )
