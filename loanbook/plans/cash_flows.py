"""Projecting the live book's cash flows, and holding a projection against what
happened."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.functions.calendar import calendar_months
from loanbook.functions.codes import is_charged_off
from loanbook.operators.measures import (
    account_rows,
    with_charge_off_balance,
    with_payment_measures,
    with_som_balance,
)
from loanbook.operators.scope import in_scope
from loanbook.plans.loan_tape import cutoff_loan_tape
from loanbook.schemas import SUM
from loanbook.sources.tables import Book

FLOWS = ["opening_balance", "interest", "scheduled", "prepaid", "defaulted"]
YEAR = 12


def _until_default(book: Book, after: dt.date | None = None) -> DataFrame:
    """The book's measures without the rows that follow an account's first
    charge-off (dated after ``after``, if given)."""
    df = with_charge_off_balance(with_payment_measures(in_scope(book.curated, book.config)))
    charged_off = is_charged_off() if after is None else is_charged_off() & (F.col("date") > F.lit(after))
    first = F.min(F.when(charged_off, F.col("date"))).over(account_rows())
    return df.withColumn("_default", first).where("_default IS NULL OR date <= _default")


def monthly_rates(book: Book, as_of: dt.date) -> DataFrame:
    """One row: the shares of the opening balance prepaid (``prepaying``) and
    defaulted (``defaulting``) per month, over the twelve months up to ``as_of``;
    0 without an opening balance."""
    months = calendar_months("date", F.lit(as_of))
    rows = with_som_balance(_until_default(book), book.config.history_start).where(months.between(0, YEAR - 1))
    sums = ("prepayment", "charge_off_balance", "som_balance")
    year = rows.agg(*[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in sums])
    share = lambda c: F.when(F.col("som_balance") > 0, F.col(c) / F.col("som_balance")).otherwise(0.0)
    return year.select(share("prepayment").alias("prepaying"), share("charge_off_balance").alias("defaulting"))


def projected_accounts(book: Book, static: DataFrame, as_of: dt.date) -> DataFrame:
    """Accounts of the loan tape that still pay by plan, with the months left."""
    live = cutoff_loan_tape(book, static, as_of).where(
        ~F.coalesce(is_charged_off(), F.lit(False)) & (F.col("balance") > 0) & F.col("totalrate").isNotNull()
    )
    return live.where("remaining_months IS NOT NULL").withColumn("months", F.greatest("remaining_months", F.lit(1)))


def project(accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Monthly flows of level-payment loans until the last one matures, with the
    monthly rates of prepayment and default in the one row of ``rates``.

    All flows are in proportion to the balance, so accounts of equal rate and
    term are added up first.  The balance that a month opens with has a closed
    form, so no month waits for the one before it.
    """
    alike = accounts.groupBy("totalrate", "months").agg(F.sum("balance").cast("double").alias("balance"))
    prepaying, defaulting = F.col("prepaying"), F.col("defaulting")
    rate, left = F.col("totalrate").cast("double") / 1200, F.col("months") - F.col("month_ahead") + 1
    growth = lambda months: F.when(rate == 0, months).otherwise(F.expm1(months * F.log1p(rate)))
    surviving = (1 - prepaying) * (1 - defaulting) * (1 + rate)
    opening = F.col("balance") * F.pow(surviving, F.col("month_ahead") - 1) * growth(left) / growth(F.col("months"))
    months = alike.crossJoin(rates).withColumn("month_ahead", F.explode(F.sequence(F.lit(1), "months")))
    flows = months.withColumn("opening_balance", opening).withColumn("defaulted", defaulting * F.col("opening_balance"))
    paying: Column = F.col("opening_balance") - F.col("defaulted")
    flows = flows.withColumns(
        {"interest": rate * paying, "scheduled": paying * F.when(rate == 0, 1.0).otherwise(rate) / growth(left)}
    )
    flows = flows.withColumn("prepaid", prepaying * (paying - F.col("scheduled")))
    return flows.groupBy("month_ahead").agg(*[F.sum(c).alias(c) for c in FLOWS])


def live_book_cash_flows(book: Book, static: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """The live book's interest, principal, prepayments and defaults per month
    until it matures, at the prepayment and default rates of its last year."""
    as_of = as_of or book.config.cutoff
    return project(projected_accounts(book, static, as_of), monthly_rates(book, as_of))


def cash_flow_backtest(book: Book, static: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """A projection made a year before the cut-off beside what the same accounts
    did in the twelve months after it.

    The projection's rates and the actual figures read the same columns of the
    curated tape within one query, so Spark shuffles them once for both.
    """
    as_of = as_of or book.config.cutoff.replace(year=book.config.cutoff.year - 1)
    accounts = projected_accounts(book, static, as_of)
    expected = project(accounts, monthly_rates(book, as_of)).select("month_ahead", "opening_balance", "prepaid", "defaulted")

    ahead = calendar_months(F.lit(as_of), "date")
    rows = _until_default(book, as_of).where((F.col("date") == F.last_day("date")) & ahead.between(0, YEAR))
    # Other accounts are left out of the sums, not of the rows: a filter would reach
    # the tape's scan, and the rates could not share its shuffle.
    projected = accounts.select("baseloanid", "loanid", F.lit(True).alias("projected"))
    rows = rows.join(projected, ["baseloanid", "loanid"], "left")
    performing = F.when(F.coalesce(is_charged_off(), F.lit(False)), 0).otherwise(F.col("balance"))
    actual_sum = lambda c: F.sum(F.when(F.col("projected"), c))
    by_month = rows.withColumn("ahead", ahead).groupBy("ahead").agg(
        actual_sum(performing).alias("balance"),
        actual_sum(F.col("prepayment")).alias("actual_prepaid"),
        actual_sum(F.col("charge_off_balance")).alias("actual_defaulted"),
    )
    # A month end has its own flows, and its balance opens the month after it.
    own = F.col("month_ahead") == F.col("ahead")
    happened = by_month.withColumn("month_ahead", F.explode(F.array("ahead", F.col("ahead") + 1))).groupBy("month_ahead").agg(
        F.max(F.when(~own, F.col("balance"))).alias("actual_opening_balance"),
        *[F.max(F.when(own, F.col(c))).alias(c) for c in ("actual_prepaid", "actual_defaulted")],
    )
    months = book.spark.range(1, YEAR + 1).select(F.col("id").cast("int").alias("month_ahead"))
    beside = months.join(expected, "month_ahead", "left").join(happened, "month_ahead", "left")
    actual = lambda c: F.coalesce(F.col(c).cast(SUM), F.lit(0).cast(SUM)).alias(c)
    columns = []
    for c in ("opening_balance", "prepaid", "defaulted"):
        columns += [F.coalesce(c, F.lit(0.0)).alias(c), actual(f"actual_{c}")]
    return beside.select("month_ahead", *columns)
