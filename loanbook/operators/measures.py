"""Per account-month payment measures.

``due`` is what the month asked for and ``gross`` what came in.  Receipts
count as cash only under a cash closure code; under any other code they are
accounting entries.  A NULL closure code is neither cash nor non-cash: cash
received is 0, yet prepayment and underpayment are still measured, because
the tests ``IN`` and ``NOT IN`` both fail on NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.functions.codes import closure
from loanbook.schemas import SUM



def account_window() -> Window:
    """An account's rows in date order.  Leading with the base loan lets the
    window reuse the tape's partitioning by base loan."""
    return Window.partitionBy("baseloanid", "loanid").orderBy("date")


def account_rows() -> Window:
    """All rows of an account, unordered."""
    return Window.partitionBy("baseloanid", "loanid")


def base_loan_window() -> Window:
    """A base loan's rows (all its accounts) by date, ties to the smaller loanid."""
    return Window.partitionBy("baseloanid").orderBy("date", "loanid")

MEASURE_COLUMNS = [
    "eom_balance",
    "payment_due",
    "payment_received",
    "prepayment",
    "underpayment",
    "som_balance",
    "charge_off_balance",
]


def due() -> Column:
    return F.col("principal_due") + F.col("interest_due") + F.col("otherdue")


def gross() -> Column:
    return (
        F.col("principal_received")
        + F.col("interest_received")
        + F.col("otherdue_received")
        + F.col("oneoffpayment")
    )


def exposure() -> Column:
    """Balance plus arrears; NULL when either is."""
    return F.col("balance") + F.col("arrears")


def with_payment_measures(df: DataFrame) -> DataFrame:
    """Adds ``eom_balance``, ``payment_due``, ``payment_received``,
    ``prepayment`` and ``underpayment``."""
    c = closure()
    cash = c.isin(*C.CASH_CODES)
    non_cash = c.isNotNull() & ~cash
    excess = gross() - due()
    return df.withColumns(
        {
            "eom_balance": exposure().cast(SUM),
            "payment_due": due().cast(SUM),
            "payment_received": F.when(cash, gross()).otherwise(0).cast(SUM),
            "prepayment": F.when(non_cash, 0).when(excess > 0, excess).otherwise(0).cast(SUM),
            "underpayment": F.when(non_cash, 0).when(excess < 0, -excess).otherwise(0).cast(SUM),
        }
    )


def with_previous_exposure(df: DataFrame) -> DataFrame:
    """Adds ``prev_eom_balance``: the exposure of the account's previous row."""
    if "prev_eom_balance" in df.columns:
        return df
    return df.withColumn("prev_eom_balance", F.lag(exposure()).over(account_window()))


def with_som_balance(df: DataFrame, history_start: dt.date = C.DEFAULT.history_start) -> DataFrame:
    """Adds ``som_balance``: the account's previous exposure, falling back to
    the row's own exposure after the first month of history."""
    df = with_previous_exposure(df)
    own = F.when(F.col("date") > F.lit(history_start), exposure())
    return df.withColumn("som_balance", F.coalesce(F.col("prev_eom_balance"), own).cast(SUM))


def with_charge_off_balance(df: DataFrame) -> DataFrame:
    """Adds ``charge_off_balance``: on a charged-off row the account's
    previous exposure (no fallback), otherwise 0."""
    df = with_previous_exposure(df)
    return df.withColumn(
        "charge_off_balance",
        F.when(closure() == C.CHARGED_OFF, F.col("prev_eom_balance")).otherwise(0).cast(SUM),
    )


def loan_month_measures(curated: DataFrame, config: C.BookConfig = C.DEFAULT) -> DataFrame:
    """All payment measures of every curated account-month."""
    df = with_payment_measures(curated)
    df = with_som_balance(df, config.history_start)
    df = with_charge_off_balance(df)
    return df.select("loanid", "date", "baseloanid", *MEASURE_COLUMNS)
