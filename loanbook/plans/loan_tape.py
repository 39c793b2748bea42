"""The loan-level tape for investors, and the cohort table, both from the
static file."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.functions.calendar import calendar_months, quarter_label
from loanbook.functions.codes import arrears_bucket
from loanbook.operators.measures import with_payment_measures
from loanbook.operators.scope import drop_excluded, in_scope
from loanbook.schemas import MONEY, RATE, SUM, STATIC
from loanbook.sources.tables import Book

RECORD_MONTHS = 12
NO_RECORD = "-"
# One character per arrears bucket, in ladder order.
PAY_CODES = {label: str(i) for i, label in enumerate((C.PERFORMING, *C.ARREARS_LABELS))} | {C.STATE_CHARGED_OFF: "X"}
OWN = ["closure_type", "balance", "arrears", "dpd", "totalrate"]
TERMS = ["origination_date", "maturity_date", "original_balance", "original_ltv", "property_region"]
LOAN_TAPE = f"""loanid string, baseloanid bigint, closure_type string, balance {MONEY.simpleString()},
    arrears {MONEY.simpleString()}, dpd int, totalrate {RATE.simpleString()}, origination_date date,
    maturity_date date, remaining_months int, original_balance {MONEY.simpleString()},
    original_ltv {RATE.simpleString()}, property_region string, pay_string string, cash_12m {SUM.simpleString()}"""


def accounts_once(static: DataFrame) -> DataFrame:
    """The cleaned static file counted once per account: exact repeats collapse,
    and an account whose rows disagree is left out, like one without an ID."""
    columns = [f.name for f in STATIC.fields]
    versions = static.where("loanid is not null").select(*columns).distinct()
    row = F.any_value(F.struct(*columns)).alias("row")
    return versions.groupBy("loanid").agg(F.count(F.lit(1)).alias("n"), row).where("n = 1").select("row.*")


def cutoff_loan_tape(book: Book, static: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Every account still owed at ``as_of`` (a month end): its balance, terms,
    collateral and payment record of the twelve months up to then.

    The tape is filtered to those months before curation, and one aggregate per
    account picks the last row, writes the record and sums the cash.
    """
    as_of = as_of or book.config.cutoff
    days = [d.date() for d in pd.date_range(end=as_of, periods=RECORD_MONTHS, freq="ME")]
    rows = with_payment_measures(in_scope(book.curated, book.config).where(F.col("date").isin(days)))
    codes = F.create_map(*[F.lit(text) for pair in PAY_CODES.items() for text in pair])
    rows = rows.withColumn("code", F.coalesce(codes[arrears_bucket()], F.lit(NO_RECORD)))
    record = [F.coalesce(F.max(F.when(F.col("date") == day, F.col("code"))), F.lit(NO_RECORD)) for day in days]
    accounts = rows.groupBy("baseloanid", "loanid").agg(
        F.max(F.when(F.col("date") == as_of, F.struct(*OWN))).alias("own"),
        F.concat(*record).alias("pay_string"),
        F.coalesce(F.sum("payment_received"), F.lit(0)).cast(SUM).alias("cash_12m"),
    )
    owed = F.coalesce("own.balance", F.lit(0)) + F.coalesce("own.arrears", F.lit(0)) > 0
    live = accounts.where(F.col("own").isNotNull() & owed)
    live = drop_excluded(live, book.exclusion_criteria, C.SOLD)
    live = live.join(accounts_once(static).select("loanid", *TERMS), "loanid", "left")
    return live.select(
        "loanid",
        "baseloanid",
        "own.*",
        *TERMS[:2],
        calendar_months(F.lit(as_of), "maturity_date").alias("remaining_months"),
        *TERMS[2:],
        "pay_string",
        "cash_12m",
    )


def build_cohort_dates(static: DataFrame) -> DataFrame:
    """The cohort table, one row per base loan over all its accounts: earliest
    origination date, its quarter, CHF flag and original balance."""
    accounts = accounts_once(static).where("baseloanid is not null")
    loans = accounts.groupBy("baseloanid").agg(
        F.min("origination_date").alias("origination_date"),
        F.max(F.coalesce((F.upper("chf_loan_flag") == "Y").cast("int"), F.lit(0))).alias("chf_loan"),
        F.sum("original_balance").cast(SUM).alias("original_balance"),
    )
    return loans.select(
        "baseloanid",
        "origination_date",
        quarter_label("origination_date").alias("origination_quarter"),
        "chf_loan",
        "original_balance",
    )
