"""Completeness and accuracy checks on the tape and its side tables, and
reconciliations between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.functions.calendar import month_end_of_index, month_index
from loanbook.functions.codes import code, is_charged_off, is_chf_index
from loanbook.functions.parse import stripped
from loanbook.operators.curation import cohorts_once, excluded_loans
from loanbook.operators.measures import account_window
from loanbook.operators.scope import in_scope
from loanbook.schemas import SUM, TAPE_COLUMNS
from loanbook.sources.tables import Book


def _gap() -> tuple[Column, Column]:
    """The first and last missing month between a row of an account and the row
    before it, as month indexes; the first is the later one if none is missing.
    The rows must have distinct dates."""
    prev = F.lag("date").over(account_window())
    first = month_index(prev) + F.when(F.last_day(prev) > prev, 0).otherwise(1)
    return first, month_index("date") - 1


def missing_months(tape: DataFrame) -> DataFrame:
    """Month ends strictly inside an account's history with no row.

    Between two consecutive distinct dates of an account no other date
    exists, so every month end strictly between them is missing; the gaps
    come from a lag over the account's distinct dates, with no join and one
    shuffle of the three key columns.
    """
    dates = tape.select("baseloanid", "loanid", "date").repartition("baseloanid").distinct()
    first, last = _gap()
    gaps = dates.select("loanid", first.alias("_first"), last.alias("_last")).filter("_first <= _last")
    months = gaps.select("loanid", F.explode(F.sequence("_first", "_last")).alias("_mi"))
    return months.select("loanid", month_end_of_index("_mi").alias("missing_date"))


def sub_account_overlaps(curated: DataFrame) -> DataFrame:
    """Base loans with two or more accounts reported on the same date.  The
    curated tape has one row per account and date, so rows are counted."""
    g = curated.groupBy("baseloanid", "date").agg(F.count("loanid").alias("n_accounts"))
    return g.filter(F.col("n_accounts") >= 2)


def tape_quality_report(book: Book) -> DataFrame:
    """One failure count per named check on the loaded tape and the cohort
    table.

    All checks share one pass over each table: equal rows are counted first, then
    the rows of each account-month, then those of each base loan, which meets its
    rows of the cohort table.
    """
    ct = code("closure_type")
    rt = code("intratetype")
    row_checks = {
        "null_balance": F.col("balance").isNull(),
        "null_arrears": F.col("arrears").isNull(),
        "null_dpd": F.col("dpd").isNull(),
        "null_closure_type": F.col("closure_type").isNull(),
        "unknown_closure_type": ct.isNotNull() & ~ct.isin(*C.KNOWN_CLOSURE_CODES),
        "unknown_rate_type": rt.isNotNull() & ~rt.isin(*C.KNOWN_RATE_TYPES),
    }
    rows = book.loan_months.groupBy(*TAPE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    failures = [F.sum(F.when(failed, F.col("_copies"))).alias(name) for name, failed in row_checks.items()]
    months = (
        rows.repartition("baseloanid")
        .groupBy("baseloanid", "loanid", "date")
        .agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"), *failures)
    )
    first, last = _gap()
    loans = (
        months.withColumn("_missing", F.greatest(last - first + 1, F.lit(0)))
        .groupBy("baseloanid")
        .agg(
            F.count_if(F.col("_rows") > 1).alias("duplicate_key"),
            F.count_if(F.col("_versions") > 1).alias("conflicting_key"),
            F.sum("_missing").alias("missing_month"),
            *[F.sum(name).alias(name) for name in row_checks],
            F.lit(True).alias("_on_tape"),
        )
    )
    cohorts = book.cohort_dates.groupBy("baseloanid").agg(F.count(F.lit(1)).alias("_cohorts"))
    both = loans.join(cohorts, "baseloanid", "full")
    checks = {
        "duplicate_key": F.sum("duplicate_key"),
        "conflicting_key": F.sum("conflicting_key"),
        "duplicate_cohort_key": F.count_if(F.col("_cohorts") > 1),
        "missing_month": F.sum("missing_month"),
        **{name: F.sum(name) for name in row_checks},
        "no_cohort": F.count_if(F.col("_on_tape") & F.col("_cohorts").isNull()),
    }
    totals = both.agg(*[F.coalesce(n, F.lit(0)).cast("bigint").alias(name) for name, n in checks.items()])
    lines = [F.struct(F.lit(name).alias("check"), F.col(name).alias("n_failures")) for name in checks]
    return totals.select(F.inline(F.array(*lines)))


def balance_continuity_breaks(curated: DataFrame) -> DataFrame:
    """Account-months whose balance does not follow from the previous
    month's balance, drawdown, scheduled principal and lump payment."""
    co = F.coalesce(is_charged_off(), F.lit(False))
    df = curated.select(
        "baseloanid",
        "loanid",
        "date",
        "balance",
        "drawdown",
        "principal_due",
        "oneoffpayment",
        co.alias("_co"),
        F.lag("date").over(account_window()).alias("_prev_date"),
        F.lag("balance").over(account_window()).alias("previous_balance"),
        F.lag(co).over(account_window()).alias("_prev_co"),
    )
    prior_month_end = F.last_day(F.add_months(F.col("date"), -1))
    df = df.filter((F.col("_prev_date") == prior_month_end) & ~F.col("_co") & ~F.col("_prev_co"))
    raw = F.col("previous_balance") + F.col("drawdown") - F.col("principal_due") - F.col("oneoffpayment")
    expected = F.when(raw < 0, F.lit(0)).otherwise(raw).cast(SUM)
    df = df.withColumn("expected_balance", expected)
    broken = (
        F.col("balance").isNull()
        | F.col("expected_balance").isNull()
        | (F.col("balance") != F.col("expected_balance"))
    )
    return df.filter(broken).select(
        "loanid",
        "date",
        "previous_balance",
        "balance",
        "expected_balance",
        (F.col("balance") - F.col("expected_balance")).cast(SUM).alias("difference"),
    )


def _one_side(a: DataFrame, b: DataFrame, key: str, only_a: str, only_b: str) -> DataFrame:
    """Keys found in exactly one of two ID lists, without a join: a union and
    one aggregate that combines repeats map-side."""
    both = a.select(key, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(key, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    g = both.groupBy(key).agg(F.max("_a").alias("_a"), F.max("_b").alias("_b"))
    return g.filter(F.col("_a") != F.col("_b")).select(
        key, F.when(F.col("_a") == 1, only_a).otherwise(only_b).alias("side")
    )


def static_tape_coverage(curated: DataFrame, static_raw: DataFrame) -> DataFrame:
    """Accounts in the tape but not the static file (``no_static``) and the
    reverse (``no_tape``)."""
    static_ids = static_raw.select(stripped("loan_id_current").alias("loanid")).filter(
        F.col("loanid").isNotNull()
    )
    return _one_side(curated.select("loanid"), static_ids, "loanid", "no_static", "no_tape")


def perimeter_coverage(book: Book, as_of=None) -> DataFrame:
    """Perimeter loans not in the book on the perimeter date (``not_in_book``)
    and book loans not listed (``not_listed``)."""
    cfg = book.config
    as_of = as_of or cfg.perimeter_as_of
    listed = book.lp_mar23.select("baseloanid")
    day = in_scope(book.curated.filter(F.col("date") == F.lit(as_of)), cfg)
    sold = excluded_loans(book.exclusion_criteria, C.SOLD)
    day = day.join(sold, "baseloanid", "left_anti")
    return _one_side(listed, day.select("baseloanid"), "baseloanid", "not_in_book", "not_listed")


def chf_flag_conflicts(book: Book) -> DataFrame:
    """Base loans whose cohort CHF flag disagrees with the tape's rate index.  A
    missing flag says nothing, so it is no conflict."""
    per_loan = book.curated.groupBy("baseloanid").agg(
        F.max(is_chf_index().cast("int")).alias("_idx"), F.count(F.lit(1)).alias("n_rows")
    )
    flags = cohorts_once(book.cohort_dates).select("baseloanid", "chf_loan")
    df = per_loan.join(flags, "baseloanid", "inner")
    df = df.select(
        "baseloanid",
        (F.col("chf_loan") == 1).alias("by_flag"),
        (F.col("_idx") == 1).alias("by_index"),
        "n_rows",
    )
    return df.filter(F.col("by_flag") != F.col("by_index"))


def origination_date_conflicts(static: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Static accounts whose origination date differs from the cohort
    table's date for the same base loan (NULL on one side differs)."""
    s = static.select("loanid", "baseloanid", F.col("origination_date").alias("static_origination_date")).distinct()
    c = cohorts_once(cohorts).select("baseloanid", F.col("origination_date").alias("cohort_origination_date"))
    df = s.join(c, "baseloanid", "inner")
    return df.filter(~F.col("static_origination_date").eqNullSafe(F.col("cohort_origination_date")))
