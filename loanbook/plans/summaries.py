"""Book summaries: originations, the live perimeter, balance checks, the book
profile and stratifications at the cut-off, and monitoring aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.functions.calendar import calendar_months
from loanbook.functions.codes import closure, code, is_charged_off
from loanbook.operators.aggregates import annualise, clamp01, dsum, loans_and_sums, ratio
from loanbook.operators.curation import cohorts_once, excluded_loans
from loanbook.operators.measures import with_payment_measures, with_som_balance
from loanbook.operators.scope import in_scope, keep_listed_loans, with_cohort
from loanbook.plans.loan_tape import accounts_once
from loanbook.schemas import SUM, TAPE_COLUMNS
from loanbook.sources.tables import Book


def origination_summary(book: Book) -> DataFrame:
    """Originated balance and loan count by CHF flag and origination
    quarter, sold loans excluded."""
    cohorts = cohorts_once(book.cohort_dates)
    sold = excluded_loans(book.exclusion_criteria, C.SOLD)
    df = cohorts.join(sold, "baseloanid", "left_anti")
    return (
        df.groupBy("chf_loan", "origination_quarter")
        .agg(dsum("original_balance").alias("origination_balance"), F.count(F.lit(1)).alias("loan_count"))
        .orderBy(F.asc_nulls_first("chf_loan"), F.asc_nulls_first("origination_quarter"))
    )


def live_perimeter_summary(book: Book) -> DataFrame:
    """Current balance of the live book by category and origination quarter;
    every perimeter row counts, repeats included."""
    return (
        book.live_perimeter.groupBy("book_category", "origination_quarter")
        .agg(dsum("total_exposure").alias("current_balance"))
        .orderBy(F.asc_nulls_first("book_category"), F.asc_nulls_first("origination_quarter"))
    )


def balance_check(book: Book, as_of: dt.date | None = None) -> DataFrame:
    """Each listed perimeter loan's exposure summed over its accounts on the
    perimeter date."""
    cfg = book.config
    as_of = as_of or cfg.perimeter_as_of
    df = book.curated.filter(F.col("date") == F.lit(as_of))
    df = keep_listed_loans(df, book.lp_mar23)
    return df.groupBy("date", "baseloanid").agg(dsum(F.col("balance") + F.col("arrears")).alias("balance"))


def loan_history(book: Book, baseloanid: int | None = None) -> DataFrame:
    """Every loaded row of one base loan, repeats kept, in date then loanid
    order.  The filter on the base loan reaches the Parquet scan."""
    loan = book.config.history_loan if baseloanid is None else baseloanid
    return (
        book.loan_months.filter(F.col("baseloanid") == F.lit(loan))
        .select(*TAPE_COLUMNS)
        .orderBy("date", "loanid")
    )


def book_weighted_averages(book: Book) -> DataFrame:
    """Monthly accounts, balance, balance-weighted total rate and
    balance-weighted seasoning in months."""
    df = in_scope(book.curated, book.config).filter(F.col("balance") > 0)
    df = with_cohort(df, book.cohort_dates)
    bal = F.col("balance")
    seasoned = F.col("origination_date").isNotNull()
    season = calendar_months("origination_date", "date")
    g = df.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        dsum(bal).alias("total_balance"),
        F.sum(bal * F.col("totalrate")).alias("_rate_x_bal"),
        F.sum(F.when(seasoned, bal * season)).alias("_season_x_bal"),
        F.sum(F.when(seasoned, bal)).alias("_seasoned_bal"),
    )
    return g.select(
        "date",
        "n_accounts",
        "total_balance",
        ratio("_rate_x_bal", "total_balance").alias("wa_totalrate"),
        ratio("_season_x_bal", "_seasoned_bal").alias("wa_seasoning_months"),
    )


def cutoff_rows(book: Book, as_of: dt.date | None = None) -> DataFrame:
    """Curated rows of the analysed product on the cut-off date."""
    as_of = as_of or book.config.cutoff
    return in_scope(book.curated.filter(F.col("date") == F.lit(as_of)), book.config)


LTV_BANDS = ((50, "0-50"), (60, "50-60"), (70, "60-70"), (80, "70-80"), (90, "80-90"))


def ltv_band(col: str = "original_ltv"):
    ltv = F.col(col)
    (bound, label), *rest = LTV_BANDS
    expr = F.when(ltv < bound, label)
    for bound, label in rest:
        expr = expr.when(ltv < bound, label)
    return expr.when(ltv >= 90, "90+")


def pool_stratification(book: Book, static: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Live book at the cut-off by property region, purpose and original LTV
    band, with balance shares."""
    df = cutoff_rows(book, as_of).filter(
        (F.col("balance") > 0) & ~F.coalesce(is_charged_off(), F.lit(False))
    )
    attrs = accounts_once(static).select("loanid", "property_region", "purpose", "original_ltv")
    df = df.join(attrs, "loanid", "left")
    dims = F.array(
        F.struct(F.lit("property_region").alias("dimension"), F.col("property_region").alias("stratum")),
        F.struct(F.lit("purpose").alias("dimension"), F.col("purpose").alias("stratum")),
        F.struct(F.lit("ltv_band").alias("dimension"), ltv_band().alias("stratum")),
    )
    long = df.select("balance", F.inline(dims))
    g = long.groupBy("dimension", F.coalesce(F.col("stratum"), F.lit("unknown")).alias("stratum")).agg(
        F.count(F.lit(1)).alias("n_accounts"), dsum("balance").alias("balance")
    )
    total = F.sum("balance").over(Window.partitionBy("dimension"))
    return g.withColumn("balance_share", ratio("balance", total))


def branch_concentration(book: Book, top: int = 10, as_of: dt.date | None = None) -> DataFrame:
    """The ``top`` branches by balance at the cut-off and their share of the
    book.  Branches are aggregated first, so the ranking runs on one row per
    branch."""
    df = cutoff_rows(book, as_of).filter(F.col("balance").isNotNull())
    g = df.groupBy("branchid").agg(dsum("balance").alias("balance"), F.count(F.lit(1)).alias("n_accounts"))
    everything = Window.partitionBy()
    ranked = g.withColumns(
        {
            "rank": F.row_number().over(everything.orderBy(F.desc("balance"), "branchid")),
            "_total": F.sum("balance").over(everything),
        }
    )
    return ranked.filter(F.col("rank") <= top).select(
        F.col("rank").cast("int").alias("rank"),
        "branchid",
        "balance",
        "n_accounts",
        ratio("balance", "_total").alias("share"),
    )


def seasoning_profile(book: Book, as_of: dt.date | None = None) -> DataFrame:
    """Balance at the cut-off by whole years since origination."""
    df = cutoff_rows(book, as_of).filter(F.col("balance") > 0)
    df = with_cohort(df, book.cohort_dates)
    years = F.floor(calendar_months("origination_date", "date") / 12).cast("int")
    return df.groupBy(years.alias("seasoning_years")).agg(
        F.count(F.lit(1)).alias("n_accounts"), dsum("balance").alias("balance")
    )


def npl_flag_summary(book: Book) -> DataFrame:
    """Monthly split of the book by the bank's NPL flag."""
    df = in_scope(book.curated, book.config).withColumn("_one", F.lit(1))
    g = loans_and_sums(
        df,
        ["date", "npl_flag"],
        {"_accounts": "_one", "balance": "balance", "arrears": "arrears"},
    )
    return g.select(
        "date",
        "npl_flag",
        F.col("_accounts").cast("bigint").alias("n_accounts"),
        "n_loans",
        "balance",
        "arrears",
    )


def exclusion_impact(book: Book) -> DataFrame:
    """Monthly loans and balance that each exclusion reason removes."""
    reasons = book.exclusion_criteria.select(
        "baseloanid", code("criteria").alias("criteria")
    ).distinct()
    df = book.curated.select("baseloanid", "date", "balance").join(reasons, "baseloanid")
    return loans_and_sums(df, ["date", "criteria"], {"balance": "balance"}).select(
        "date", "criteria", "n_loans", "balance"
    )


def approx_loans_by_month(book: Book, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct base loans per reporting date (HyperLogLog++,
    relative standard deviation ``rsd``), over every loaded row."""
    return book.loan_months.groupBy("date").agg(
        F.approx_count_distinct("baseloanid", rsd).cast("double").alias("approx_n_loans")
    )


def balance_quantiles_by_month(book: Book, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive balances per
    month (rank error at most ``1/accuracy`` of the month's rows)."""
    df = in_scope(book.curated, book.config).filter(F.col("balance") > 0)
    q = F.percentile_approx(F.col("balance").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = df.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return g.select(
        "date",
        "n_rows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def tape_snapshot_as_of(book: Book, as_of: dt.date | None = None) -> DataFrame:
    """Each account's latest state on or before ``as_of``; the date filter
    reaches the scan and the per-account pick needs no extra exchange."""
    as_of = as_of or book.config.cutoff
    df = book.curated.filter(F.col("date") <= F.lit(as_of))
    state = F.struct("date", "balance", "arrears", "dpd", "closure_type")
    g = df.groupBy("baseloanid", "loanid").agg(F.max_by(state, "date").alias("_s"))
    return g.select(
        "loanid",
        "baseloanid",
        F.col("_s.date").alias("snapshot_date"),
        F.col("_s.balance").alias("balance"),
        F.col("_s.arrears").alias("arrears"),
        F.col("_s.dpd").alias("dpd"),
        F.col("_s.closure_type").alias("closure_type"),
        calendar_months(F.col("_s.date"), F.lit(as_of)).alias("months_stale"),
    )


def prepayment_by_branch(book: Book) -> DataFrame:
    """Monthly prepayment speed per branch, with the part that went to another
    lender, to spot branches whose borrowers refinance away."""
    df = with_som_balance(with_payment_measures(in_scope(book.curated, book.config)), book.config.history_start)
    away = F.when(closure() == C.REFINANCED, F.col("prepayment"))
    g = df.groupBy("date", "branchid").agg(
        dsum("prepayment").alias("prepayment"),
        F.coalesce(F.sum(away), F.lit(0)).cast(SUM).alias("refinanced"),
        dsum("som_balance").alias("som_balance"),
    )
    smm = clamp01(ratio("prepayment", "som_balance"))
    return g.select("*", smm.alias("smm"), annualise(smm, 12).alias("cpr"))
