"""What the newest deliveries did to the tape's issues, for the data vendor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.functions.codes import code
from loanbook.operators.curation import curated_tape, row_version
from loanbook.plans.quality import balance_continuity_breaks, missing_months

KEY = ["check", "loanid", "date"]


def account_issues(tape: DataFrame) -> DataFrame:
    """One row per check that an account fails on a date: check, loanid, date.

    Repeats, restatements and all checks of single rows come from one aggregate
    per account and month.  Rows are checked and hashed where they are read, so
    only their keys, hashes and failures are shuffled.
    """
    closure, rate = code("closure_type"), code("intratetype")
    fails = {f"null_{c}": F.col(c).isNull() for c in ("balance", "arrears", "dpd", "closure_type")} | {
        "unknown_closure_type": closure.isNotNull() & ~closure.isin(*C.KNOWN_CLOSURE_CODES),
        "unknown_rate_type": rate.isNotNull() & ~rate.isin(*C.KNOWN_RATE_TYPES),
    }
    checked = [F.coalesce(failed, F.lit(False)).alias(name) for name, failed in fails.items()]
    rows = tape.select("loanid", "date", row_version().alias("version"), *checked).repartition("loanid")
    keys = rows.groupBy("loanid", "date").agg(
        (F.count(F.lit(1)) > 1).alias("duplicate_key"),
        (F.min("version") != F.max("version")).alias("conflicting_key"),
        *[F.bool_or(name).alias(name) for name in fails],
    )
    names = ["duplicate_key", "conflicting_key", *fails]
    failed = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in names]))
    per_key = keys.select(F.explode(failed).alias("check"), "loanid", "date")
    missing = missing_months(tape).select(F.lit("missing_month"), "loanid", "missing_date")
    breaks = balance_continuity_breaks(curated_tape(tape)).select(F.lit("balance_break"), "loanid", "date")
    return per_key.union(missing).union(breaks)


def vendor_issue_log(before: DataFrame, after: DataFrame, winners: DataFrame) -> DataFrame:
    """Every issue of the tape ``before`` or ``after`` a merge: ``fixed``, ``open``
    or ``new``, with the delivery file whose row won that account and date.

    Rows without an account or a date cannot be told to anyone and are left out.
    """
    named = "loanid IS NOT NULL AND date IS NOT NULL"
    sides = account_issues(before.where(named)).withColumn("side", F.lit(1)).union(
        account_issues(after.where(named)).withColumn("side", F.lit(2))
    )
    found = sides.groupBy(*KEY).agg(F.bit_or("side").alias("side"))
    status = F.when(F.col("side") == 1, "fixed").when(F.col("side") == 2, "new").otherwise("open")
    files = winners.where(named).select("loanid", "date", "file_name")
    return found.join(files, ["loanid", "date"], "left").select(*KEY, status.alias("status"), "file_name")
