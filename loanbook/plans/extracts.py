"""Investor deliverables: the payment-history extract and the report pack."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.curation import row_version, save_curated
from loanbook.operators.scope import in_scope
from loanbook.schemas import EXTRACT, EXTRACT_COLUMNS
from loanbook.sources.delimited import read_delimited, write_delimited
from loanbook.sources.tables import Book


def payment_history_extract(book: Book) -> DataFrame:
    """Every loaded row of the analysed product, repeats kept, with the 23
    agreed fields in the agreed order.  Only those columns are read."""
    return in_scope(book.loan_months, book.config).select(*EXTRACT_COLUMNS)


def payment_history_since(book: Book, after: dt.date | None = None) -> DataFrame:
    """The extract restricted to reporting dates strictly after ``after``;
    the date filter reaches the Parquet scan."""
    after = after or book.config.extract_after
    return payment_history_extract(book).filter(F.col("date") > F.lit(after))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The extract as read back from the text written to ``path``."""
    return read_delimited(spark, path, EXTRACT)


def write_report_pack(book: Book, out_dir: str) -> DataFrame:
    """Writes every investor analysis to its own folder under ``out_dir``
    (the extract as gzipped delimited text, the rest as Parquet) and returns one row
    per report with the number of rows written, counted as they are written.

    The curated tape is saved once, bucketed by base loan, and shared by all
    reports.  The balance movement curve is written first, and the prepayment,
    CPR and CDR curves are read from what was written rather than recomputed
    from the tape.
    """
    from loanbook.plans import curves, delinquency, rate_reports, summaries

    spark = book.spark
    root = out_dir.rstrip("/")
    table = f"curated_tape_{uuid.uuid4().hex}"
    book.use_curated(save_curated(book.curated, table, f"{root}/curated_tape"))
    manifest = []

    def write(name: str, df: DataFrame, writer: Callable[[DataFrame, str], None]) -> None:
        written = Observation()
        writer(df.observe(written, F.count(F.lit(1)).alias("n_rows")), f"{root}/{name}")
        manifest.append((name, written.get["n_rows"]))

    as_parquet = lambda df, path: df.write.parquet(path)
    write("payment_history_extract", payment_history_extract(book), partial(write_delimited, compression="gzip"))
    write("balance_movement", curves.balance_movement(book), as_parquet)
    movement = read_report(spark, root, "balance_movement")
    reports = {
        "prepayment_curve": lambda: movement.select(*curves.PREPAYMENT_COLUMNS),
        "roll_rate": lambda: delinquency.roll_rate(book),
        "arrears_summary": lambda: delinquency.arrears_summary(book),
        "origination_summary": lambda: summaries.origination_summary(book),
        "live_perimeter_summary": lambda: summaries.live_perimeter_summary(book),
        "balance_check": lambda: summaries.balance_check(book),
        "prepayment_by_rate_type": lambda: rate_reports.prepayment_by_rate_type(book),
        "option_exercise": lambda: rate_reports.option_exercise(book),
        "cpr_curve": lambda: curves.cpr_curve(movement),
        "cdr_curve": lambda: curves.cdr_curve(movement),
    }
    for name, build in reports.items():
        write(name, build(), as_parquet)
    spark.sql(f"DROP TABLE {table}")  # the name alone: its files stay in the pack
    return spark.createDataFrame(manifest, "report string, n_rows bigint")


def read_report(spark: SparkSession, pack_dir: str, report: str) -> DataFrame:
    """A report of a pack, as it was written."""
    path = f"{pack_dir}/{report}"
    return read_extract(spark, path) if report == "payment_history_extract" else spark.read.parquet(path)


def unchanged_rows(before: DataFrame, after: DataFrame) -> int:
    """Rows that two results have in common, each as often as both hold it.

    Results may be as long as the tape, so rows are told apart by 128 bits of
    hashes, and only those are shuffled.
    """
    columns = before.columns
    hashes = [row_version(columns).alias("_a"), row_version(columns[::-1]).alias("_b")]
    sides = before.select(*hashes, F.lit(0).alias("_after")).union(after.select(*hashes, F.lit(1).alias("_after")))
    both = sides.repartition("_a").groupBy("_a", "_b").agg(F.sum("_after").alias("after"), F.count(F.lit(1)).alias("all"))
    return both.agg(F.sum(F.least("after", F.col("all") - F.col("after")))).first()[0] or 0


def refresh_reports(book: Book, new_tape: DataFrame, out_dir: str) -> DataFrame:
    """Writes the report pack on the tape as it was and on the new one, below
    ``out_dir``, and returns how many rows each report has, had and kept."""
    spark, root = book.spark, out_dir.rstrip("/")
    before = write_report_pack(book, f"{root}/before").collect()
    refreshed = Book(spark, book.book_dir, book.config).use_table("loan_months", new_tape)
    after = {r["report"]: r["n_rows"] for r in write_report_pack(refreshed, f"{root}/after").collect()}
    rows = []
    for report, n_before in before:
        same = unchanged_rows(*(read_report(spark, f"{root}/{side}", report) for side in ("before", "after")))
        rows.append((report, after[report], n_before, same))
    return spark.createDataFrame(rows, "report string, n_rows bigint, n_before bigint, n_unchanged bigint")
