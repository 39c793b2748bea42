"""Ready-to-run jobs: each takes a Spark session and the folder holding the
book's tables (``loan_months.parquet``, ``cohort_dates.parquet``, ...) and
returns the job's result as a DataFrame.

Jobs that also write files (extracts, loads, the report pack) write into a
new folder under the session's shared checkpoint folder and return what
they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.operators import curation
from loanbook.operators.measures import loan_month_measures as _measures
from loanbook.operators.rates import loan_month_rate_types as _rate_types
from loanbook.operators.states import loan_month_states as _states
from loanbook.plans import bridge, cash_flows, cube, curves, delinquency, extracts, issue_log, lineage, loan_tape, model, quality, rate_reports, summaries
from loanbook.runtime import work_folder, write_partitioned
from loanbook.schemas import STATIC, TAPE, TAPE_COLUMNS
from loanbook.sources import deliveries as dl
from loanbook.sources.clean_files import read_clean_files, write_clean_files
from loanbook.sources.delimited import read_delimited, write_delimited
from loanbook.sources.static import clean_static_tape, read_static_text
from loanbook.sources.tables import Book, table_path
from loanbook.streaming.deliveries import read_loaded_tape, read_quarantine, run_delivery_ingest


def book(spark: SparkSession, book_dir: str) -> Book:
    return Book(spark, book_dir)


# Curation and per-row measures


def curated_tape(spark: SparkSession, book_dir: str) -> DataFrame:
    return book(spark, book_dir).curated


def loan_month_measures(spark: SparkSession, book_dir: str) -> DataFrame:
    b = book(spark, book_dir)
    return _measures(b.curated, b.config)


def loan_month_states(spark: SparkSession, book_dir: str) -> DataFrame:
    return _states(book(spark, book_dir).curated)


def loan_month_rate_types(spark: SparkSession, book_dir: str) -> DataFrame:
    return _rate_types(book(spark, book_dir).curated)


# Cohort curves


def prepayment_curve(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.prepayment_curve(book(spark, book_dir))


def balance_movement(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.balance_movement(book(spark, book_dir))


def cpr_curve(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.cpr_curve(curves.balance_movement(book(spark, book_dir)))


def cdr_curve(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.cdr_curve(curves.balance_movement(book(spark, book_dir)))


def cpr_triangle(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.cohort_triangle(cpr_curve(spark, book_dir), "cpr")


def cdr_triangle(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.cohort_triangle(cdr_curve(spark, book_dir), "cdr")


def cumulative_prepayment_curve(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.cumulative_prepayment_curve(book(spark, book_dir))


def cumulative_writeoff_curve(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.cumulative_writeoff_curve(book(spark, book_dir))


def cohort_pool_factor(spark: SparkSession, book_dir: str) -> DataFrame:
    return curves.cohort_pool_factor(book(spark, book_dir))


# Delinquency


def roll_rate(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.roll_rate(book(spark, book_dir))


def roll_rate_matrix(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.roll_rate_matrix(roll_rate(spark, book_dir))


def cure_rates(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.cure_rates(roll_rate(spark, book_dir))


def roll_matrix_projection(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.roll_matrix_projection(book(spark, book_dir))


def arrears_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.arrears_summary(book(spark, book_dir))


def arrears_by_cohort(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.arrears_by_cohort(book(spark, book_dir))


def arrears_streaks(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.arrears_streaks(book(spark, book_dir).curated)


def default_events(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.default_events(book(spark, book_dir))


def recovery_curve(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.recovery_curve(book(spark, book_dir))


def npl_recovery_forecast(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.npl_recovery_forecast(book(spark, book_dir))


def loss_severity_by_default_quarter(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.loss_severity_by_default_quarter(book(spark, book_dir))


def writeoff_by_month(spark: SparkSession, book_dir: str) -> DataFrame:
    return delinquency.writeoff_by_month(book(spark, book_dir))


def default_probability_model(spark: SparkSession, book_dir: str) -> DataFrame:
    return model.default_probability_model(book(spark, book_dir))


# Rate types and options


def prepayment_by_rate_type(spark: SparkSession, book_dir: str) -> DataFrame:
    return rate_reports.prepayment_by_rate_type(book(spark, book_dir))


def monthly_cpr_by_rate_type(spark: SparkSession, book_dir: str) -> DataFrame:
    return rate_reports.monthly_cpr_by_rate_type(book(spark, book_dir))


def prepayment_by_branch(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.prepayment_by_branch(book(spark, book_dir))


def rate_type_mix(spark: SparkSession, book_dir: str) -> DataFrame:
    return rate_reports.rate_type_mix(prepayment_by_rate_type(spark, book_dir))


def option_exercise(spark: SparkSession, book_dir: str) -> DataFrame:
    return rate_reports.option_exercise(book(spark, book_dir))


def option_exercise_rate(spark: SparkSession, book_dir: str) -> DataFrame:
    return rate_reports.option_exercise_rate(option_exercise(spark, book_dir))


# Summaries


def origination_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.origination_summary(book(spark, book_dir))


def live_perimeter_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.live_perimeter_summary(book(spark, book_dir))


def balance_check(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.balance_check(book(spark, book_dir))


def loan_history(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.loan_history(book(spark, book_dir))


def book_weighted_averages(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.book_weighted_averages(book(spark, book_dir))


def pool_stratification(spark: SparkSession, book_dir: str) -> DataFrame:
    b = book(spark, book_dir)
    return summaries.pool_stratification(b, clean_static_tape(b.static_tape))


def branch_concentration(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.branch_concentration(book(spark, book_dir))


def seasoning_profile(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.seasoning_profile(book(spark, book_dir))


def npl_flag_summary(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.npl_flag_summary(book(spark, book_dir))


def exclusion_impact(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.exclusion_impact(book(spark, book_dir))


def book_cube(spark: SparkSession, book_dir: str) -> DataFrame:
    return cube.book_cube(book(spark, book_dir))


def monthly_balance_bridge(spark: SparkSession, book_dir: str) -> DataFrame:
    return bridge.monthly_balance_bridge(book(spark, book_dir))


def approx_loans_by_month(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.approx_loans_by_month(book(spark, book_dir))


def balance_quantiles_by_month(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.balance_quantiles_by_month(book(spark, book_dir))


def tape_snapshot_as_of(spark: SparkSession, book_dir: str) -> DataFrame:
    return summaries.tape_snapshot_as_of(book(spark, book_dir))


# Quality checks and reconciliations


def duplicate_tape_keys(spark: SparkSession, book_dir: str) -> DataFrame:
    return curation.duplicate_tape_keys(book(spark, book_dir).loan_months)


def cohort_key_conflicts(spark: SparkSession, book_dir: str) -> DataFrame:
    return curation.cohort_key_conflicts(book(spark, book_dir).cohort_dates)


def missing_months(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.missing_months(book(spark, book_dir).loan_months)


def sub_account_overlaps(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.sub_account_overlaps(book(spark, book_dir).curated)


def tape_quality_report(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.tape_quality_report(book(spark, book_dir))


def balance_continuity_breaks(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.balance_continuity_breaks(book(spark, book_dir).curated)


def static_tape_coverage(spark: SparkSession, book_dir: str) -> DataFrame:
    b = book(spark, book_dir)
    return quality.static_tape_coverage(b.curated, b.static_tape)


def perimeter_coverage(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.perimeter_coverage(book(spark, book_dir))


def chf_flag_conflicts(spark: SparkSession, book_dir: str) -> DataFrame:
    return quality.chf_flag_conflicts(book(spark, book_dir))


def origination_date_conflicts(spark: SparkSession, book_dir: str) -> DataFrame:
    b = book(spark, book_dir)
    return quality.origination_date_conflicts(clean_static_tape(b.static_tape), b.cohort_dates)


def loan_id_lineage(spark: SparkSession, book_dir: str) -> DataFrame:
    return lineage.loan_id_lineage(book(spark, book_dir).curated)


# Deliveries


def ingest_dynamic_tape(spark: SparkSession, book_dir: str, target: str | None = None) -> DataFrame:
    """Loads the delivery lines into the tape table (and quarantine) of the
    folder ``target``, by default a new one, with the line counts per file
    beside them, and returns the loaded rows.  With the same target a later
    call goes on where the last one stopped."""
    folder = target or work_folder(spark, "ingest")
    delivery_line_counts(spark, book_dir).write.mode("overwrite").parquet(f"{folder}/line_counts")
    # As a pattern (in braces) the path may be one file or a folder of parts.
    table = table_path(book_dir, "{tape_deliveries}")
    run_delivery_ingest(
        spark, table, f"{folder}/tape", f"{folder}/quarantine", f"{folder}/_checkpoints"
    )
    return read_loaded_tape(spark, f"{folder}/tape")


def quarantine_delivery_lines(spark: SparkSession, book_dir: str) -> DataFrame:
    """Writes the rejected delivery lines to a quarantine folder and returns them."""
    folder = work_folder(spark, "quarantine")
    dl.quarantine_lines(book(spark, book_dir).tape_deliveries).write.parquet(folder)
    return read_quarantine(spark, folder)


def delivery_line_counts(spark: SparkSession, book_dir: str) -> DataFrame:
    return dl.delivery_line_counts(book(spark, book_dir).tape_deliveries)


def write_clean_tape(spark: SparkSession, book_dir: str) -> DataFrame:
    """Writes the accepted delivery rows as comma-separated text, one output
    per delivery file, and returns them as read back."""
    folder = work_folder(spark, "clean-tape")
    write_clean_files(book(spark, book_dir).tape_deliveries, folder)
    return read_clean_files(spark, folder)


def late_delivery_rows(spark: SparkSession, book_dir: str) -> DataFrame:
    return dl.late_delivery_rows(dl.clean_deliveries(book(spark, book_dir).tape_deliveries))


def _winners(b: Book) -> DataFrame:
    return dl.winning_rows(dl.parse_delivery_lines(b.tape_deliveries))


def upsert_tape_deliveries(spark: SparkSession, book_dir: str) -> DataFrame:
    """Writes the merged tape to a new table partitioned by year and returns it."""
    b = book(spark, book_dir)
    merged = dl.upsert_tape(b.loan_months, _winners(b))
    folder = work_folder(spark, "tape")
    write_partitioned(merged.withColumn("year", F.year("date")), "year", folder)
    schema = T.StructType(list(TAPE.fields) + [T.StructField("year", T.IntegerType())])
    return spark.read.schema(schema).parquet(folder).select(*TAPE_COLUMNS)


def vendor_issue_log(spark: SparkSession, book_dir: str) -> DataFrame:
    """Issues that the newest deliveries fixed, left open or brought in."""
    b = book(spark, book_dir)
    return issue_log.vendor_issue_log(b.loan_months, upsert_tape_deliveries(spark, book_dir), _winners(b))


def restated_delivery_rows(spark: SparkSession, book_dir: str) -> DataFrame:
    b = book(spark, book_dir)
    winners = _winners(b)
    return dl.restated_delivery_rows(curation.curated_tape(dl.delivered_keys(b.loan_months, winners)), winners)


def ingest_static_tape(spark: SparkSession, book_dir: str) -> DataFrame:
    """Cleans the static file, exports it as Parquet and returns the export."""
    folder = work_folder(spark, "static")
    clean_static_tape(book(spark, book_dir).static_tape).write.parquet(folder)
    return spark.read.schema(STATIC).parquet(folder)


def load_static_file(spark: SparkSession, path: str) -> DataFrame:
    """Cleans the bank's static text file at ``path``, writes the typed accounts
    to a new table and returns them."""
    folder = work_folder(spark, "static-file")
    clean_static_tape(read_static_text(spark, path)).write.parquet(folder)
    return spark.read.schema(STATIC).parquet(folder)


def build_cohort_dates(spark: SparkSession, book_dir: str) -> DataFrame:
    """Writes a cohort table made from the static file and returns it.  With
    ``Book.use_table`` it can take the place of the given one."""
    folder = work_folder(spark, "cohorts")
    loan_tape.build_cohort_dates(clean_static_tape(book(spark, book_dir).static_tape)).write.parquet(folder)
    return spark.read.parquet(folder)


# Investor deliverables


def cutoff_loan_tape(spark: SparkSession, book_dir: str) -> DataFrame:
    """Writes the loan-level tape as delimited text and returns it as read back."""
    b, folder = book(spark, book_dir), work_folder(spark, "loan-tape")
    write_delimited(loan_tape.cutoff_loan_tape(b, clean_static_tape(b.static_tape)), folder)
    return read_delimited(spark, folder, loan_tape.LOAN_TAPE)


def live_book_cash_flows(spark: SparkSession, book_dir: str) -> DataFrame:
    b = book(spark, book_dir)
    return cash_flows.live_book_cash_flows(b, clean_static_tape(b.static_tape))


def cash_flow_backtest(spark: SparkSession, book_dir: str) -> DataFrame:
    b = book(spark, book_dir)
    return cash_flows.cash_flow_backtest(b, clean_static_tape(b.static_tape))


def payment_history_extract(spark: SparkSession, book_dir: str) -> DataFrame:
    """Writes the investor extract as delimited text and returns it as read back."""
    folder = work_folder(spark, "extract")
    write_delimited(extracts.payment_history_extract(book(spark, book_dir)), folder)
    return extracts.read_extract(spark, folder)


def payment_history_since(spark: SparkSession, book_dir: str) -> DataFrame:
    folder = work_folder(spark, "extract-since")
    write_delimited(extracts.payment_history_since(book(spark, book_dir)), folder)
    return extracts.read_extract(spark, folder)


def investor_report_pack(spark: SparkSession, book_dir: str) -> DataFrame:
    return extracts.write_report_pack(book(spark, book_dir), work_folder(spark, "pack"))


def month_end_refresh(spark: SparkSession, book_dir: str) -> DataFrame:
    """Merges the deliveries into the tape, quarantines rejected lines, writes
    every report anew and returns how much of each has changed."""
    quarantine_delivery_lines(spark, book_dir)
    tape = upsert_tape_deliveries(spark, book_dir)
    return extracts.refresh_reports(book(spark, book_dir), tape, work_folder(spark, "month-end"))
