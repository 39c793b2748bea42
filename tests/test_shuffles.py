"""Jobs move the tape as seldom and as narrow as they can: results of small books
are checked together with the plans that make them."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helpers import loan_id, tape_row, write_book
from loanbook import jobs
from loanbook.operators.curation import curated_tape
from loanbook.plans import cash_flows, extracts, issue_log, quality
from loanbook.runtime import OPEN_FILES_CONF
from loanbook.schemas import DELIVERIES, STATIC, TAPE
from loanbook.sources.tables import Book


def plan(df) -> str:
    """The plan as made, without what running the query has changed in it."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def shuffles(df) -> int:
    return plan(df).count("Exchange hashpartitioning")


def compares_whole_rows(df) -> bool:
    return bool(re.search(r"keys=\[[^]]*drawdown", plan(df)))


def test_curation_shuffles_the_tape_once(spark):
    rows = [
        *[tape_row(1, "2023-01-31", balance=5)] * 3,
        *[tape_row(2, "2023-01-31", balance=5)] * 2,
        tape_row(2, "2023-01-31", balance=6),
        # Equal but for the column that holds the value.
        tape_row(3, "2023-01-31", balance=7, drawdown=None),
        tape_row(3, "2023-01-31", balance=None, drawdown=7),
        tape_row(4, "2023-01-31", balance=None),
        tape_row(4, "2023-01-31", balance=None),
    ]
    curated = curated_tape(spark.createDataFrame(rows, TAPE))
    assert sorted(r["baseloanid"] for r in curated.collect()) == [1, 4]
    assert shuffles(curated) == 1 and not compares_whole_rows(curated)


def test_account_overlaps_need_no_shuffle_of_their_own(spark):
    rows = [tape_row(1, "2023-01-31", sub) for sub in (0, 1, 1, 2)] + [tape_row(2, "2023-01-31")]
    found = quality.sub_account_overlaps(curated_tape(spark.createDataFrame(rows, TAPE)))
    assert [(r["baseloanid"], r["n_accounts"]) for r in found.collect()] == [(1, 3)]
    assert shuffles(found) == 1


def test_merged_tape_is_not_sorted_to_be_written(spark, scratch, monkeypatch):
    """While the tape is written, a write into partitions has no sort in its plan."""
    spark.sql(f"CREATE TABLE by_year (balance INT, year INT) USING parquet PARTITIONED BY (year) LOCATION '{scratch}/by_year'")
    write, plans = DataFrameWriter.parquet, []

    def watched(self, path, *args, **options):
        plans.append(spark.sql("EXPLAIN INSERT INTO by_year SELECT 1, id FROM range(9)").first()[0])
        write(self, path, *args, **options)

    rows = [tape_row(n, day, balance=n) for n in (1, 1, 2) for day in ("2021-12-31", "2023-01-31")]
    rows.append((None, *tape_row(3, "2023-01-31")[1:]))
    book = write_book(spark, f"{scratch}/b", rows)
    spark.createDataFrame([], DELIVERIES).write.parquet(f"{book}/tape_deliveries.parquet")
    before = spark.conf.get(OPEN_FILES_CONF)
    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    merged = jobs.upsert_tape_deliveries(spark, book)
    spark.sql("DROP TABLE by_year")
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert spark.conf.get(OPEN_FILES_CONF) == before
    assert Counter(tuple(r) for r in merged.collect()) == Counter(rows)


def test_issues_are_found_without_comparing_whole_rows(spark):
    rows = [tape_row(1, "2023-01-31"), tape_row(1, "2023-01-31"), tape_row(2, "2023-01-31"), tape_row(2, "2023-01-31", dpd=None)]
    issues = issue_log.account_issues(spark.createDataFrame(rows, TAPE))
    found = sorted((r["check"], int(r["loanid"][14:26])) for r in issues.collect())
    assert found == [("conflicting_key", 2), ("duplicate_key", 1), ("duplicate_key", 2), ("null_dpd", 2)]
    assert not compares_whole_rows(issues)


def test_report_pack_compresses_its_text(spark, scratch):
    book = Book(spark, write_book(spark, f"{scratch}/b", [tape_row(1, "2023-01-31"), tape_row(1, "2023-02-28")]))
    extracts.write_report_pack(book, f"{scratch}/pack")
    files = [f.name for f in Path(scratch, "pack/payment_history_extract").glob("part-*")]
    assert files and all(name.endswith(".csv.gz") for name in files)
    assert extracts.read_report(spark, f"{scratch}/pack", "payment_history_extract").count() == 2


def test_report_pack_counts_rows_as_it_writes_them(spark, scratch, monkeypatch):
    rows = [tape_row(1, "2023-01-31"), tape_row(1, "2023-01-31"), tape_row(1, "2023-02-28", intratedes="two\nlines")]  # text made up for the test
    for name, tape in (("some", rows), ("none", [])):
        book, pack = Book(spark, write_book(spark, f"{scratch}/{name}", tape)), f"{scratch}/{name}-pack"
        with monkeypatch.context() as patched:
            patched.setattr(extracts, "read_extract", None)  # the text is not read again
            patched.setattr(DataFrame, "count", None)
            counts = dict(extracts.write_report_pack(book, pack).collect())
        assert counts == {report: extracts.read_report(spark, pack, report).count() for report in counts}
        assert len(counts) == 12 and counts["payment_history_extract"] == len(tape)


def test_backtest_moves_the_tape_once_for_rates_and_actual_figures(spark, scratch):
    days = ["2022-04-30", "2022-05-31", "2022-06-30"]
    rows = [tape_row(n, day, balance=100, arrears=n, oneoffpayment=n) for n in (1, 2, 2) for day in days]
    rows += [(*row[:1], None, *row[2:]) for row in rows[:3]]  # rows without an account stay out
    book = Book(spark, write_book(spark, f"{scratch}/b", rows))
    static = spark.createDataFrame([(loan_id(n), dt.date(2025, 5, 31)) for n in (1, 2)], "loanid string, maturity_date date")
    for field in STATIC.fields:
        if field.name not in static.columns:
            static = static.withColumn(field.name, F.lit(None).cast(field.dataType))
    found = cash_flows.cash_flow_backtest(book, static)
    months = {r["month_ahead"]: r for r in found.collect()}
    assert sorted(months) == list(range(1, 13))
    assert round(months[1]["opening_balance"], 6) == months[1]["actual_opening_balance"] == 200
    assert [months[n]["actual_prepaid"] for n in (1, 2)] == [3, 0]
    assert [months[n]["actual_opening_balance"] for n in (2, 3)] == [200, 0]
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    tape = [line for line in final.splitlines() if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    # The other two hold the twelve months from which the accounts are taken.
    assert len(tape) == 3
