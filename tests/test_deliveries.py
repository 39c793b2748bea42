"""Cleaning delivery lines, the quarantine, upserts and restatements.  The
delivery lines below are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from loanbook.schemas import DELIVERIES, TAPE_COLUMNS

HEADER = ";".join(c.upper() for c in TAPE_COLUMNS[:29])


def line(date="20230630", loanid="001-006-00100-000000000042-000", balance="+0001234,50", dpd="0",
         closure="10 IN ESSERE", close_date="00000000", extra=""):
    f = [date, loanid, "", "TASSO FISSO", "+0003,000000", "+0001,000000", "EURIBOR 3 MESI", "STD", "N",
         balance, "+0000000000,00", balance, "+0000000000,00", dpd, "+0000000100,00", "+0000000010,00",
         "+0000000100,00", "+0000000010,00", "+0000000000,00", "0", "+0000000000,00", "+0000000000,00",
         "+0000000000,00", "N", closure, "N", "N", "ATTIVO", close_date]
    return ";".join(f) + extra


def test_ingest_reads_a_table_in_parts_and_resumes(spark, scratch):
    from loanbook import jobs

    rows = [("F_20230630.CSV", n, line() if n else HEADER, dt.datetime(2023, 7, 1)) for n in range(9)]
    table = f"{scratch}/book/tape_deliveries.parquet"
    spark.createDataFrame(rows, DELIVERIES).repartition(3).write.parquet(table)
    assert jobs.ingest_dynamic_tape(spark, f"{scratch}/book", f"{scratch}/tape").count() == 8
    late = [("F_20230731.CSV", 1, line(date="20230731"), dt.datetime(2023, 8, 1))]
    spark.createDataFrame(late, DELIVERIES).write.mode("append").parquet(table)
    assert jobs.ingest_dynamic_tape(spark, f"{scratch}/book", f"{scratch}/tape").count() == 9
    counts = spark.read.parquet(f"{scratch}/tape/line_counts").collect()
    assert sorted((c["file_name"], c["n_lines"], c["running_lines"]) for c in counts) == [
        ("F_20230630.CSV", 8, 8),
        ("F_20230731.CSV", 1, 9),
    ]


def test_static_dates_are_eight_digits(spark):
    from loanbook.schemas import STATIC_RAW_COLUMNS
    from loanbook.sources.static import clean_static_tape

    dates = ["20150130", "-20150130", "+120150130", "00000000", "20150230", None]
    rows = [tuple(d if c == "origination_date" else None for c in STATIC_RAW_COLUMNS) for d in dates]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STATIC_RAW_COLUMNS))
    found = [r["origination_date"] for r in clean_static_tape(raw).collect()]
    assert found == [dt.date(2015, 1, 30), None, None, None, None, None]
