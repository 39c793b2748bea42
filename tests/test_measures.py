"""Row-level rules: the DPD ladder, quarters on book, cash and non-cash
closure codes, NULL handling and the windows over accounts and base loans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import tape_row, write_book
from loanbook import jobs
from loanbook.functions.calendar import calendar_months, quarters_on_book
from loanbook.functions.codes import dpd_ladder

LADDER = [
    (-1, "1-30 Days in Arrears"), (0, "Performing"), (1, "1-30 Days in Arrears"), (30, "1-30 Days in Arrears"),
    (31, "31-60 Days in Arrears"), (60, "31-60 Days in Arrears"), (61, "61-90 Days in Arrears"),
    (90, "61-90 Days in Arrears"), (91, "90-180 Days in Arrears"), (180, "90-180 Days in Arrears"),
    (181, "180-360 Days in Arrears"), (360, "180-360 Days in Arrears"), (361, "360+ Days in Arrears"),
    (None, "N/A"),
]


def test_dpd_ladder_boundaries(spark):
    df = spark.createDataFrame([(d,) for d, _ in LADDER], "dpd int")
    got = [r[0] for r in df.select(dpd_ladder("dpd")).collect()]
    assert got == [label for _, label in LADDER]


def test_calendar_arithmetic(spark):
    df = spark.createDataFrame([(dt.date(2013, 3, 31), dt.date(2013, 4, 30))], "o date, d date")
    row = df.select(quarters_on_book("d", "o").alias("q"), calendar_months("o", "d").alias("m")).first()
    assert (row["q"], row["m"]) == (1, 1)


@pytest.fixture(scope="module")
def edge_book(spark, tmp_path_factory):
    r = tape_row
    rows = [
        # NULL closure code: no cash counted, yet the excess is prepayment.
        r(10, "2013-03-31", balance=100, principal_due=100, principal_received=150, closure_type=None),
        # Unknown code: receipts are accounting entries, nothing is measured.
        r(11, "2013-03-31", balance=100, principal_due=100, principal_received=150, closure_type="99 ALTRO"),
        # NULL other dues: the dues are NULL and so is the excess.
        r(12, "2013-03-31", balance=100, principal_due=100, principal_received=150, otherdue=None),
        # A missing month: the lag bridges the gap.
        r(13, "2013-01-31", balance=300),
        r(13, "2013-03-31", balance=200),
        # A lone account whose first row is charged off.
        r(14, "2013-03-31", balance=0, closure_type="92 sofferenza  "),
    ]
    return write_book(spark, str(tmp_path_factory.mktemp("edges")), rows)


def test_measures_edge_cases(spark, edge_book):
    m = {r["baseloanid"]: r for r in jobs.loan_month_measures(spark, edge_book).filter(F.col("date") == "2013-03-31").collect()}
    assert float(m[10]["payment_received"]) == 0 and float(m[10]["prepayment"]) == 50
    assert float(m[11]["payment_received"]) == 0 and float(m[11]["prepayment"]) == 0 and float(m[11]["underpayment"]) == 0
    assert m[12]["payment_due"] is None and float(m[12]["prepayment"]) == 0
    assert float(m[13]["som_balance"]) == 300
    assert m[14]["charge_off_balance"] is None


def test_codes_ignore_case_and_trailing_spaces(spark, edge_book):
    s = {r["baseloanid"]: r for r in jobs.loan_month_states(spark, edge_book).collect()}
    assert s[14]["bucket"] == "Charged-off" and s[14]["arrears_bucket"] == "Charged-off"


def test_sub_accounts_on_same_dates_break_ties_by_loanid(spark, tmp_path):
    r = tape_row
    rows = [
        r(20, "2013-03-31", sub=0, balance=100, dpd=0),
        r(20, "2013-03-31", sub=1, balance=50, dpd=40),
        r(20, "2013-04-30", sub=0, balance=90, dpd=0),
    ]
    book = write_book(spark, str(tmp_path), rows)
    s = sorted(jobs.loan_month_states(spark, book).collect(), key=lambda x: (x["date"], x["loanid"]))
    assert [x["bucket_som"] for x in s] == ["N/A", "Performing", "31-60 Days in Arrears"]
    assert [None if x["prev_balance"] is None else float(x["prev_balance"]) for x in s] == [None, 100.0, 50.0]


def test_conflicting_restatement_is_dropped_and_repeats_kept_once(spark, tmp_path):
    r = tape_row
    rows = [
        r(30, "2013-03-31", balance=100),
        r(30, "2013-03-31", balance=100),
        r(30, "2013-04-30", balance=90),
        r(30, "2013-04-30", balance=95),
    ]
    book = write_book(spark, str(tmp_path), rows)
    cur = jobs.curated_tape(spark, book).collect()
    assert [(x["date"], float(x["balance"])) for x in cur] == [(dt.date(2013, 3, 31), 100.0)]
    dup = {x["date"]: (x["n_rows"], x["n_distinct"]) for x in jobs.duplicate_tape_keys(spark, book).collect()}
    assert dup == {dt.date(2013, 3, 31): (2, 1), dt.date(2013, 4, 30): (2, 2)}
