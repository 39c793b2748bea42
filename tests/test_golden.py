"""A hand-worked book of three loans: the expected curves, roll rates and
arrears summary were worked out by hand from the definitions of the
reports (the rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from helpers import rows_equal, tape_row, write_book
from loanbook import jobs

ORIG = dt.date(2013, 2, 15)


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory):
    r = tape_row
    rows = [
        r(1, "2013-02-28", balance=1000, closure_type="05 CONTR. APERTO"),
        r(1, "2013-03-31", balance=900, principal_due=100, interest_due=10, principal_received=100, interest_received=10),
        r(1, "2013-04-30", balance=600, principal_due=100, interest_due=10, principal_received=100, interest_received=10,
          oneoffpayment=200),
        r(1, "2013-05-31", balance=0, principal_due=100, interest_due=10, principal_received=100, interest_received=10,
          oneoffpayment=500, closure_type="91 ESTINTA ANT."),
        r(2, "2013-03-31", balance=2000, principal_due=100, interest_due=20, principal_received=100, interest_received=20),
        r(2, "2013-04-30", balance=1900, arrears=120, dpd=30, principal_due=100, interest_due=20),
        r(2, "2013-05-31", balance=0, dpd=61, principal_received=1900, closure_type="92 SOFFERENZA"),
        r(3, "2013-03-31", balance=500, principal_due=50, interest_due=5, principal_received=50, interest_received=5),
    ]
    cohorts = [(b, ORIG, "2013Q1", 0, D("10000.00")) for b in (1, 2, 3)]
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_book(spark, folder, rows, cohorts, exclusions=[(3, "SOLD")])


def test_balance_movement(spark, book):
    expected = [
        ("PL", "2013Q1", 0, 230, 230, 0, 2900, 3000, 0, 0),
        ("PL", "2013Q1", 1, 340, 920, 700, 0, 2900, 2020, 120),
    ]
    assert rows_equal(jobs.balance_movement(spark, book).collect(), expected)


def test_prepayment_curve_is_balance_movement_without_last_columns(spark, book):
    expected = [("PL", "2013Q1", 0, 230, 230, 0, 2900, 3000), ("PL", "2013Q1", 1, 340, 920, 700, 0, 2900)]
    assert rows_equal(jobs.prepayment_curve(spark, book).collect(), expected)


def test_cpr_and_cdr(spark, book):
    cpr = {r["quarters_on_book"]: r["cpr"] for r in jobs.cpr_curve(spark, book).collect()}
    cdr = {r["quarters_on_book"]: r["cdr"] for r in jobs.cdr_curve(spark, book).collect()}
    assert cpr[0] == pytest.approx(0.0) and cdr[0] == pytest.approx(0.0)
    assert cpr[1] == pytest.approx(0.668794, abs=1e-6)
    assert cdr[1] == pytest.approx(0.991521, abs=1e-6)


def test_roll_rate(spark, book):
    expected = [
        ("2013-2-1", "PL", "Performing", "N/A", 1, 1000, None),
        ("2013-3-1", "PL", "Performing", "N/A", 1, 2000, None),
        ("2013-3-1", "PL", "Performing", "Performing", 1, 900, 1000),
        ("2013-4-1", "PL", "Performing", "Performing", 1, 600, 900),
        ("2013-4-1", "PL", "1-30 Days in Arrears", "Performing", 1, 2020, 2000),
        ("2013-5-1", "PL", "Early-Redemption", "Performing", 1, 0, 600),
        ("2013-5-1", "PL", "Charged-off", "1-30 Days in Arrears", 1, 1900, 2020),
    ]
    assert rows_equal(jobs.roll_rate(spark, book).collect(), expected)


def test_arrears_summary(spark, book):
    d = dt.date
    expected = [
        (d(2013, 2, 28), "PL", "Performing", 1, 1000, 0, 1000),
        (d(2013, 3, 31), "PL", "Performing", 2, 2900, 0, 2900),
        (d(2013, 4, 30), "PL", "Performing", 1, 600, 0, 600),
        (d(2013, 4, 30), "PL", "1-30 Days in Arrears", 1, 1900, 120, 2020),
        (d(2013, 5, 31), "PL", "Performing", 1, 0, 0, 0),
        (d(2013, 5, 31), "PL", "Charged-off", 1, 2020, 0, 0),
    ]
    assert rows_equal(jobs.arrears_summary(spark, book).collect(), expected)


def test_recovery_and_default_events(spark, book):
    events = jobs.default_events(spark, book).collect()
    assert [(e["baseloanid"], e["default_date"], float(e["ead"]), e["months_from_origination"]) for e in events] == [
        (2, dt.date(2013, 5, 31), 2020.0, 3)
    ]
    assert float(events[0]["recoveries"]) == 0.0 and events[0]["rows_after_default"] == 0
