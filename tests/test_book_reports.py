"""Cube, balance bridge, loan tape and cohort table, worked out by hand on
small books made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from helpers import loan_id, tape_row, write_book

from loanbook import jobs
from loanbook.plans import loan_tape
from loanbook.schemas import STATIC_RAW, STATIC_RAW_COLUMNS
from loanbook.sources.static import clean_static_tape
from loanbook.sources.tables import Book


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def static_rows(spark, accounts: list[dict]):
    return clean_static_tape(spark.createDataFrame([tuple(a.get(c) for c in STATIC_RAW_COLUMNS) for a in accounts], STATIC_RAW))


def test_cube_counts_a_loan_once_in_every_subtotal(spark, scratch):
    tape = [
        tape_row(1, "2023-05-31", balance=100),
        tape_row(1, "2023-05-31", sub=1, balance=20, dpd=45),  # one loan in two buckets
        tape_row(2, "2023-05-31", balance=3, intratetype=None),
    ]
    cohorts = [(1, day("2015-02-01"), "2015Q1", 0, D("500.00"))]
    rows = jobs.book_cube(spark, write_book(spark, scratch + "/b", tape, cohorts)).collect()
    found = {tuple(r)[1:5]: (r["n_loans"], r["balance"]) for r in rows}
    late = "31-60 Days in Arrears"
    assert found["ALL", "ALL", "ALL", "ALL"] == (2, 123)
    assert found["PL", "Fixed_Rate", "ALL", "2015Q1"] == (1, 120)
    assert found["ALL", "ALL", "Performing", "ALL"] == (2, 103)
    assert found["ALL", "ALL", late, "ALL"] == (1, 20)
    assert found["PL", "unknown", "Performing", "unknown"] == (1, 3)
    for i, kept in enumerate(["PL", "Fixed_Rate", late, "2015Q1"]):
        assert found[tuple(kept if k == i else "ALL" for k in range(4))][0] >= 1
    assert len(found) == len(rows)


def test_bridge_names_every_cause_and_closes(spark, scratch):
    tape = [
        *[tape_row(n, "2023-04-30", balance=100) for n in range(1, 7)],
        tape_row(1, "2023-05-31", balance=90),
        tape_row(2, "2023-05-31", balance=0, closure_type="91 estinta ant. "),
        tape_row(3, "2023-05-31", balance=10, closure_type="92 SOFFERENZA"),
        tape_row(4, "2023-05-31", balance=130, closure_type=None),
        tape_row(5, "2023-05-31", balance=None),
        tape_row(7, "2023-05-31", balance=40),
        tape_row(7, "2023-05-15", balance=1000),  # no month end, so never an opening balance
        tape_row(7, "2023-07-31", balance=5),
    ]
    rows = jobs.monthly_balance_bridge(spark, write_book(spark, scratch + "/b", tape)).collect()
    found = {r["date"]: tuple(map(int, tuple(r)[1:])) for r in rows}
    # opening, entered, missing, redeemed, charged off, amortised, closing
    assert found[day("2023-04-30")] == (0, 600, 0, 0, 0, 0, 600)
    assert found[day("2023-05-31")] == (600, 40, 100, 100, 90, 80, 270)
    assert found[day("2023-05-15")] == (600, 1000, 600, 0, 0, 0, 1000)
    assert found[day("2023-07-31")] == (0, 5, 0, 0, 0, 0, 5)


def test_loan_tape_record_cash_and_terms(spark, scratch):
    paid = {"principal_received": 10, "principal_due": 10}
    tape = [
        tape_row(1, "2022-05-31", balance=1, **paid),  # thirteen months back
        tape_row(1, "2022-06-30", balance=1, dpd=400, **paid),
        tape_row(1, "2023-03-31", balance=1, dpd=None, **paid),
        tape_row(1, "2023-04-30", balance=1, dpd=5, **paid),
        tape_row(1, "2023-05-31", balance=50, **paid),
        tape_row(2, "2023-05-31", balance=0, arrears=0),
        tape_row(3, "2023-05-31", balance=9),
        tape_row(4, "2023-05-31", balance=None, arrears=7, closure_type="92 SOFFERENZA"),
        tape_row(5, "2023-04-30", balance=9),
    ]
    book = Book(spark, write_book(spark, scratch + "/b", tape, exclusions=[(3, "Sold  "), (1, "FRAUD")]))
    terms = {"loan_id_current": loan_id(1), "maturity_date": "20240115", "original_ltv": "80"}
    twice = [{"loan_id_current": loan_id(4), "original_ltv": v} for v in ("1", "2")]
    rows = loan_tape.cutoff_loan_tape(book, static_rows(spark, [terms, terms, *twice])).collect()
    found = {r["baseloanid"]: r for r in rows}
    assert set(found) == {1, 4}
    one, four = found[1], found[4]
    assert (one["pay_string"], one["cash_12m"], one["remaining_months"]) == ("6" + "-" * 9 + "10", 40, 8)
    assert (one["original_ltv"], four["original_ltv"], four["pay_string"]) == (80, None, "-" * 11 + "X")


def test_arrears_by_cohort_shares(spark, scratch):
    tape = [
        tape_row(1, "2023-04-30", balance=60),
        tape_row(1, "2023-05-31", balance=0, closure_type="92 SOFFERENZA"),
        tape_row(2, "2023-05-31", balance=40, dpd=10),
    ]
    cohorts = [(n, day("2023-01-15"), "2023Q1", 0, None) for n in (1, 2)]
    rows = jobs.arrears_by_cohort(spark, write_book(spark, scratch + "/b", tape, cohorts)).collect()
    found = {(r["months_on_book"], r["bucket"]): (r["n_loans"], r["balance"], r["share"]) for r in rows}
    assert found == {
        (3, "Performing"): (1, 60, 1.0),
        (4, "Charged-off"): (1, 60, 0.6),
        (4, "1-30 Days in Arrears"): (1, 40, 0.4),
    }


def test_saved_tape_is_read_as_it_lies(spark, scratch):
    from loanbook.operators.curation import curated_tape, save_curated
    from loanbook.operators.measures import loan_month_measures
    from loanbook.schemas import TAPE

    tape = curated_tape(spark.createDataFrame([tape_row(n % 7, f"2023-0{n % 5 + 1}-28", balance=n) for n in range(35)], TAPE))
    saved = save_curated(tape, "saved_tape_test", f"{scratch}/tape", buckets=4)
    assert sorted(map(str, saved.collect())) == sorted(map(str, tape.collect()))
    measures = loan_month_measures(saved)
    assert "Exchange" not in measures._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, measures.collect())) == sorted(map(str, loan_month_measures(tape).collect()))


def test_backtest_follows_the_same_accounts(spark, scratch):
    paid = {"principal_due": 10, "principal_received": 30}  # 20 prepaid
    tape = [
        tape_row(1, "2022-04-30", balance=120),
        tape_row(1, "2022-05-31", balance=100),
        tape_row(1, "2022-06-30", balance=70, **paid),
        tape_row(1, "2022-07-31", balance=0, closure_type="92 sofferenza"),
        tape_row(1, "2022-08-31", balance=5, **paid),  # after its default
        tape_row(2, "2022-05-31", balance=40),
        tape_row(2, "2022-07-31", balance=None),
        tape_row(3, "2022-06-30", balance=999, **paid),  # entered later
        tape_row(4, "2022-05-31", balance=7, closure_type="92 SOFFERENZA"),
    ]
    book = Book(spark, write_book(spark, scratch + "/b", tape))
    from loanbook.plans.cash_flows import cash_flow_backtest

    static = static_rows(spark, [{"loan_id_current": loan_id(n), "maturity_date": "20230331"} for n in (1, 2, 3, 4)])
    rows = {r["month_ahead"]: r for r in cash_flow_backtest(book, static).collect()}
    assert sorted(rows) == list(range(1, 13))
    actual = {k: (r["actual_opening_balance"], r["actual_prepaid"], r["actual_defaulted"]) for k, r in rows.items()}
    assert actual == {1: (140, 20, 0), 2: (70, 0, 70)} | {k: (0, 0, 0) for k in range(3, 13)}
    assert rows[1]["opening_balance"] == 140 and rows[10]["opening_balance"] > 0 == rows[11]["opening_balance"]


def test_refresh_tells_what_changed(spark, scratch):
    from loanbook.plans.extracts import refresh_reports, unchanged_rows
    from loanbook.schemas import TAPE

    numbers = lambda *n: spark.createDataFrame([(i, None) for i in n], "a int, b string")
    assert unchanged_rows(numbers(1, 1, 1, 2), numbers(1, 1, 3)) == 2
    tape = [tape_row(n, "2023-04-30", balance=n) for n in range(1, 6)]
    cohorts = [(n, day("2015-02-01"), "2015Q1", 0, D("500.00")) for n in range(1, 6)]
    book = Book(spark, write_book(spark, scratch + "/b", tape, cohorts))
    new = spark.createDataFrame([*tape[:4], tape_row(5, "2023-04-30", balance=50), tape_row(6, "2023-04-30")], TAPE)
    found = {r["report"]: tuple(r)[1:] for r in refresh_reports(book, new, f"{scratch}/out").collect()}
    assert len(found) == 12
    assert found["payment_history_extract"] == (6, 5, 4)
    assert found["origination_summary"] == (1, 1, 1)
    assert found["arrears_summary"] == (1, 1, 0)


def test_issue_log_tells_fixed_open_and_new(spark):
    from loanbook.plans.issue_log import vendor_issue_log
    from loanbook.schemas import TAPE

    kept = [
        tape_row(1, "2023-03-31"),
        tape_row(2, "2023-05-31", dpd=None),
        tape_row(2, "2023-05-31", dpd=None),
        tape_row(3, "2023-04-30", balance=10),
    ]
    before = [*kept, tape_row(1, "2023-05-31", closure_type="?"), tape_row(4, "2023-05-31"), tape_row(4, "2023-05-31", balance=1)]
    after = [*kept, tape_row(1, "2023-05-31"), tape_row(1, "2023-04-30"), tape_row(4, "2023-05-31"), tape_row(3, "2023-05-31", balance=7)]
    winners = [(loan_id(1), day("2023-05-31"), "A"), (loan_id(3), day("2023-05-31"), "B"), (None, day("2023-05-31"), "C")]
    log = vendor_issue_log(
        spark.createDataFrame(before, TAPE),
        spark.createDataFrame(after, TAPE),
        spark.createDataFrame(winners, "loanid string, date date, file_name string"),
    )
    found = {(r["check"], r["loanid"], str(r["date"])): (r["status"], r["file_name"]) for r in log.collect()}
    assert found == {
        ("missing_month", loan_id(1), "2023-04-30"): ("fixed", None),
        ("unknown_closure_type", loan_id(1), "2023-05-31"): ("fixed", "A"),
        ("duplicate_key", loan_id(2), "2023-05-31"): ("open", None),
        ("null_dpd", loan_id(2), "2023-05-31"): ("open", None),
        ("duplicate_key", loan_id(4), "2023-05-31"): ("fixed", None),
        ("conflicting_key", loan_id(4), "2023-05-31"): ("fixed", None),
        ("balance_break", loan_id(3), "2023-05-31"): ("new", "B"),
    }


def test_origination_dates_and_flags_that_disagree(spark, scratch):
    from loanbook.plans.quality import origination_date_conflicts
    from loanbook.schemas import COHORTS

    dated = lambda n, text: {"loan_id_current": loan_id(n), "origination_date": text}
    static = static_rows(spark, [dated(1, "20150101"), dated(2, "20150102"), dated(2, "20150102"), dated(3, ""), dated(4, "")])
    flags = {1: 0, 2: 1, 3: None, 4: 0}
    cohorts = [(n, day("2015-01-01") if n < 4 else None, "2015Q1", flag, None) for n, flag in flags.items()]
    found = origination_date_conflicts(static, spark.createDataFrame(cohorts, COHORTS)).collect()
    assert sorted((r["baseloanid"], str(r["static_origination_date"])) for r in found) == [(2, "2015-01-02"), (3, "None")]
    tape = [tape_row(n, "2023-05-31", intratedes="SARON COMP. 3 MESI" if n in (1, 2, 3) else "X") for n in flags]
    folder = write_book(spark, scratch + "/b", tape, cohorts)
    assert [tuple(r) for r in jobs.chf_flag_conflicts(spark, folder).collect()] == [(1, False, True, 1)]


def test_only_two_spellings_of_no_date(spark):
    from pyspark.sql import functions as F

    from loanbook.functions.parse import date_ok

    texts = spark.createDataFrame([(t,) for t in ("0", "00000000", "0000", "20230531", None)], "t string")
    assert [r[0] for r in texts.select(date_ok(F.col("t"))).collect()] == [True, True, False, True, True]
