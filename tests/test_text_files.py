"""Reading and writing the bank's text files.  All lines are made up for the
tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from test_deliveries import HEADER, line

from loanbook import jobs
from loanbook.schemas import STATIC_RAW_COLUMNS
from loanbook.sources import landing


def put(folder: str, name: str, lines: list[str], end: str = "\n") -> None:
    Path(folder).mkdir(exist_ok=True)
    Path(folder, name).write_bytes("".join(text + end for text in lines).encode())


def loan(n: int) -> str:
    return f"001-006-00100-{n:012d}-000"


def test_folder_loads_each_file_once(spark, scratch):
    arrivals, target = f"{scratch}/in", f"{scratch}/book"
    put(arrivals, "B +%20é_20230630.CSV", [HEADER, line(loanid=loan(1)), line()[:30], line(loanid=loan(1))], end="\r\n")
    put(arrivals, "A_20230630.CSV", ["", line(loanid=loan(2), extra=';a "note'), ""])
    first = landing.load_delivery_folder(spark, arrivals, target)
    found = sorted((r["file_name"], r["line_no"], r["baseloanid"]) for r in first.collect())
    assert found == [("A_20230630.CSV", 1, 2), ("B +%20é_20230630.CSV", 1, 1), ("B +%20é_20230630.CSV", 3, 1)]
    assert landing.load_delivery_folder(spark, arrivals, target).count() == 3
    put(arrivals, "C_20230731.CSV", [HEADER])
    put(arrivals, "D_20230731.CSV", [HEADER, line(loanid=loan(3))])
    assert landing.load_delivery_folder(spark, arrivals, target).count() == 4
    rejected = landing.loaded_quarantine(spark, target).collect()
    assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in rejected) == [
        ("A_20230630.CSV", 2, "short_line"),
        ("B +%20é_20230630.CSV", 2, "short_line"),
    ]
    counts = [tuple(r) for r in landing.loaded_line_counts(spark, target).orderBy("file_name").collect()]
    assert counts == [
        ("A_20230630.CSV", 2, 2),
        ("B +%20é_20230630.CSV", 3, 5),
        ("C_20230731.CSV", 0, 5),
        ("D_20230731.CSV", 1, 6),
    ]


def test_lines_of_a_file_read_in_many_blocks_keep_their_numbers(spark, scratch):
    put(f"{scratch}/in", "F_20230630.CSV", [HEADER, *(line(loanid=loan(n)) for n in range(1, 400))])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = landing.load_delivery_folder(spark, f"{scratch}/in", f"{scratch}/book").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["baseloanid"]) for r in rows) == [(n, n) for n in range(1, 400)]


def test_a_load_that_stops_halfway_counts_for_nothing(spark, scratch, monkeypatch):
    put(f"{scratch}/in", "F_20230630.CSV", [HEADER, line()])

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(landing, "rejected_lines", fail)  # by then the tape rows are written
        landing.load_delivery_folder(spark, f"{scratch}/in", f"{scratch}/book")
    assert landing.loaded_tape(spark, f"{scratch}/book").count() == 0
    assert landing.load_delivery_folder(spark, f"{scratch}/in", f"{scratch}/book").count() == 1


def test_a_folder_without_files_is_an_error(spark, scratch):
    Path(scratch, "in").mkdir()
    with pytest.raises(FileNotFoundError):
        landing.load_delivery_folder(spark, f"{scratch}/in", f"{scratch}/book")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        landing.load_delivery_folder(spark, f"{scratch}/none", f"{scratch}/book")


def static_lines(order: list[str], accounts: list[dict]) -> list[str]:
    return [";".join([*order, "note"]), *(";".join([*(a.get(c, "") for c in order), "x"]) for a in accounts)]


def test_static_file_fields_go_by_the_names_in_its_header(spark, scratch):
    accounts = [
        {"loan_id_current": f" {loan(7)} ", "purpose": '"home', "original_ltv": "+00080,5", "origination_date": "20150230"},
        {"loan_id_current": loan(8), "loan_id_historical": loan(3), "original_principal_balance": "1000,00"},
        {"loan_id_current": loan(8), "loan_id_historical": loan(3), "original_principal_balance": "1000,00"},
    ]
    results = []
    for name, order in [("a", STATIC_RAW_COLUMNS), ("b", STATIC_RAW_COLUMNS[::-1])]:
        put(f"{scratch}/static", name, static_lines(order, accounts))
        results.append(sorted(map(str, jobs.load_static_file(spark, f"{scratch}/static/{name}").collect())))
    assert results[0] == results[1] and len(results[0]) == 3
    first = jobs.load_static_file(spark, f"{scratch}/static/b").where("baseloanid = 7").first()
    assert (first["loanid"], first["purpose"], str(first["original_ltv"])) == (loan(7), '"home', "80.500000")
    assert first["origination_date"] is None and first["loanid_old"] is None


def test_static_file_without_a_field_or_missing_is_an_error(spark, scratch):
    put(f"{scratch}/static", "short", static_lines(STATIC_RAW_COLUMNS[1:], []))
    with pytest.raises(ValueError, match="loan_id_current"):
        jobs.load_static_file(spark, f"{scratch}/static/short")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        jobs.load_static_file(spark, f"{scratch}/static/none")
