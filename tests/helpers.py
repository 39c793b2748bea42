"""Small builders shared by the tests: a tape row with defaults, and writing
tables into a fresh folder laid out like the book's table folder."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from loanbook.schemas import COHORTS, EXCLUSIONS, LIVE_PERIMETER, OPTIONS, PERIMETER, TAPE, TAPE_COLUMNS

D = Decimal


def loan_id(base: int, product: int = 6, branch: int = 100, sub: int = 0) -> str:
    return f"001-{product:03d}-{branch:05d}-{base:012d}-{sub:03d}"


def tape_row(base: int, date: str, sub: int = 0, product: int = 6, branch: int = 100, **values) -> tuple:
    """One tape row; money defaults to 0, codes to a live contract."""
    row = {c: None for c in TAPE_COLUMNS}
    row.update(
        date=dt.date.fromisoformat(date),
        loanid=loan_id(base, product, branch, sub),
        intratetype="TASSO FISSO",
        totalrate=D("3.000000"),
        baserate=D("1.000000"),
        intratedes="EURIBOR 3 MESI",
        intrateprod="STD",
        optionexer="N",
        dpd=0,
        oneoffpayment_type=0,
        npl_flag="N",
        closure_type="10 IN ESSERE",
        unsecured_flag="N",
        sold_flag="N",
        loanstatus="OPEN",
        productid=product,
        branchid=branch,
        baseloanid=base,
        subaccount=sub,
    )
    for c in ("balance", "drawdown", "technicalbalance", "arrears", "principal_due", "interest_due",
              "principal_received", "interest_received", "oneoffpayment", "otherdue", "otherdue_received", "writeoff"):
        row[c] = D("0.00")
    for k, v in values.items():
        if isinstance(v, (int, float)) and k not in ("dpd", "oneoffpayment_type", "productid", "branchid", "subaccount", "baseloanid"):
            v = D(str(v)).quantize(D("0.01"))
        row[k] = v
    return tuple(row[c] for c in TAPE_COLUMNS)


def write_book(spark, folder: str, loan_months, cohorts=(), exclusions=(), options=(), perimeter=(), live=()):
    """Writes the given rows as a table folder and returns its path."""
    tables = {
        "loan_months": (loan_months, TAPE),
        "cohort_dates": (cohorts, COHORTS),
        "exclusion_criteria": (exclusions, EXCLUSIONS),
        "live_option": (options, OPTIONS),
        "lp_mar23": (perimeter, PERIMETER),
        "live_perimeter": (live, LIVE_PERIMETER),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def normalise(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_equal(a, b) -> bool:
    """Multiset equality of row lists, decimals as floats, doubles to 1e-6."""
    def key(r):
        return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)

    a = sorted((tuple(normalise(v) for v in r) for r in a), key=key)
    b = sorted((tuple(normalise(v) for v in r) for r in b), key=key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y:
                    return False
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=1e-6, abs_tol=1e-6):
                    return False
            elif x != y:
                return False
    return True
