"""Cleaning the static file (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from loanbook.schemas import STATIC_RAW
from loanbook.sources.static import clean_static_tape


def raw(spark, **over):
    row = {c: None for c in STATIC_RAW.fieldNames()}
    row.update(loan_id_current=" 001-006-00100-000000000042-000 ", loan_id_historical="   ", origination_date="20150230",
               maturity_date="20450101", purpose=" ACQUISTO ", original_ltv="+092,47", original_principal_balance="+0000076840,72",
               interest_rate_type="nan")
    row.update(over)
    return spark.createDataFrame([tuple(row[c] for c in STATIC_RAW.fieldNames())], STATIC_RAW)


def test_clean_static_fields(spark):
    r = clean_static_tape(raw(spark)).first()
    assert r["loanid"] == "001-006-00100-000000000042-000" and r["baseloanid"] == 42
    assert r["loanid_old"] is None and r["baseloanid_old"] is None and r["productid_old"] is None
    assert r["origination_date"] is None and r["maturity_date"] == dt.date(2045, 1, 1)
    assert r["purpose"] == "ACQUISTO" and r["interest_rate_type"] == "nan"
    assert r["original_ltv"] == D("92.470000") and r["original_balance"] == D("76840.72")


def test_blank_number_is_null_and_malformed_number_fails(spark):
    assert clean_static_tape(raw(spark, original_ltv="  ")).first()["original_ltv"] is None
    with pytest.raises(Exception):
        clean_static_tape(raw(spark, original_principal_balance="76.840,72")).collect()
