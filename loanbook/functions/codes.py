"""Column expressions that classify tape rows by their codes.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook import config as C


def code(col: str | Column) -> Column:
    """A code normalised for comparison: upper case, trailing spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def closure(col: str = "closure_type") -> Column:
    return code(col)


def is_code(col: str | Column, *codes: str) -> Column:
    """True when the normalised code is one of ``codes``; NULL for a NULL code."""
    return code(col).isin(*codes)


def is_charged_off(col: str = "closure_type") -> Column:
    return code(col) == C.CHARGED_OFF


def dpd_ladder(dpd: str | Column = "dpd") -> Column:
    """The days-past-due bucket; the first matching rung wins, NULL gives N/A."""
    d = F.col(dpd) if isinstance(dpd, str) else dpd
    (zero, performing), *rungs = C.DPD_LADDER
    expr = F.when(d == zero, performing)
    for bound, label in rungs:
        expr = expr.when(d < bound, label)
    return expr.when(d > 360, C.OVER_360).otherwise(C.NO_DPD)


def arrears_bucket() -> Column:
    """Charged-off under the charge-off code, otherwise the DPD ladder."""
    return F.when(is_charged_off(), C.STATE_CHARGED_OFF).otherwise(dpd_ladder())


def roll_state() -> Column:
    """End-of-month state used by the roll rates."""
    c = closure()
    return (
        F.when(c == C.CHARGED_OFF, C.STATE_CHARGED_OFF)
        .when(c.isin(C.REPAID_EARLY, C.REFINANCED), C.STATE_EARLY_REDEMPTION)
        .when(c == C.REPAID, C.STATE_CLOSED)
        .otherwise(dpd_ladder())
    )


def is_chf_index(col: str = "intratedes") -> Column:
    return F.coalesce(is_code(col, *C.CHF_INDEX), F.lit(False))


def loan_type_by_index() -> Column:
    """CHF when the rate index is a CHF index, otherwise PL (NULL included)."""
    return F.when(is_chf_index(), C.LOAN_TYPE_CHF).otherwise(C.LOAN_TYPE_PL)


def loan_type_by_flag(col: str = "chf_loan") -> Column:
    """CHF when the cohort table flags the loan as CHF-linked, otherwise PL."""
    return F.when(F.col(col) == 1, C.LOAN_TYPE_CHF).otherwise(C.LOAN_TYPE_PL)


def fixed_floating() -> Column:
    """Fixed versus floating; CHF-indexed loans float whatever their rate type."""
    rt = code("intratetype")
    return (
        F.when(is_code("intratedes", *C.CHF_INDEX), C.VARIABLE_RATE)
        .when(rt.isin(*(C.FIXED_RATE_TYPES + C.DEFERRED_RATE_TYPES)), C.FIXED_RATE)
        .when(rt.isin(*C.VARIABLE_RATE_TYPES), C.VARIABLE_RATE)
    )


def option_rate_type() -> Column:
    """Rate type as the option analysis labels it; deferred products count as CHF."""
    rt = code("intratetype")
    return (
        F.when(rt.isin(*C.VARIABLE_RATE_TYPES), "Variable")
        .when(rt.isin(*C.FIXED_RATE_TYPES), "Fixed")
        .when(rt.isin(*C.DEFERRED_RATE_TYPES), "CHF")
        .otherwise("N/A")
    )
