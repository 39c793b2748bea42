"""Population filters and the joins that attach or remove base loans.

Each report has its own population; these building blocks keep the rules in
one place without merging them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.operators.curation import cohorts_once, excluded_loans, option_loans


def in_scope(
    tape: DataFrame,
    config: C.BookConfig = C.DEFAULT,
    subaccounts: bool = False,
    after: dt.date | None = None,
) -> DataFrame:
    """Rows of the analysed product; optionally only the analysed
    sub-accounts, and only dates strictly after ``after``."""
    df = tape.filter(F.col("productid") == config.product)
    if subaccounts:
        df = df.filter(F.col("subaccount").isin(*config.subaccounts))
    if after is not None:
        df = df.filter(F.col("date") > F.lit(after))
    return df


def drop_legacy_loans(tape: DataFrame, config: C.BookConfig = C.DEFAULT) -> DataFrame:
    """Drops accounts migrated from legacy products: an old ID whose product
    (characters 5-7) is a legacy code, or either ID holding the legacy
    fragment.  A NULL old ID is kept."""
    frag = config.legacy_id_fragment
    old = F.col("loanid_old")
    old_ok = old.isNull() | (
        ~F.substring(old, 5, 3).isin(*config.legacy_old_products) & ~old.contains(frag)
    )
    return tape.filter(~F.col("loanid").contains(frag) & old_ok)


def attach_cohort(
    tape: DataFrame,
    cohorts: DataFrame,
    require_origination: bool = False,
) -> DataFrame:
    """Adds origination date, quarter, CHF flag and original balance, keeping
    only base loans with exactly one cohort version."""
    dim = cohorts_once(cohorts)
    if require_origination:
        dim = dim.filter(F.col("origination_date").isNotNull())
    return tape.join(dim, "baseloanid", "inner")


def with_cohort(tape: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Like :func:`attach_cohort` but keeps base loans without a cohort row,
    with NULL cohort columns."""
    return tape.join(cohorts_once(cohorts), "baseloanid", "left")


def drop_excluded(
    df: DataFrame,
    exclusions: DataFrame,
    criteria: str | None = None,
) -> DataFrame:
    """Removes base loans listed for any reason, or for ``criteria``."""
    dim = excluded_loans(exclusions, criteria)
    return df.join(dim, "baseloanid", "left_anti")


def keep_option_loans(tape: DataFrame, options: DataFrame) -> DataFrame:
    """Keeps base loans that hold the rate-switch option."""
    return tape.join(option_loans(options), "baseloanid", "left_semi")


def keep_listed_loans(tape: DataFrame, listed: DataFrame) -> DataFrame:
    """Keeps base loans named in a perimeter list (each ID counted once)."""
    dim = listed.select("baseloanid").distinct()
    return tape.join(dim, "baseloanid", "left_semi")
