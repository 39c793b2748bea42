"""Monthly measures of the book with subtotals for every combination of
dimensions, ready for pivots."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.codes import arrears_bucket
from loanbook.operators.aggregates import dsum
from loanbook.operators.measures import with_payment_measures
from loanbook.operators.rates import with_rate_types
from loanbook.operators.scope import in_scope, with_cohort
from loanbook.sources.tables import Book

DIMENSIONS = ["loan_type", "int_rate_type", "bucket", "cohort"]
AMOUNTS = ["balance", "arrears", "payment_received", "prepayment"]
UNKNOWN, ALL = "unknown", "ALL"


def cube_rows(book: Book) -> DataFrame:
    """The population with its four dimensions, none of them NULL."""
    df = with_payment_measures(with_rate_types(in_scope(book.curated, book.config)))
    df = with_cohort(df, book.cohort_dates).withColumns(
        {"int_rate_type": F.col("fixed_floating"), "bucket": arrears_bucket(), "cohort": F.col("origination_quarter")}
    )
    return df.withColumns({d: F.coalesce(d, F.lit(UNKNOWN)) for d in DIMENSIONS})


def book_cube(book: Book) -> DataFrame:
    """Distinct base loans and amounts per date and combination of loan type,
    rate type, arrears bucket and cohort, each dimension either kept or ``ALL``.

    Subtotals are formed from one small row per full combination, not from the
    tape.  That is exact for the loans too, as long as a loan's accounts agree
    in all dimensions on a date.  The few loans that fall under several
    combinations are counted apart, once for each subtotal.
    """
    keys = ["date", *DIMENSIONS]
    per_loan = cube_rows(book).groupBy("baseloanid", *keys).agg(*[F.sum(a).alias(a) for a in AMOUNTS])
    places = F.count(F.lit(1)).over(Window.partitionBy("baseloanid", "date"))
    per_loan = per_loan.withColumn("_places", places)
    full = per_loan.groupBy(*keys).agg(F.count_if(F.col("_places") == 1).alias("n_loans"), *[F.sum(a).alias(a) for a in AMOUNTS])
    kept = [list(k) for n in range(len(DIMENSIONS) + 1) for k in combinations(DIMENSIONS, n)]
    subtotals = full.groupingSets([[F.col(c) for c in ("date", *k)] for k in kept], *keys).agg(
        F.sum("n_loans").alias("n_loans"), *[F.sum(a).alias(a) for a in AMOUNTS]
    )
    split = per_loan.where("_places > 1").select("baseloanid", *keys)
    split = split.groupingSets([[F.col(c) for c in ("baseloanid", "date", *k)] for k in kept], "baseloanid", *keys).agg(
        F.lit(1).alias("n_loans"), *[F.lit(None).cast(full.schema[a].dataType).alias(a) for a in AMOUNTS]
    )
    named = [F.coalesce(d, F.lit(ALL)).alias(d) for d in DIMENSIONS]
    columns = ["date", *named, "n_loans", *AMOUNTS]
    both = subtotals.select(*columns).unionByName(split.select(*columns))
    return both.groupBy(*keys).agg(F.sum("n_loans").alias("n_loans"), *[dsum(a).alias(a) for a in AMOUNTS])
