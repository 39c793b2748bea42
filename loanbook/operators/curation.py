"""Reducing dirty inputs to one trustworthy row per key.

The loaded tape holds exact repeats and restatements of the same account and
month.  Curation keeps a key only when all of its rows agree, so no analysis
silently picks one version of a conflicting restatement.

Plan shape: the loaded rows are shuffled once, by ``baseloanid``, with only the
columns that an analysis reads and a hash of the whole row.  Rows that agree
have the same hash, so no analysis carries all columns to compare them.  Within
a partition the rows are sorted once; repeats lie side by side and are passed
over one by one, never held together in memory.  That partitioning and order
satisfy every later window keyed by base loan or by account (the ID parts are
derived from ``loanid``, so an account never spans two base loans), and the
analyses add no further exchange of the tape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.codes import code
from loanbook.schemas import COHORTS, TAPE_COLUMNS


def row_version(columns: list[str] = TAPE_COLUMNS) -> Column:
    """A 64-bit hash of a row.  Hashing skips NULLs, so the places of the NULLs
    are hashed too: a value that moves to the next column changes the hash."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def curated_tape(tape: DataFrame) -> DataFrame:
    """One row per (loanid, date): the row itself when every row of that key
    is equal (NULL equal to NULL); nothing when the key's rows differ."""
    by_loan = tape.select(*TAPE_COLUMNS, row_version().alias("_version")).repartition("baseloanid")
    key = Window.partitionBy("baseloanid", "loanid", "date")
    # The numbering comes first: its sort also serves the comparison.
    numbered = by_loan.withColumn("_copy", F.row_number().over(key.orderBy("_version")))
    agree = F.min("_version").over(key) == F.max("_version").over(key)
    return numbered.withColumn("_agree", agree).filter("_agree AND _copy = 1").select(*TAPE_COLUMNS)


def save_curated(curated: DataFrame, name: str, path: str, buckets: int | None = None) -> DataFrame:
    """Saves a curated tape as the table ``name`` at ``path`` and returns it.

    The table is bucketed by base loan and sorted within.  Windows and joins per
    account or base loan then read their rows as they lie: reports shuffle small
    results and dimensions, but no tape rows.  ``buckets`` is best a multiple of
    the cores; by default it is the session's number of shuffle partitions.
    """
    spark = curated.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = curated.repartition(buckets, "baseloanid")  # one file per bucket
    writer = dealt.write.bucketBy(buckets, "baseloanid").sortBy("baseloanid", "loanid", "date")
    writer.option("path", path).saveAsTable(name)
    return spark.table(name)


def key_versions(tape: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per key: ``n_rows`` (all rows) and ``n_distinct`` (distinct rows over
    ``columns``, NULL equal to NULL).  Both steps aggregate map-side first."""
    per_row = tape.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*keys).agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )


def duplicate_tape_keys(tape: DataFrame) -> DataFrame:
    """Account-months loaded more than once: ``n_distinct`` 1 means plain
    repeats, more means conflicting restatements."""
    return (
        key_versions(tape, ["loanid", "date"], TAPE_COLUMNS)
        .filter("n_rows > 1")
        .select("loanid", "date", "n_rows", "n_distinct")
    )


def cohort_key_conflicts(cohorts: DataFrame) -> DataFrame:
    """Base loans listed more than once in the cohort table."""
    cols = [f.name for f in COHORTS.fields]
    return (
        key_versions(cohorts, ["baseloanid"], cols)
        .filter("n_rows > 1")
        .select("baseloanid", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting"))
    )


def cohorts_once(cohorts: DataFrame) -> DataFrame:
    """The cohort table counted once per base loan: exact repeats collapse,
    and a base loan whose rows disagree is treated as absent."""
    cols = [f.name for f in COHORTS.fields]
    distinct_rows = cohorts.select(*cols).dropDuplicates()
    w = Window.partitionBy("baseloanid")
    return (
        distinct_rows.withColumn("_versions", F.count(F.lit(1)).over(w))
        .filter("_versions = 1")
        .drop("_versions")
    )


def excluded_loans(exclusions: DataFrame, criteria: str | None = None) -> DataFrame:
    """Distinct base loans listed for any reason, or for one reason (compared
    in upper case with trailing spaces removed)."""
    ex = exclusions
    if criteria is not None:
        ex = ex.filter(code("criteria") == criteria.upper())
    return ex.select("baseloanid").distinct()


def option_loans(options: DataFrame) -> DataFrame:
    """Distinct base loans holding the rate-switch option (flag ``Y``)."""
    return (
        options.filter(F.upper(F.col("option_flag")) == "Y")
        .select(F.col("loan_id").alias("baseloanid"))
        .distinct()
    )
