"""The monthly arrears summary, kept current while tape rows stream in.

Rows may arrive in any order and months may arrive late.  A late row can
change another row's charge-off balance (it becomes that row's previous
row) and can turn a key into a conflicting restatement, which curation
drops.  So the stream keeps the few values that the summary needs of each tape
row, as a table in its checkpoint folder.  Each batch adds its rows to that
table, and the base loans that they belong to are worked out with and without
them.  The difference is what changed in each summary cell: ``+1``/``-1`` loans
and signed sums with counts of non-NULL terms, so SQL's NULL rules survive the
merge.

The contributions of different base loans are independent, so the summary
is the sum of all changes.  Each task adds up those of its loans, and
``foreachBatch`` adds them to the previous summary version and writes version
``batch_id``.  A batch replayed after a failure rewrites the same versions of
both tables from the same inputs, so a restart never double counts.  The summary
has one row per month, loan type and bucket, so each merge is small however
large the book is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanbook import config as C
from loanbook.functions.codes import arrears_bucket, loan_type_by_index
from loanbook.operators.curation import excluded_loans, row_version
from loanbook.schemas import SUM, TAPE

KEPT_VERSIONS = 10  # a reader of a version has that many batches to finish
# Every so many batches the kept rows are written anew in one piece, so that a
# batch reads few folders.  The last such piece is always among the kept versions.
WHOLE_EVERY = KEPT_VERSIONS - 1
KEYS = ["date", "loan_type", "bucket"]
SUMMARY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("loan_type", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("d_loans", T.LongType()),
        T.StructField("d_balance", SUM),
        T.StructField("d_balance_n", T.LongType()),
        T.StructField("d_charge_off", SUM),
        T.StructField("d_charge_off_n", T.LongType()),
        T.StructField("d_arrears", SUM),
        T.StructField("d_arrears_n", T.LongType()),
        T.StructField("version", T.LongType()),
    ]
)
MEASURES = [f.name for f in SUMMARY.fields[3:-1]]

# What the summary needs of a tape row.  ``day`` counts from 1970-01-01, ``hash``
# is one of the whole row and money is in cents.  ``arrived`` tells the rows of
# the batch that wrote a version from older ones.
ROW = ["loanid", "day", "hash", "loan_type", "bucket", "balance", "arrears"]
KEPT_ROWS = """baseloanid bigint, arrived boolean, loanid string, day int, hash bigint,
    loan_type string, bucket string, balance bigint, arrears bigint, version bigint"""


def _add(accounts: dict[str, dict[int, tuple]], rows: Iterable[tuple]) -> None:
    """Adds rows to a loan's months by account and day.  The hash of a month is
    None once its rows have disagreed."""
    for row in rows:
        months = accounts.setdefault(row[0], {})
        known = months.setdefault(row[1], row)
        if known[2] != row[2] and known[2] is not None:
            months[row[1]] = (*row[:2], None, *row[3:])


def _cells(accounts: dict[str, dict[int, tuple]]) -> dict[tuple, list]:
    """A loan's part of each summary cell.  A charged-off month counts with the
    account's exposure in the month before it."""
    cells: dict[tuple, list] = {}
    for months in accounts.values():
        exposure = None
        for day in sorted(months):
            _, _, version, loan_type, bucket, balance, arrears = months[day]
            if version is None:
                continue
            cell = cells.setdefault((day, loan_type, bucket), [1, 0, 0, 0, 0, 0, 0])
            charge_off = exposure if bucket == C.STATE_CHARGED_OFF else 0
            if balance is not None:
                cell[1] += balance
                cell[2] += 1
            if charge_off is not None:
                cell[3] += charge_off
                cell[4] += 1
            if arrears is not None:
                cell[5] += arrears
                cell[6] += 1
            exposure = None if balance is None or arrears is None else balance + arrears
    return cells


def changes(known: Iterable[tuple], arrived: Iterable[tuple]) -> tuple[list[tuple], list[tuple]]:
    """A loan's account-months after some rows arrived, and what that changes in
    the summary cells."""
    accounts: dict[str, dict[int, tuple]] = {}
    _add(accounts, known)
    old = _cells(accounts)
    _add(accounts, arrived)
    new = _cells(accounts)
    deltas = []
    for key in old.keys() | new.keys() if old else new:
        delta = new.get(key, [0] * len(MEASURES))
        if key in old:
            delta = [y - x for x, y in zip(old[key], delta)]
        if any(delta):
            deltas.append((*key, *delta))
    return [month for months in accounts.values() for month in months.values()], deltas


def _loans(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[tuple]]]:
    """The known and the arrived rows of each base loan; its rows lie together."""
    columns = (b.to_pandas(integer_object_nulls=True) for b in batches)
    rows = (row for pdf in columns for row in zip(*(pdf[c].tolist() for c in ["baseloanid", "arrived", *ROW])))
    for _, loan in groupby(rows, itemgetter(0)):
        split: tuple[list[tuple], list[tuple]] = ([], [])
        for row in loan:
            split[row[1]].append(row[2:])
        yield split


def _summed_changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the arrived rows of a task's loans change, one row per summary cell."""
    cells: dict[tuple, list] = {}
    for known, arrived in _loans(batches):
        for delta in changes(known, arrived)[1]:
            cell = cells.get(delta[:3])
            cells[delta[:3]] = [x + y for x, y in zip(cell, delta[3:])] if cell else delta[3:]
    columns = list(zip(*((*key, *map(Decimal, cell)) for key, cell in cells.items()))) or [()] * (3 + len(MEASURES))
    types = [pa.int32(), pa.string(), pa.string()] + [pa.decimal128(38, 0)] * len(MEASURES)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["day", *KEYS[1:], *MEASURES])


def batch_changes(rows: DataFrame) -> DataFrame:
    """What the arrived among the kept ``rows`` change in the summary.

    One shuffle, by base loan; loans without arrived rows are passed over."""
    touched = F.max("arrived").over(Window.partitionBy("baseloanid"))
    loans = rows.select("baseloanid", "arrived", *ROW).withColumn("_touched", touched).filter("_touched").drop("_touched")
    sums = ", ".join(f"{m} decimal(38,0)" for m in MEASURES)
    found = loans.mapInArrow(_summed_changes, f"day int, loan_type string, bucket string, {sums}")
    money = {m for m in MEASURES if isinstance(SUMMARY[m].dataType, T.DecimalType)}
    values = [(F.col(m) * F.lit(Decimal("0.01")) if m in money else F.col(m)).cast(SUMMARY[m].dataType).alias(m) for m in MEASURES]
    return found.select(F.date_from_unix_date("day").alias("date"), *KEYS[1:], *values)


def _read_versions(spark: SparkSession, folder: str, schema: T.StructType | str = SUMMARY) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _write_version(df: DataFrame, folder: str, version: int) -> None:
    df.withColumn("version", F.lit(version).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(folder)


def _keep_rows(batch: DataFrame, batch_id: int, rows_dir: str) -> DataFrame:
    """Adds the batch to the kept rows and returns them all."""
    spark, version = batch.sparkSession, F.col("version")
    added = batch.withColumn("arrived", F.lit(True))
    if batch_id and batch_id % WHOLE_EVERY == 0:
        older = _read_versions(spark, rows_dir, KEPT_ROWS).filter(version.between(batch_id - WHOLE_EVERY, batch_id - 1))
        added = added.unionByName(older.drop("version").withColumn("arrived", F.lit(False)).distinct())
    _write_version(added, rows_dir, batch_id)
    kept = _read_versions(spark, rows_dir, KEPT_ROWS).filter(version.between(batch_id - batch_id % WHOLE_EVERY, batch_id))
    return kept.withColumn("arrived", F.col("arrived") & (version == batch_id))


def _merger(summary_dir: str, rows_dir: str):
    written: list[int] = []  # versions that this run wrote and has not removed

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch_changes(_keep_rows(batch, batch_id, rows_dir))
        versions = _read_versions(spark, summary_dir).filter(F.col("version") < batch_id)
        last = versions.agg(F.max("version")).first()[0]
        previous = versions.filter(F.col("version") == F.lit(last)).drop("version")
        merged = previous.unionByName(changed).groupBy(*KEYS)
        sums = [F.sum(m).cast(SUMMARY[m].dataType).alias(m) for m in MEASURES]
        _write_version(merged.agg(*sums), summary_dir, batch_id)
        written.append(batch_id)
        if len(written) > KEPT_VERSIONS:
            oldest = written.pop(0)
            _remove_version(spark, summary_dir, oldest)
            _remove_version(spark, rows_dir, oldest)

    return merge


def _remove_version(spark: SparkSession, summary_dir: str, version: int) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{summary_dir}/version={version}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def start_arrears_stream(
    spark: SparkSession,
    rows: DataFrame,
    exclusions: DataFrame,
    summary_dir: str,
    checkpoint_dir: str,
    config: C.BookConfig = C.DEFAULT,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Starts the stream that keeps the arrears summary in ``summary_dir``.

    ``rows`` is a streaming DataFrame of tape rows.  The population filters
    (product, reporting cut, sold loans) depend only on the key or the base
    loan, so they run before rows are kept.
    """
    sold = excluded_loans(exclusions, C.SOLD)
    pop = rows.filter((F.col("productid") == config.product) & (F.col("date") > F.lit(config.arrears_after)))
    pop = pop.join(sold, "baseloanid", "left_anti")
    cents = lambda c: (F.col(c) * 100).cast("long").alias(c)
    needed = pop.select(
        "baseloanid",
        "loanid",
        F.unix_date("date").alias("day"),
        row_version().alias("hash"),
        loan_type_by_index().alias("loan_type"),
        arrears_bucket().alias("bucket"),
        cents("balance"),
        cents("arrears"),
    )
    merge = _merger(summary_dir, f"{checkpoint_dir}/kept_rows")
    writer = needed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def tape_row_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Tape rows landing as Parquet files, as a stream."""
    reader = spark.readStream.schema(TAPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def read_arrears_summary(spark: SparkSession, summary_dir: str) -> DataFrame:
    """The latest summary version, in the arrears-summary columns."""
    versions = _read_versions(spark, summary_dir)
    last = versions.agg(F.max("version")).first()[0]
    s = versions.filter(F.col("version") == F.lit(last)).filter(F.col("d_loans") > 0)

    def total(measure: str) -> F.Column:
        return F.when(F.col(f"{measure}_n") > 0, F.col(measure))

    return s.select(
        *KEYS,
        F.col("d_loans").alias("n_loans"),
        (total("d_balance") + total("d_charge_off")).cast(SUM).alias("upb"),
        total("d_arrears").cast(SUM).alias("arrears"),
        (total("d_balance") + total("d_arrears")).cast(SUM).alias("total_balance"),
    )
