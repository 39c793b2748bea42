"""The cleaned tape as text files for hand-off, one output per delivery file.

Every delivery file gets a folder of comma-separated text.  Joined in the
order of their names, the files of a folder are one text with a single header
line; most deliveries are one file anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schemas import TAPE, TAPE_COLUMNS
from loanbook.sources.deliveries import clean_deliveries
from loanbook.sources.delimited import RECORDS_PER_FILE, TEXT_OPTIONS, read_delimited


def write_clean_files(deliveries: DataFrame, path: str) -> None:
    """Writes the accepted rows of ``deliveries`` below ``path``, in a folder
    ``file_name=...`` for each delivery file, repeats kept.  A file without
    accepted lines gets the header alone.

    The header is a record of its own that sorts before the file's rows.  Rows
    are dealt out by ranges of file and line, so that one large delivery is
    written by many tasks and its header still comes first.
    """
    file_name = F.coalesce("file_name", F.lit("")).alias("file_name")
    rows = clean_deliveries(deliveries).select(
        file_name, F.lit(1).alias("_part"), "line_no", *[F.col(c).cast("string") for c in TAPE_COLUMNS]
    )
    headers = deliveries.select(file_name).distinct().select(
        "file_name", F.lit(0).alias("_part"), F.lit(0).alias("line_no"), *[F.lit(c).alias(c) for c in TAPE_COLUMNS]
    )
    order = ["file_name", "_part", "line_no"]
    placed = headers.unionByName(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    options = {"maxRecordsPerFile": RECORDS_PER_FILE, **TEXT_OPTIONS}
    placed.drop("_part", "line_no").write.partitionBy("file_name").options(**options).csv(path)


def read_clean_files(spark: SparkSession, path: str) -> DataFrame:
    """The typed rows of :func:`write_clean_files` with their ``file_name``.
    A value that no longer fits its column's type fails the job."""
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*TAPE_COLUMNS, "file_name"]])
    records = read_delimited(spark, path, text, header=False)
    # Only the header has its own name where rows have a date.
    rows = records.where(~F.col("date").eqNullSafe("date"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in TAPE.fields], "file_name")
