"""Loading the bank's monthly text files from the folder where they arrive.

A load saves the lines of the files that are new, cleans them, writes accepted
rows to the tape table and rejected lines to the quarantine, and last of all
enters its files in the list of loads.  Readers see only the loads on that
list.  So a load that stops halfway leaves nothing behind that counts, the
next one takes its files again, and no file counts twice.

Below the target folder lie ``lines``, ``tape`` (partitioned by reporting
year), ``quarantine`` and ``loads``, each with one folder per load.  Run one
load at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.schemas import TAPE_COLUMNS, TAPE
from loanbook.sources.deliveries import FILE_COLUMNS, accepted_rows, parse_delivery_lines, rejected_lines

FILE_FIELDS = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
LOAD = T.StructField("load", T.StringType())
SCHEMAS = {
    "loads": T.StructType([FILE_FIELDS[0], T.StructField("n_lines", T.LongType()), LOAD]),
    "tape": T.StructType([*TAPE.fields, *FILE_FIELDS, LOAD, T.StructField("year", T.IntegerType())]),
    "quarantine": T.StructType(
        [*FILE_FIELDS, T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()), LOAD]
    ),
}


def _file_name() -> Column:
    """The name of the file a row is read from, which Spark gives URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")


def numbered_lines(saved: DataFrame) -> DataFrame:
    """Delivery lines with their number in the file, 0 being the header.

    ``saved`` has, beside each line, its file, the block of the file that it
    was read from, and a number that grows along the block.  Counting the
    lines of every block gives each block's first line number, so large files
    are numbered without gathering them in one task.
    """
    blocks = saved.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")
    numbered = saved.join(blocks.select("file_name", "block", shift.alias("shift")), ["file_name", "block"])
    line_no = (F.col("row") + F.col("shift")).cast("int")
    return numbered.select("file_name", line_no.alias("line_no"), "line", "received_at")


def _save_lines(spark: SparkSession, landing_dir: str, names: list[str], folder: str) -> DataFrame:
    """Writes the lines of the named files with their places and rereads them.
    A line ends at a line feed alone; nothing else in it is special."""
    text = spark.read.option("lineSep", "\n").text(landing_dir)
    lines = text.where(F.col("_metadata.file_name").isin(names)).select(
        _file_name(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
    lines.write.parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder)


def _read(spark: SparkSession, target: str, part: str) -> DataFrame:
    try:
        return spark.read.schema(SCHEMAS[part]).parquet(f"{target}/{part}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[part])


def _loaded(spark: SparkSession, target: str, part: str) -> DataFrame:
    """Rows of ``part`` that belong to a finished load."""
    return _read(spark, target, part).join(_read(spark, target, "loads").select("load").distinct(), "load", "left_semi")


def loaded_tape(spark: SparkSession, target: str) -> DataFrame:
    """The tape rows of all finished loads, with their file and line number."""
    return _loaded(spark, target, "tape").select(*TAPE_COLUMNS, *FILE_COLUMNS)


def loaded_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The rejected lines of all finished loads, each with its reason."""
    return _loaded(spark, target, "quarantine").select(*FILE_COLUMNS, "reason", "line")


def loaded_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """Data lines per loaded file and their running total in order of name."""
    running = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = _read(spark, target, "loads").select("file_name", "n_lines")
    return counts.withColumn("running_lines", F.sum("n_lines").over(running))


def load_delivery_folder(spark: SparkSession, landing_dir: str, target: str) -> DataFrame:
    """Loads every file of ``landing_dir`` not loaded yet into the tables below
    ``target`` and returns the tape rows of all loads.

    A file is known by its name, and its first line is its header.  A folder
    that is missing or holds no file is an error.
    """
    files = spark.read.format("binaryFile").load(landing_dir)
    listed = files.select(F.col("_metadata.file_name").alias("encoded"), _file_name())
    if listed.isEmpty():
        raise FileNotFoundError(f"no delivery file in {landing_dir}")
    new = listed.join(_read(spark, target, "loads"), "file_name", "left_anti")
    if names := [r["encoded"] for r in new.collect()]:
        load = f"load={uuid.uuid4().hex}"
        lines = numbered_lines(_save_lines(spark, landing_dir, names, f"{target}/lines/{load}"))
        parsed = parse_delivery_lines(lines)
        tape = accepted_rows(parsed).withColumn("year", F.year("date"))
        tape.write.partitionBy("year").parquet(f"{target}/tape/{load}")
        rejected_lines(parsed).write.parquet(f"{target}/quarantine/{load}")
        counts = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 0).alias("n_lines"))
        counts.coalesce(1).write.parquet(f"{target}/loads/{load}")
    return loaded_tape(spark, target)
