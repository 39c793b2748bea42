"""Reading the book's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.schemas import TABLES


def table_path(book_dir: str, name: str) -> str:
    return f"{book_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, book_dir: str, name: str) -> DataFrame:
    """Reads one table with its declared schema (never inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(book_dir, name))


class Book:
    """The tables of one loan book, read lazily from ``book_dir``.

    ``Book(spark, path).loan_months`` is the loaded monthly tape and
    ``.curated`` the tape reduced to one row per account and month, which
    every analysis reads.
    """

    def __init__(self, spark: SparkSession, book_dir: str, config=None):
        from loanbook.config import DEFAULT

        self.spark = spark
        self.book_dir = book_dir
        self.config = config or DEFAULT
        self._curated = None
        self._given: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        return read_table(self.spark, self.book_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    @property
    def curated(self) -> DataFrame:
        if self._curated is None:
            from loanbook.operators.curation import curated_tape

            self._curated = curated_tape(self.loan_months)
        return self._curated

    def use_table(self, name: str, table: DataFrame) -> "Book":
        """Makes analyses read ``table`` in place of the stored one."""
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields]
        self._given[name] = table.select(*columns)
        return self

    def use_curated(self, curated: DataFrame) -> "Book":
        """Makes analyses read an already curated (for example materialised) tape."""
        self._curated = curated
        return self
