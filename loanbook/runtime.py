"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 32
# Each open file keeps its current row group in memory.
ROW_GROUP_BYTES = 16 * 1024 * 1024


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.  A
    local session without it gets a fresh folder of its own, which is set as
    the session's checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not conf:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder on storage shared by all executors"
            )
        conf = tempfile.mkdtemp(prefix="loanbook-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the checkpoint folder and returns a DataFrame
    that reads it back, so iterative jobs keep short plans and survive the
    loss of executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def _open_files(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(OPEN_FILES_CONF, None)
    spark.conf.set(OPEN_FILES_CONF, str(OPEN_FILES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(OPEN_FILES_CONF)
        else:
            spark.conf.set(OPEN_FILES_CONF, before)


def write_partitioned(df: DataFrame, column: str, path: str) -> None:
    """Writes ``df`` to the new folder ``path``, partitioned by a column of few values.

    A task keeps a file open for each value, where Spark would otherwise sort all
    of its rows by ``column`` and spill them.  Beyond ``OPEN_FILES`` values in a
    task, Spark sorts the rows that are left.
    """
    with _open_files(df.sparkSession):
        df.write.partitionBy(column).option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
