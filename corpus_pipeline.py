"""Preparing a text corpus for training, stage by stage.

``run`` takes the ``documents`` of a folder through all ``STAGES``.  Each stage
is written to the shared checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import queries
from loanbook.llm.decontamination import with_benchmark_hits
from loanbook.llm.line_templates import drop_recurring_lines
from loanbook.llm.packing import pack_documents
from loanbook.llm.quality import judge_documents
from loanbook.llm.simhash import near_duplicates
from loanbook.runtime import work_folder


def _keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id and text hash are in ``chosen``."""
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return docs.join(chosen, same, "left_semi")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _keep(docs, judge_documents(docs).where("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur across them."""
    rest = drop_recurring_lines(docs)
    changed = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return rest.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that of the smallest id, null ids
    last.  Rows are told apart by a written number, as ids may be null or repeat."""
    folder = work_folder(spark, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = near_duplicates(numbered.select(key.alias("doc_id"), "text"))
    first = groups.where("doc_id._row = component_id._row").select("doc_id._row")
    return numbered.join(first, "_row", "left_semi").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = with_benchmark_hits(docs, queries.table(spark, sf_dir, "benchmark"))
    return found.where(F.size("benchmark_hits.items") == 0).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: the place and ids of every piece."""
    return pack_documents(docs, queries.tokenizer_path(), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = work_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
