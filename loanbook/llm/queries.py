"""The corpus operators over a folder of tables, with production parameters.

Each function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and so on, and returns one row per document, page or piece.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import (
    context_tree,
    decontamination,
    histogram_packing,
    line_templates,
    packing,
    quality,
    secret_scan,
    simhash,
    source_audit,
    url_filter,
    word_scores,
)
from loanbook.llm import token_counts as counts


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return counts.with_token_counts(docs, tokenizer_path()).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_path())


def fitted_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 4096 tokens, by a
    tokenizer that drops white space."""
    docs = table(spark, tables_dir, "documents")
    return histogram_packing.pack_by_histogram(docs, tokenizer_path("word_bpe_49k.json"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of benchmark items."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_hits(docs, table(spark, tables_dir, "benchmark"))
    n_hit = F.size("benchmark_hits.hits").cast("long")
    return found.select(
        "doc_id",
        "benchmark_hits.n_words",
        n_hit.alias("n_hit"),
        F.size("benchmark_hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "benchmark_hits.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    judged = quality.judge_documents(table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "class_distance", "word_distance")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a context tree learned from
    nine tenths of them, beside that under word counts."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10 == 0
    model = context_tree.train(docs.where(~held_out))
    scored = word_scores.with_word_scores(context_tree.with_scores(docs, model), ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        (-F.col("code_bits") * math.log10(2)).alias("score"),
        "bits_per_byte",
    )


def recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words."""
    return source_audit.divergent_sources(table(spark, tables_dir, "documents"))


def page_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take or block every page, by its address.  The addresses that
    the rules decide show the model what to block among the others."""
    pages = table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.labels_by_rules(pages))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and all spans."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.written_spans(F.col("known")), 256).alias("base_sha256"),
        secret_scan.written_spans(F.col("spans")).alias("spans"),
    )
