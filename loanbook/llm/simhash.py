"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most two bits differ in at most one bit of
one of their 32-bit halves.  Every distinct fingerprint is therefore indexed
under its upper half with each bit wiped in turn, and under its lower half as
it is: either the upper halves differ in at most one bit, or all differences
lie there and the lower halves agree.  An equality join on these variants
finds every linked pair, which a bit count then verifies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanbook.llm.components import connected_components
from loanbook.runtime import cut_lineage

MAX_BITS = 2
SEED = 42
_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text; 0 without words.

    A-Z count as lower case.  Fewer words than a shingle form one shingle.
    """
    words = text.lower().split()  # on bytes: A-Z and ASCII white space alone
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else iter([b" ".join(words)])
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _AT_ONCE):
        part = hashes[at : at + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """doc_id and ``bits``, the fingerprint as a signed 64-bit integer."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            bits = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).cast("binary").alias("text")).mapInArrow(
        batches, f"doc_id {kind}, bits long"
    )


def _variants(bits: Column) -> Column:
    upper, lower = F.shiftrightunsigned(bits, 32), bits.bitwiseAND(F.lit(0xFFFFFFFF))
    one_wiped = [upper.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << j))) + F.lit(j << 32) for j in range(32)]
    return F.array(*one_wiped, lower + F.lit(32 << 32))


def linked_fingerprints(distinct: DataFrame) -> DataFrame:
    """Pairs a < b of distinct ``bits`` that differ in at most two bits.  A
    fingerprint has at most 2080 such partners, however large its group."""
    index = distinct.select("bits", F.explode(_variants(F.col("bits"))).alias("variant"))
    a, b = index.alias("a"), index.alias("b")
    near = (F.col("a.bits") < F.col("b.bits")) & (
        F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MAX_BITS
    )
    return (
        a.join(b, (F.col("a.variant") == F.col("b.variant")) & near)
        .select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over links of at most two bits.

    Exact copies share a fingerprint and are compared once.  Texts without
    words, null ones included, share the fingerprint zero and so a component.
    A null doc_id is never a component_id unless all of its component are
    null.  Repeated rows appear each; an empty table gives an empty result.
    """
    prints = cut_lineage(with_fingerprints(docs, shingle_words, text))
    distinct = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(linked_fingerprints(distinct))
    linked = distinct.join(roots, F.col("bits") == F.col("node")).select("bits", "first_id", "root")
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    moved = linked.join(lowest, "root").select("bits", "component_id")
    groups = distinct.join(moved, "bits", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
