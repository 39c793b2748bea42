"""Scoring texts by how often their words occur in the training texts.

Every batch of documents lists its distinct words once, with the documents that
hold them.  Only the words and their counts are dealt out by hash, so that each
word is counted in one place; the totals then go back to their batch to score its
documents.  However many documents hold a word, its place gets one number from
each batch.  Lists travel as packed arrays, not as a row for each word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanbook.runtime import cut_lineage, work_folder

SMOOTHING = 0.1
SHARD_BYTES = 32_000_000  # of text for each place that counts words
# How often learned texts have a word; how many documents of the batch hold it.
_WORD = np.dtype([("hash", "<u8"), ("n", "<u4"), ("documents", "<u4")])
_HELD = np.dtype([("place", "<u4"), ("count", "<u4")])  # a document's place in its batch
_TIMES = np.dtype([("times", "<i8"), ("documents", "<u4")])


def _word_lists(shards: int):
    """From ``row``, ``learned`` and ``text``: the distinct words of each batch and the
    documents that hold them, in ``shards`` parts by hash.  The first part also
    has the documents' ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            ids: dict[bytes, int] = defaultdict()
            ids.default_factory = ids.__len__
            found = []
            for place, text in enumerate(batch.column("text")):
                own = np.fromiter(map(ids.__getitem__, (text.as_py() or b"").lower().split()), np.int64)
                found.append(own << 32 | place)
            hashes = np.fromiter(map(xxh64_intdigest, ids), np.uint64, len(ids))
            order = np.argsort(hashes)
            rank = np.empty(len(ids), np.int64)
            rank[order] = np.arange(len(ids))
            pairs = np.concatenate(found)
            pairs, counts = np.unique(rank[pairs >> 32] << 32 | pairs & 0xFFFFFFFF, return_counts=True)
            held = np.empty(len(pairs), _HELD)
            held["place"], held["count"] = pairs & 0xFFFFFFFF, counts
            learned = batch.column("learned").to_numpy(zero_copy_only=False).astype(bool)
            words = np.empty(len(ids), _WORD)
            words["hash"] = hashes[order]
            words["documents"] = np.bincount(pairs >> 32, minlength=len(ids))
            words["n"] = np.bincount(pairs >> 32, counts * learned[held["place"]], len(ids))
            stops = np.searchsorted(words["hash"], [(i << 64) // shards for i in range(1, shards)])
            held_stops = np.r_[0, np.cumsum(words["documents"], dtype=np.int64)][stops]
            split = enumerate(zip(np.split(words, stops), np.split(held, held_stops)))
            parts = [(i, w, h) for i, (w, h) in split if len(w) or i == 0]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([TaskContext.get().partitionId() << 24 | number] * len(parts), pa.int64()),
                    pa.array([i for i, _, _ in parts], pa.int32()),
                    pa.array([w.tobytes() for _, w, _ in parts], pa.binary()),
                    pa.array([h.tobytes() for _, _, h in parts], pa.binary()),
                    pa.array([batch.column("row").to_numpy().tobytes(), *[b""] * (len(parts) - 1)], pa.binary()),
                ],
                names=["batch", "shard", "words", "held", "rows"],
            )

    return run


def _count_words(table: pa.Table) -> pa.Table:
    """Replaces the count of each word in its batch by that in all of them.
    The first row has the number of tokens and of different words."""
    parts = [np.frombuffer(w.as_buffer(), _WORD).copy() for w in table["words"]]
    _, same = np.unique(np.concatenate([w["hash"] for w in parts]), return_inverse=True)
    times = np.bincount(same, np.concatenate([w["n"] for w in parts])).astype(np.int64)
    at = 0
    sent = []
    for words in parts:
        sent.append(np.rec.fromarrays([times[same[at : at + len(words)]], words["documents"]], dtype=_TIMES).tobytes())
        at += len(words)
    rest = [0] * (len(parts) - 1)
    return pa.table(
        {
            "batch": table["batch"],
            "shard": table["shard"],
            "times": pa.array(sent, pa.binary()),
            "tokens": pa.array([int(times.sum()), *rest]),
            "words": pa.array([int((times > 0).sum()), *rest]),
        }
    )


def _sums(lists: pa.Table, counted: pa.Table) -> pa.Table:
    """Sums over the words of each document of one batch, from its lists and the
    totals of their words."""
    lists, counted = lists.sort_by("shard"), counted.sort_by("shard")
    rows = np.frombuffer(b"".join(lists["rows"].to_pylist()), np.int64)
    sums = np.zeros((3, len(rows)))
    for words, held in zip(counted["times"], lists["held"], strict=True):
        words, held = np.frombuffer(words.as_buffer(), _TIMES), np.frombuffer(held.as_buffer(), _HELD)
        logs = np.repeat(np.log10(words["times"] + SMOOTHING), words["documents"])
        known = np.repeat(words["times"] > 0, words["documents"])
        for own, value in zip(sums, (1, known, logs)):
            own += np.bincount(held["place"], held["count"] * value, len(rows))
    rest = [0] * (len(rows) - 1)
    return pa.table(
        {
            "row": rows,
            "n_tokens": sums[0].astype(np.int64),
            "n_known": sums[1].astype(np.int64),
            "log_counts": sums[2],
            "tokens": [sum(counted["tokens"].to_pylist()), *rest],
            "words": [sum(counted["words"].to_pylist()), *rest],
        }
    )


def with_word_scores(docs: DataFrame, learned: Column, text: str = "text") -> DataFrame:
    """Adds to each row its number of tokens (words and one end), how many of
    them occur in the texts where ``learned`` holds, ``train_tokens`` (all
    tokens of these) and ``base_score``, the sum of the log10 of the tokens'
    smoothed shares.

    A-Z count as lower case; a null text counts as empty and columns of these names
    are replaced.  A row is known by a
    64-bit hash of its doc_id and text, so repeated rows score alike.
    """
    row = F.xxhash64("doc_id", text)
    given = docs.select(row.alias("row"), learned.alias("learned"), F.col(text).cast("binary").alias("text"))
    size, ends = docs.agg(F.sum(F.octet_length(text)), F.count_if(learned)).first()
    lists = given.mapInArrow(
        _word_lists(1 + (size or 0) // SHARD_BYTES), "batch long, shard int, words binary, held binary, rows binary"
    )
    saved = work_folder(docs.sparkSession, "word-lists")
    lists.write.option("compression", "zstd").parquet(saved)
    lists = docs.sparkSession.read.parquet(saved)
    counted = (
        lists.select("batch", "shard", "words")
        .groupBy("shard")
        .applyInArrow(_count_words, "batch long, shard int, times binary, tokens long, words long")
    )
    sums = cut_lineage(
        lists.select("batch", "shard", "held", "rows")
        .groupBy("batch")
        .cogroup(counted.groupBy("batch"))
        .applyInArrow(_sums, "row long, n_tokens long, n_known long, log_counts double, tokens long, words long")
    )
    tokens, words = (n or 0 for n in sums.agg(F.sum("tokens"), F.sum("words")).first())
    tokens, words = tokens + ends, words + (ends > 0)  # the end of a text is a token too
    share = np.log10(tokens + SMOOTHING * (words + 1))
    with_end = {
        "n_tokens": F.first("n_tokens") + 1,
        "n_known": F.first("n_known") + int(ends > 0),
        "log_counts": F.first("log_counts") + float(np.log10(ends + SMOOTHING)),
    }
    scores = sums.groupBy(F.col("row").alias("_row")).agg(*(value.alias(name) for name, value in with_end.items()))
    return (
        docs.drop("n_tokens", "n_known", "train_tokens", "base_score")
        .withColumn("_key", row)
        .join(scores, F.col("_key") == F.col("_row"), "left")
        .withColumns(
            {
                "train_tokens": F.lit(tokens).cast("long"),
                "base_score": F.col("log_counts") - F.col("n_tokens") * F.lit(float(share)),
            }
        )
        .drop("_key", "_row", "log_counts")
    )
