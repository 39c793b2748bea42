"""Finding benchmark passages in training documents by winnowing.

Of each run of ten consecutive words, the smallest hash among its five-word
grams is its fingerprint.  Equal runs have equal fingerprints, so every shared
run of ten words or more is found by joining the fingerprints of documents
with those of the benchmark.  A hit is then extended to its run of ten words,
which has to be equal as a whole.

A small benchmark is sent to every task, which then looks its fingerprints up as
it reads the documents.  A larger one is joined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.runtime import cut_lineage

WINDOW, GRAM = 10, 5
TEXTS_AT_ONCE = 1000
_SHIFT = np.uint64(42)  # leaves 22 bits of a hash
_WORD_BYTE = np.zeros(256, bool)  # digits, letters and all bytes of non-ASCII characters
_WORD_BYTE[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


class Words:
    """The words of several texts, one after another, with a hash of each.

    Text i has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b"\0".join([*texts, b""]).lower()
        self.starts, self.ends, self.bounds, self.hashes = _cut(self.data, [len(t) for t in texts])

    def joined(self, first: int, count: int) -> bytes:
        """``count`` words from ``first`` on, separated by spaces."""
        span = slice(first, first + count)
        return b" ".join([self.data[a:b] for a, b in zip(self.starts[span].tolist(), self.ends[span].tolist())])


def _cut(text: bytes, lengths: list[int]) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate((_WORD_BYTE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0, *(n + 1 for n in lengths)]))
    hashes = np.zeros(len(starts), np.uint64)
    length = ends - starts
    with np.errstate(over="ignore"):
        left = np.arange(len(starts))
        at = 0
        while len(left):  # one more byte of every word that has one
            hashes[left] = (hashes[left] + data[starts[left] + at] + np.uint64(1)) * _BASE
            at += 1
            left = left[length[left] > at]
        return starts, ends, bounds, _mixed(hashes)


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            total = total * _BASE + words[i : i + n]
        return _mixed(total)


def fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """The winnowing fingerprint of every run of ``size`` words: its smallest
    hash of ``GRAM`` words, or its own hash if it is no longer than that."""
    hashes = grams(words, min(GRAM, size))
    n = max(0, len(words) - size + 1)
    lowest = hashes[:n]
    for i in range(1, size - GRAM + 1):
        lowest = np.minimum(lowest, hashes[i : i + n])
    return lowest


class BenchmarkIndex:
    """The windows of some benchmark items, by length and fingerprint.

    A window is ``WINDOW`` consecutive words of an item, or the whole item if
    it has fewer; items without words have none.
    """

    def __init__(self, items: list[tuple[str, bytes]]):
        words = Words([text for _, text in items])
        self.items: dict[bytes, set[str]] = {}
        prints: dict[int, set[int]] = {}
        for (item, _), first, end in zip(items, words.bounds.tolist(), words.bounds[1:].tolist()):
            if size := min(WINDOW, end - first):
                for at in range(first, end - size + 1):
                    self.items.setdefault(words.joined(at, size), set()).add(item)
                prints.setdefault(size, set()).update(fingerprints(words.hashes[first:end], size).tolist())
        self.prints = {size: np.array(sorted(p), np.uint64) for size, p in prints.items()}
        self.maybe = {size: np.bincount(p >> _SHIFT, minlength=1 << 22) > 0 for size, p in self.prints.items()}

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, list[int], list[str]]]:
        """For each text: number of words, positions of the words inside a
        benchmark window, and the items these windows come from."""
        words = Words(texts)
        hits: dict[int, set[int]] = {}
        found: dict[int, set[str]] = {}
        for size, known in self.prints.items():
            prints = fingerprints(words.hashes, size)
            at = np.flatnonzero(self.maybe[size][prints >> _SHIFT])
            at = at[np.isin(prints[at], known)]
            text = np.searchsorted(words.bounds, at, "right") - 1
            within = at + size <= words.bounds[text + 1]
            for first, t in zip(at[within].tolist(), text[within].tolist()):
                if (items := self.items.get(words.joined(first, size))) is not None:
                    hits.setdefault(t, set()).update(range(first, first + size))
                    found.setdefault(t, set()).update(items)
        for t, (first, end) in enumerate(zip(words.bounds.tolist(), words.bounds[1:].tolist())):
            yield end - first, [p - first for p in sorted(hits.get(t, ()))], sorted(found.get(t, ()))


_worker: dict[int, BenchmarkIndex] = {}


def _searcher(block: list[tuple[str, bytes]], spark):
    shared = spark.sparkContext.broadcast(block)
    key = hash(tuple(block))

    @F.arrow_udf("struct<n_words: long, hits: array<int>, items: array<string>>")
    def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if key not in _worker:
            _worker.clear()
            _worker[key] = BenchmarkIndex(shared.value)
        for batch in texts:
            found = []
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                found += _worker[key].search([t.as_py() for t in batch[at : at + TEXTS_AT_ONCE]])
            n, hits, items = zip(*found, strict=True) if found else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=["n_words", "hits", "items"],
            )

    return search


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``item`` and ``body``: every window of the benchmark's items."""
    for batch in batches:
        for item, body in zip(batch.column("item").to_pylist(), batch.column("body").to_pylist()):
            words = Words([body])
            if size := min(WINDOW, len(words.hashes)):
                prints = fingerprints(words.hashes, size)
                windows = [words.joined(at, size) for at in range(len(prints))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([size] * len(prints), pa.int32()),
                        pa.array(prints.view(np.int64)),
                        pa.array(windows, pa.binary()),
                        pa.array([item] * len(prints), pa.string()),
                    ],
                    names=["size", "print", "window", "item"],
                )


def _text_prints(sizes: list[int]):
    """From ``key`` and ``body``: the different fingerprints of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                words = Words(part.column("body").to_pylist())
                spans = list(zip(words.bounds.tolist(), words.bounds[1:].tolist()))
                for size in sizes:
                    prints = [np.unique(fingerprints(words.hashes[a:b], size)).view(np.int64) for a, b in spans]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("key"),
                            pa.array([size] * len(prints), pa.int32()),
                            pa.array(prints, pa.list_(pa.int64())),
                        ],
                        names=["key", "size", "prints"],
                    )

    return run


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From ``key``, ``body`` and the fingerprints that its text shares with the
    benchmark: the runs of words that have them."""
    for batch in batches:
        for key, body, shared in zip(*(batch.column(c).to_pylist() for c in ("key", "body", "shared"))):
            words = Words([body])
            for size in {s["size"] for s in shared}:
                known = np.array([s["print"] for s in shared if s["size"] == size], np.int64)
                at = np.flatnonzero(np.isin(fingerprints(words.hashes, size).view(np.int64), known))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([key] * len(at), pa.binary()),
                        pa.array(at, pa.int32()),
                        pa.array([size] * len(at), pa.int32()),
                        pa.array([words.joined(i, size) for i in at.tolist()], pa.binary()),
                    ],
                    names=["key", "at", "size", "window"],
                )


def _joined_hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``hits`` and ``items`` of each text (``key``, ``body``) that holds windows of
    the benchmark (``item``, ``body``).  Texts with equal keys are one text."""
    windows = cut_lineage(items.mapInArrow(_windows, "size int, print long, window binary, item string").distinct())
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]  # at most WINDOW numbers
    prints = texts.mapInArrow(_text_prints(sizes), "key binary, size int, prints array<long>")
    shared = (
        prints.select("key", "size", F.explode("prints").alias("print"))
        .join(windows.select("size", "print").distinct(), ["size", "print"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("size", "print")).alias("shared"))
    )
    runs = texts.join(shared, "key").dropDuplicates(["key"]).mapInArrow(_runs, "key binary, at int, size int, window binary")
    places = F.transform("runs", lambda run: F.sequence(run["at"], run["at"] + run["size"] - 1))
    return (
        runs.join(windows.drop("print"), ["size", "window"])
        .groupBy("key")
        .agg(F.collect_set(F.struct("at", "size")).alias("runs"), F.array_sort(F.collect_set("item")).alias("items"))
        .select("key", F.array_sort(F.array_distinct(F.flatten(places))).alias("hits"), "items")
    )


def with_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", broadcast_bytes: int = 8_000_000
) -> DataFrame:
    """Adds ``benchmark_hits`` to every row of ``docs``: a struct of n_words,
    ``hits`` (positions of the words inside a benchmark window) and ``items``
    (the ids of the items with such windows, sorted as strings).

    A benchmark of at most ``broadcast_bytes`` of text and ids is sent to all
    tasks; the fingerprints of a larger one are joined with those of the documents
    by shuffle.  Null texts and empty ones have no words; with an empty benchmark
    nothing is hit.  Repeated rows are hit alike.  Items that share an id count as
    one, and a null id reads ``null``.  A column named ``benchmark_hits`` is
    replaced.
    """
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), body.alias("body"))
    size = items.agg(F.sum(F.octet_length("item") + F.octet_length("body"))).first()[0] or 0
    if size <= broadcast_bytes:
        block = [(item, bytes(text)) for item, text in items.filter(F.octet_length("body") > 0).collect()]
        return docs.withColumn("benchmark_hits", _searcher(block, docs.sparkSession)(body))
    key = F.unhex(F.md5(body))
    found = _joined_hits(docs.select(key.alias("key"), body.alias("body")), items)
    found = found.select(F.col("key").alias("_text_key"), F.struct("hits", "items").alias("_found"))
    words = _searcher([], docs.sparkSession)(body)  # counts them
    hits = F.struct(
        F.col("benchmark_hits")["n_words"].alias("n_words"),
        F.coalesce(F.col("_found")["hits"], F.col("benchmark_hits")["hits"]).alias("hits"),
        F.coalesce(F.col("_found")["items"], F.col("benchmark_hits")["items"]).alias("items"),
    )
    counted = docs.withColumns({"benchmark_hits": words, "_key": key})
    joined = counted.join(found, F.col("_key") == F.col("_text_key"), "left")
    return joined.withColumn("benchmark_hits", hits).drop("_key", "_text_key", "_found")
