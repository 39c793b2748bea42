"""Scoring texts by context-tree weighting.

Bytes are decomposed into binary decisions by a Huffman code, so that common
bytes take few.  Each decision is predicted from the decisions before it: every
context from none to ``depth`` of them keeps a Krichevsky-Trofimov estimate,
and the tree weighs all depths by how well they told the training texts.

The tree has a fixed number of nodes however many texts it learns from, which
bounds what a worker holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = 0xFF  # closes a text; no UTF-8 text has this byte
DEPTH = 23
PIECE_BYTES = 1 << 17


@dataclass(frozen=True)
class ByteCode:
    """A prefix code: the code word and the length of each byte value."""

    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> ByteCode:
        """The Huffman code for bytes with these counts.  Rare ones are counted
        as a millionth of all, which keeps code words under 32 bits."""
        least = max(1.0, counts.sum() / 1e6)
        heap = [(max(float(n), least), b, (b,)) for b, n in enumerate(counts)]
        heapq.heapify(heap)
        words, lengths = np.zeros(256, np.int64), np.zeros(256, np.int64)
        while len(heap) > 1:
            (n, first, low), (m, _, high) = heapq.heappop(heap), heapq.heappop(heap)
            for bit, side in enumerate((low, high)):
                for b in side:
                    words[b] |= bit << int(lengths[b])
                    lengths[b] += 1
            heapq.heappush(heap, (n + m, first, low + high))
        return cls(words, lengths)

    def decisions(self, texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray, Iterator[np.ndarray]]:
        """The decisions of some texts and their ends.

        Gives the places of all bytes, those with the longest code words first,
        and where each text starts.  Then, for the first, second ... decision
        of those bytes that have one, the ``depth`` decisions before it with
        itself as one number.  The start of a text follows nothing but ends.
        """
        before = -(-depth // int(self.lengths[END]))
        data = np.frombuffer(b"".join([b"\xff" * before + t.lower() + b"\xff" for t in texts]), np.uint8)
        past, width, reach = self.words[data], self.lengths[data], 1
        while reach * int(self.lengths.min()) < depth:  # twice as many bytes each time
            older = past[:-reach] << np.minimum(width[reach:], 31)
            past[reach:] |= older
            width[reach:] += width[:-reach].copy()
            reach *= 2
        starts = np.cumsum([0, *(before + len(t) + 1 for t in texts[:-1])])
        order = -self.lengths.astype(np.int8)[data]
        order[(starts[:, None] + np.arange(before)).ravel()] = 0  # these are only context
        places = np.argsort(order, kind="stable")[: len(data) - before * len(texts)]
        having = len(places) - np.cumsum(np.bincount(self.lengths[data[places]], minlength=33))
        past, symbols = past[places - 1], data[places]

        def each() -> Iterator[np.ndarray]:
            mask = np.int64((2 << depth) - 1)
            for i in range(int(self.lengths.max())):
                known = (self.words >> np.maximum(self.lengths - 1 - i, 0)).astype(np.int64)
                seen = past[: having[i]] << np.int64(i + 1)
                seen |= known[symbols[: having[i]]]
                seen &= mask
                yield seen

        return places, starts, each()


def _pieces(texts: list[bytes]) -> Iterator[list[bytes]]:
    piece, size = [], 0
    for text in texts:
        piece.append(text)
        size += len(text) + 8
        if size >= PIECE_BYTES:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _texts(batch: pa.RecordBatch, column: int) -> list[bytes]:
    return [t or b"" for t in batch.column(column).to_pylist()]


def _log2_gamma(x: np.ndarray) -> np.ndarray:
    """log2 of the gamma function for x > 0, by Stirling's series from x + 8."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    for i in range(8):
        series -= np.log(x + i)
    return series / np.log(2)


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log2 of the Krichevsky-Trofimov probability of so many zeros and ones."""
    result = np.zeros(len(zeros))
    seen = np.flatnonzero(zeros + ones)
    a, b = zeros[seen].astype(float), ones[seen].astype(float)
    result[seen] = _log2_gamma(a + 0.5) + _log2_gamma(b + 0.5) - _log2_gamma(a + b + 1) - np.log2(np.pi)
    return result


def weigh(zeros: np.ndarray, ones: np.ndarray) -> tuple[float, np.ndarray]:
    """The tree over contexts that had so many zeros and ones next: log2 of its
    weighted probability, and the chance of a one after each context.

    The last bit of a context's number is its latest decision, so that every
    second context belongs to one branch of the root.
    """
    n, some = len(zeros), max(1, len(zeros) >> 16)
    # Branches are weighed 2 ** 16 contexts at a time, level by level.
    weighted, chance = np.empty(some), np.empty(n, np.float32)
    for i in range(some):
        weighted[i], chance[i::some] = _weigh_levels(zeros[i::some], ones[i::some])
    counts = np.array([(zeros[i::some].sum(), ones[i::some].sum()) for i in range(some)], float)
    while some > 1:
        some //= 2
        counts = counts[:some] + counts[some:]
        own = estimate(*counts.T)
        weighted = np.logaddexp2(own, weighted[:some] + weighted[some:]) - 1
        for i, weight in enumerate(np.exp2(own - 1 - weighted)):
            part = chance[i::some]
            part *= 1 - weight
            part += weight * (counts[i, 1] + 0.5) / (counts[i].sum() + 1)
    return float(weighted[0]), chance


def _weigh_levels(zeros: np.ndarray, ones: np.ndarray) -> tuple[float, np.ndarray]:
    levels = [(zeros.astype(float), ones.astype(float))]
    while len(levels[-1][0]) > 1:  # forget the oldest decision
        half = len(levels[-1][0]) // 2
        levels.append(tuple(x[:half] + x[half:] for x in levels[-1]))
    weighted, weights = estimate(*levels[0]), [np.ones(len(zeros))]
    for zeros, ones in levels[1:]:
        own, half = estimate(zeros, ones), len(zeros)
        weighted = np.logaddexp2(own, weighted[:half] + weighted[half:]) - 1
        weights.append(np.exp2(own - 1 - weighted))
    chance, rest = np.zeros(1), np.ones(1)
    for (zeros, ones), weight in zip(reversed(levels), reversed(weights)):
        if len(weight) > 1:
            chance, rest = np.tile(chance, 2), np.tile(rest, 2)
        chance += rest * weight * (ones + 0.5) / (zeros + ones + 1)
        rest *= 1 - weight
    return float(weighted[0]), chance


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits that the weighted tree takes for each context and decision, from
    the number of times that each occurred (2 ** (depth + 1) of both)."""
    _, chance = weigh(counts[::2], counts[1::2])
    bits = np.empty(len(counts), np.float32)
    bits[::2], bits[1::2] = 1 - chance, chance
    np.maximum(bits, 1e-7, out=bits)
    np.log2(bits, out=bits)
    return np.negative(bits, out=bits)


@dataclass(frozen=True)
class ContextTree:
    """A trained model: its code, and the bits for each context and decision."""

    code: ByteCode
    bits: np.ndarray
    depth: int

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Bits for each text and its end."""
        found = [np.zeros(0)]
        for piece in _pieces(texts):
            places, starts, decisions = self.code.decisions(piece, self.depth)
            spent = np.zeros(len(places))
            for seen in decisions:
                spent[: len(seen)] += self.bits.take(seen)
            by_place = np.zeros(places.max() + 1)
            by_place[places] = spent
            found.append(np.add.reduceat(by_place, starts))
        return np.concatenate(found)


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256, np.int64)
    for batch in batches:
        for piece in _pieces(_texts(batch, 0)):
            counts += np.bincount(np.frombuffer(b"\xff".join([*piece, b""]).lower(), np.uint8), minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(range(256), pa.int64()), pa.array(counts)], names=["byte", "n"])


_PAIR = np.dtype([("at", "<u2"), ("n", "<f4")])
_BLOCK = 1 << 12


def _packed(at: np.ndarray, n: np.ndarray) -> np.ndarray:
    pairs = np.empty(len(at), _PAIR)
    pairs["at"], pairs["n"] = at, n
    return pairs


def _context_counts(code: ByteCode, depth: int):
    """Counts of a task's decisions by context, in blocks of ``_BLOCK``: pairs
    of a place in the block and its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << depth, np.uint32)
        for batch in batches:
            for piece in _pieces(_texts(batch, 0)):
                for seen in code.decisions(piece, depth)[2]:
                    np.add.at(counts, seen, np.uint32(1))
        at = np.flatnonzero(counts)
        pairs = _packed(at % _BLOCK, counts[at])
        blocks, starts = np.unique(at // _BLOCK, return_index=True)
        packed = [part.tobytes() for part in np.split(pairs, starts[1:])] if len(at) else []
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), pa.array(packed, pa.binary())], names=["block", "counts"])

    return run


def _block_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts")):
            pairs = np.frombuffer(packed.as_py(), _PAIR)
            sums.setdefault(block, np.zeros(_BLOCK))[pairs["at"]] += pairs["n"]
    packed = [_packed(np.flatnonzero(total), total[total > 0]).tobytes() for total in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array(packed, pa.binary())], names=["block", "counts"])


def train(docs: DataFrame, text: str = "text", depth: int = DEPTH) -> ContextTree:
    """Learns from all rows of ``docs``; A-Z count as lower case and a null text
    as empty.  Counts are summed by Spark; what reaches the driver is one number
    for each of at most 2 ** (depth + 1) contexts and decisions."""
    texts = docs.select(F.col(text).cast("binary").alias("text"))
    by_byte = np.zeros(256, np.int64)
    for byte, n in texts.mapInArrow(_byte_counts, "byte long, n long").groupBy("byte").agg(F.sum("n")).collect():
        by_byte[byte] = n
    code = ByteCode.of(by_byte)
    schema = "block long, counts binary"
    blocks = texts.mapInArrow(_context_counts(code, depth), schema).repartition("block").mapInArrow(_block_sums, schema)
    counts = np.zeros(2 << depth, np.float32)
    for block, packed in blocks.collect():
        pairs = np.frombuffer(packed, _PAIR)
        counts[block * _BLOCK + pairs["at"].astype(np.int64)] = pairs["n"]
    return ContextTree(code, code_lengths(counts), depth)


def with_scores(docs: DataFrame, model: ContextTree, text: str = "text") -> DataFrame:
    """Adds ``code_bits``, the bits that the model takes for the whole text and
    its end, and ``bits_per_byte``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def code_bits(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(shared.value.score(batch.to_pylist()), pa.float64())

    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    return docs.withColumn("code_bits", code_bits(body)).withColumn(
        "bits_per_byte", F.col("code_bits") / (F.octet_length(body) + 1)
    )
