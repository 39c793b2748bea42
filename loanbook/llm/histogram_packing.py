"""Packing documents into training sequences by fitting their length histogram.

Windows filled by a few lengths are listed once.  Non-negative least squares
then finds how often to use each of them so that together they use up the
lengths at hand, the counts are rounded down, and what is left over is packed
greedily.  Most documents stay whole.  Gaps of a few tokens remain, because
lengths are fitted by bins; they are closed with cuttings from a share of the
documents that is set aside for it.
"""

from __future__ import annotations

import re
import struct
import zlib
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.bpe import WHITE, WordEncoding
from loanbook.runtime import cut_lineage

ID_BYTES = 4
# Lengths are fitted in this many bins, and a window holds at most SHALLOW blocks.
BINS, SHALLOW = 64, 8
# One document in this many is set aside to close gaps.
ONE_TO_CUT = 8
_NOT_WHITE = re.compile(f"[^{WHITE}]+")
# str.split() also cuts at these, which the tokenizers take for symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordIds(dict):
    """Token ids (32-bit, little-endian) of text between white space, by text.

    For tokenizers that drop white space and merge nothing across it.  Prose
    repeats its words, so most are looked up; the table starts anew when full.
    """

    FULL, LONGEST = 1_000_000, 64

    def __init__(self, tokenizer_json: str):
        self.encoding = WordEncoding(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        found = self.encoding.encode(word)
        ids = struct.pack(f"<{len(found)}I", *found)
        if len(word) <= self.LONGEST:
            if len(self) >= self.FULL:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = _NOT_WHITE.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


@cache
def _word_ids(tokenizer_json: str) -> WordIds:
    """The table of this Python worker, for all its tasks."""
    return WordIds(tokenizer_json)


def remainders(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, text: str = "text"
) -> DataFrame:
    """Documents as token ids, cut into full windows and one remainder: doc_id,
    start, length, ids_crc32 and doc_tokens.  Remainders that are set aside for
    cutting carry their ``ids``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end, window = end_id.to_bytes(ID_BYTES, "little"), capacity * ID_BYTES
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(spec.value)
        for batch in batches:
            rows = []
            for row, (doc_id, value) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
                ids = words.encode(value or "") + end
                for at in range(0, len(ids), window):
                    part = ids[at : at + window]
                    crc = zlib.crc32(part)
                    aside = len(part) < window and zlib.crc32(str(doc_id).encode(), crc) % ONE_TO_CUT == 0
                    sizes = (at // ID_BYTES, len(part) // ID_BYTES, crc, len(ids) // ID_BYTES)
                    rows.append((row, *sizes, part if aside else None))
            if rows:
                row, *numbers, ids = zip(*rows, strict=True)
                columns = [batch.column(0).take(pa.array(row)), *(pa.array(n, pa.int64()) for n in numbers)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"],
                )

    schema = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(cut, schema)


@cache
def full_windows(bins: int = BINS, at_most: int = SHALLOW) -> np.ndarray:
    """Every way to fill a window of ``bins`` with up to ``at_most`` blocks of
    ``bins / at_most`` bins or more: one column each, with the number of blocks
    per size in its rows."""
    found = []

    def extend(sizes: list[int], left: int) -> None:
        if not left:
            found.append(np.bincount(sizes, minlength=bins + 1))
        for size in range(sizes[-1] if sizes else bins // at_most, left + 1):
            if size == left or left - size >= size:
                extend([*sizes, size], left - size)

    extend([], bins)
    return np.array(found, float).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-6) -> np.ndarray:
    """The x without negative entries that brings ``a @ x`` closest to ``b``, by
    the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=0) <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            falling = active & (best <= 0)
            if not falling.any():
                break
            step = (x[falling] / (x[falling] - best[falling])).min(initial=1)
            x += step * (best - x)
            active &= x > tolerance
            x[~active] = 0
        x = best
    return x


def fill_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Deals whole pieces, given by their lengths, into windows: lists of
    positions in ``lengths``."""
    blocks: dict[int, list[tuple[int, list[int]]]] = {}  # by bin: tokens and pieces
    unit, least = capacity / BINS, capacity // SHALLOW

    def add(total: int, pieces: list[int]) -> None:
        blocks.setdefault(int(-(-total // unit)), []).append((total, pieces))

    total, string = 0, []  # short pieces are strung together first
    for i, length in enumerate(lengths):
        if length >= least:
            add(length, [i])
            continue
        total, string = total + length, [*string, i]
        if total >= least:
            add(total, string)
            total, string = 0, []
    if string:
        add(total, string)

    windows = []
    patterns = full_windows()
    counts = np.array([len(blocks.get(size, ())) for size in range(BINS + 1)], float)
    repeats = np.floor(nonnegative_least_squares(patterns, counts) + 1e-6).astype(int)
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        sizes = np.repeat(np.arange(BINS + 1), patterns[:, k].astype(int))
        for _ in range(repeats[k]):
            if any(len(blocks.get(s, ())) < patterns[s, k] for s in set(sizes.tolist())):
                break
            windows.append([i for s in sizes.tolist() for i in blocks[s].pop()[1]])

    # What the rounding left: the longest first, each where it leaves least room.
    room: list[tuple[int, int]] = []
    for total, pieces in sorted((b for same in blocks.values() for b in same), reverse=True):
        at = bisect_left(room, (total, -1))
        free, window = room.pop(at) if at < len(room) else (capacity, len(windows))
        if window == len(windows):
            windows.append([])
        windows[window] += pieces
        insort(room, (free - total, window))
    return windows


def place_pieces(
    starts: list[int], lengths: list[int], crcs: list[int], ids: list[bytes | None], capacity: int
) -> list[tuple[int, int, int, int, int, int]]:
    """Places pieces in sequences: (position of the piece, start, length, crc,
    sequence, offset).  Pieces with ids may be cut further."""
    whole = [i for i, part in enumerate(ids) if part is None]
    to_cut = deque(i for i, part in enumerate(ids) if part is not None)
    used = 0  # tokens taken from the first piece to cut
    placed = []

    def close(sequence: int, offset: int, until: int) -> None:
        """Puts cuttings into a sequence from ``offset`` on, while there are any."""
        nonlocal used
        while offset < until and to_cut:
            i = to_cut[0]
            length = min(lengths[i] - used, until - offset)
            crc = zlib.crc32(ids[i][used * ID_BYTES : (used + length) * ID_BYTES])
            placed.append((i, starts[i] + used, length, crc, sequence, offset))
            offset, used = offset + length, used + length
            if used == lengths[i]:
                to_cut.popleft()
                used = 0

    windows = fill_windows([lengths[i] for i in whole], capacity)
    for sequence, window in enumerate(windows):
        offset = 0
        for i in (whole[w] for w in window):
            placed.append((i, starts[i], lengths[i], crcs[i], sequence, offset))
            offset += lengths[i]
        close(sequence, offset, capacity)
    # Cuttings that no gap needed fill sequences of their own, and the last of
    # them sequences of a power of two, which need no padding.
    left, sequence = sum(lengths[i] for i in to_cut) - used, len(windows)
    while left:
        size = min(capacity, 1 << (left.bit_length() - 1))
        close(sequence, 0, size)
        left, sequence = left - size, sequence + 1
    return placed


def pack_by_histogram(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 2,
    pieces_per_task: int = 100_000,
    text: str = "text",
) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` (a power of
    two) tokens.  One row per piece: doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id and offset.

    A document is its token ids followed by ``end_id``; a null or empty text is
    that id alone.  Every id lies in exactly one piece.  Repeated rows and ids
    are packed each, further columns are ignored, and an empty table gives an
    empty result.

    Texts are tokenised once, their small rows saved in the shared checkpoint
    folder and dealt evenly to packing tasks, each of which fits the histogram
    of its own share.  So no task grows with the corpus.
    """
    pieces = cut_lineage(remainders(docs, tokenizer_path, capacity, end_id, text))
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        placed = place_pieces(*(rows[c].to_pylist() for c in ("start", "length", "ids_crc32", "ids")), capacity)
        piece, start, length, crc, sequence, offset = np.array(placed, np.int64).T
        sequence += TaskContext.get().partitionId() << 40
        kept = rows.select(["doc_id", "doc_tokens"]).take(pa.array(piece))
        numbers = [pa.array(a) for a in (start, length, crc, sequence, offset)]
        doc_id, doc_tokens = kept.columns
        table = pa.table(
            [doc_id, *numbers[:3], doc_tokens, *numbers[3:]],
            names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
        )
        yield from table.to_batches(max_chunksize=10_000)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    dealt = pieces.repartition(tasks).sortWithinPartitions("ids_crc32", "doc_id", "start")
    return dealt.mapInArrow(pack, schema)
