"""Packing tokenised documents into training sequences of fixed capacity.

Documents are cut into pieces of at most one sequence.  Pieces then arrive one
by one at a packer that keeps a bounded number of sequences open, puts each
piece where it leaves the least room, and closes the fullest sequence when it
needs a new one and none may stay open.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm.bpe import fast_encoding
from loanbook.runtime import cut_lineage

ID_BYTES = 4


class TokenIds:
    """Token ids of texts, by the vocabulary of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.spec, self.fast = tokenizer_json, fast_encoding(tokenizer_json)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.spec)

    def encode(self, text: str) -> bytes:
        try:
            ids = self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern, a million characters or so
            ids = np.array(self.library.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()


@cache
def _token_ids(tokenizer_json: str) -> TokenIds:
    """This Python worker's encoding, built once for all its tasks."""
    return TokenIds(tokenizer_json)


class BestFitPacker:
    """Online best-fit over a bounded number of open sequences.

    Open sequences are listed by their free space; the bits of one integer
    mark the free spaces that occur, so the tightest fit and the fullest
    sequence are each a lowest set bit.
    """

    def __init__(self, capacity: int, open_bins: int, first_id: int = 0):
        self.capacity, self.open_bins, self.next_id = capacity, open_bins, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.marks = 0
        self.n_open = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of 1 to ``capacity`` tokens."""
        if fits := self.marks >> length:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open == self.open_bins:
                self._take((self.marks & -self.marks).bit_length() - 1)
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        if left := free - length:
            self.by_free[left].append(sequence)
            self.marks |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.marks ^= 1 << free
        self.n_open -= 1
        return sequence


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, text: str = "text", with_ids: bool = False
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32 and, on
    request, the little-endian 32-bit ``ids``.

    A document is its token ids followed by ``end_id``.  Longer ones than
    ``capacity`` are cut into full pieces, with the remainder in front.  A null
    or empty text is a single piece holding the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(ID_BYTES, "little")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _token_ids(spec.value)
        for batch in batches:
            rows: list[tuple] = []
            for row, value in enumerate(batch.column(1)):
                body = value.as_py()
                ids = encoding.encode(body or "") + end
                total = len(ids) // ID_BYTES
                start, length = 0, (total - 1) % capacity + 1
                piece = 0
                while start < total:
                    part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rows.append((row, piece, start, length, zlib.crc32(part), *([part] if with_ids else [])))
                    start, length, piece = start + length, capacity, piece + 1
            if rows:
                row, piece, *rest = zip(*rows, strict=True)
                types = [pa.int64(), pa.int64(), pa.int64(), *([pa.binary()] if with_ids else [])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, rest, types)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])],
                )

    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", F.col(text).alias("text")).mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    open_bins: int = 4096,
    pieces_per_task: int = 50_000,
    end_id: int = 0,
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Places every piece of ``token_pieces`` in a sequence: its columns, then
    ``sequence_id`` and ``offset``.  Sequences have no gaps and hold at most
    ``capacity`` tokens.

    Texts are tokenised once; the pieces are saved in the shared checkpoint
    folder and dealt evenly to packing tasks of up to ``pieces_per_task``
    pieces, so no task grows with the corpus.  A packer's memory depends on
    ``open_bins`` alone.  Pieces come in waves of about ``open_bins``, chosen by checksum and
    longest first, so that short pieces fill what long ones leave and a task
    that runs again packs alike.  Repeated rows are packed each; an empty table
    gives an empty result.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer_path, capacity, end_id, text, with_ids))
    n_pieces = pieces.count()
    tasks = max(1, -(-n_pieces // pieces_per_task))
    waves = max(1, n_pieces // (tasks * open_bins))
    names = [*pieces.columns, "sequence_id", "offset"]
    at_length = names.index("length")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins, first_id=TaskContext.get().partitionId() << 40)
        for batch in batches:
            placed = [packer.place(n) for n in batch.column(at_length).to_pylist()]
            sequence, offset = zip(*placed, strict=True) if placed else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())],
                names=names,
            )

    schema = ", ".join(f"{n} {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    order = (F.col("ids_crc32") % waves, F.desc("length"), "ids_crc32", "doc_id", "piece")
    dealt = pieces.repartition(tasks).sortWithinPartitions(*order)
    return dealt.mapInArrow(pack, schema)
