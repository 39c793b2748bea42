"""Token counts by byte-pair merging, without producing token ids.

Each piece of text starts as one symbol per byte, held in a linked list.  A
heap yields the adjacent pair whose merge ranks lowest; merging it joins two
list nodes.  When no listed pair is left, the number of tokens is the number
of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.bpe import PIECE, byte_names, chunks

_PIECE = regex.compile(PIECE)


class ChunkCache(dict):
    """Maps a chunk of text to its token count, computed on first use.

    At most ``max_entries`` results are kept, which bounds a worker's memory;
    later chunks are counted each time they occur.
    """

    def __init__(self, count, max_entries: int):
        super().__init__()
        self.count = count
        self.max_entries = max_entries

    def __missing__(self, chunk: str) -> int:
        value = self.count(chunk)
        if len(self) < self.max_entries and len(chunk) <= 64:
            self[chunk] = value
        return value


class MergeCounter:
    """Counts the tokens of texts under the merges of a tokenizer file."""

    def __init__(self, tokenizer_json: str, cache_entries: int = 1_000_000):
        spec = json.loads(tokenizer_json)
        names = byte_names()
        symbols: dict[str, int] = dict(names)
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merged = symbols.setdefault(left + right, len(symbols))
            self.pairs[symbols[left], symbols[right]] = rank, merged
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.cache = ChunkCache(self._chunk, cache_entries)

    def count(self, text: str | None) -> int:
        """Number of tokens of a whole text; none for a null or empty one."""
        return sum(map(self.cache.__getitem__, chunks(text))) if text else 0

    def _chunk(self, chunk: str) -> int:
        if self.special is None or not self.special.search(chunk):
            return sum(self.merged_length(p.encode("utf-8", "surrogatepass")) for p in _PIECE.findall(chunk))
        total, at = 0, 0
        for m in self.special.finditer(chunk):  # each special string is one token
            total += 1 + sum(self.merged_length(p.encode()) for p in _PIECE.findall(chunk[at : m.start()]))
            at = m.end()
        return total + sum(self.merged_length(p.encode()) for p in _PIECE.findall(chunk[at:]))

    def merged_length(self, piece: bytes) -> int:
        """Symbols left of one piece when no listed pair is adjacent."""
        n = len(piece)
        pairs, symbol = self.pairs, list(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # rank * n + position orders pairs by rank, then from the left
        heap = [pairs[p][0] * n + i for i, p in enumerate(zip(symbol, symbol[1:])) if p in pairs]
        heapq.heapify(heap)
        merges = 0
        while heap:
            rank, i = divmod(heapq.heappop(heap), n)
            j = after[i]
            if j >= n or symbol[i] < 0:
                continue
            found = pairs.get((symbol[i], symbol[j]))
            if found is None or found[0] != rank:
                continue  # one side has merged with another symbol meanwhile
            merges += 1
            symbol[i], symbol[j] = found[1], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (right := pairs.get((symbol[i], symbol[k]))) is not None:
                    heapq.heappush(heap, right[0] * n + i)
            if (h := before[i]) >= 0 and (left := pairs.get((symbol[h], symbol[i]))) is not None:
                heapq.heappush(heap, left[0] * n + h)
        return n - merges


_worker: dict[int, MergeCounter] = {}


def _counter(tokenizer_json: str) -> MergeCounter:
    """The counter of this Python worker, which keeps its cache over tasks."""
    key = hash(tokenizer_json)
    if key not in _worker:
        _worker.clear()
        _worker[key] = MergeCounter(tokenizer_json)
    return _worker[key]


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Adds ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) to every row of ``docs``; columns of these names are replaced.

    A null text counts as empty: 0 bytes, 0 tokens.  Repeated rows are counted
    each, and an empty table stays empty.  ``tokenizer_path`` is a file the
    session's driver can open; its content travels with the job.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def n_tokens(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(spec.value)
        for batch in texts:
            yield batch.map(counter.count).astype("int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": n_tokens(whole)}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
