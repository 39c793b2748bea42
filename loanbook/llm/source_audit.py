"""How the sources of a corpus differ in their words.

Two passes over the texts count each source's use of the common terms of its
language.  The first counts in how many documents every term occurs and keeps
the terms of enough documents.  The second counts the kept terms per source.
For it, every language's terms go to all tasks as minimal perfect hashes, in
shards of bounded size: a hash gives each term a slot of its own, and the term
stored there tells whether a word is that term.  A task then adds to plain
arrays, one per source, in which each slot is a counter.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.runtime import cut_lineage

SCALE = 1_000_000_000  # probabilities are counted in billionths
PRIOR = 5
# Terms of one shard, and terms whose hashes are sent to all tasks at a time.
# The texts are read once more for every further AT_ONCE terms.
SHARD_TERMS, AT_ONCE = 1 << 17, 1 << 22
# Terms, and counters, that a task holds before it passes its counts on.
TERMS, COUNTERS = 1 << 19, 1 << 23
# Shares that a task holds when it compares sources.
SHARES = 1 << 16
# Bytes of UTF-8 text to terms: letters to lower case, other ASCII to spaces.
TO_TERMS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def terms(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII characters, A-Z in lower case."""
    return text.encode().translate(TO_TERMS).split()


class PerfectHash:
    """A minimal perfect hash of ``keys``, with the keys stored in its slots.

    In every round the keys left claim places in a bit array twice their
    number, and those alone in their place are done.  A key's slot is the rank
    of its bit.
    """

    def __init__(self, keys: list[bytes]):
        hashes = self._hashes(keys)
        slots = np.empty(len(keys), np.int64)
        left, self.rounds, taken = np.arange(len(keys)), [], 0
        while len(left):
            size = 2 * len(left) + 1
            places = self._places(hashes[left], len(self.rounds), size)
            alone = np.bincount(places, minlength=size) == 1
            ranks = taken + np.cumsum(alone) - alone
            done = alone[places]
            slots[left[done]] = ranks[places[done]]
            self.rounds.append((np.packbits(alone), size, taken))
            taken, left = taken + int(alone.sum()), left[~done]
        self.keys = pa.array(keys, pa.binary()).take(pa.array(np.argsort(slots)))
        self._ranks: list[np.ndarray] | None = None

    @staticmethod
    def _hashes(keys: list[bytes]) -> np.ndarray:
        """128 bits for every key, so that no two keys share them."""
        return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.uint64).reshape(-1, 2)

    @staticmethod
    def _places(hashes: np.ndarray, n: int, size: int) -> np.ndarray:
        """Places of the hashes in round ``n``."""
        mixed = hashes[:, 0] + np.uint64(n) * hashes[:, 1]
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ranks": None}

    def __len__(self) -> int:
        return len(self.keys)

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """The slot of every key, and -1 for keys that are not in the hash."""
        if self._ranks is None:  # unpacked once per worker
            self._ranks = []
            for bits, size, taken in self.rounds:
                alone = np.unpackbits(bits, count=size).astype(bool)
                self._ranks.append(np.where(alone, taken + np.cumsum(alone) - 1, -1))
        hashes, found = self._hashes(keys), np.full(len(keys), -1)
        left = np.arange(len(keys))
        for n, ranks in enumerate(self._ranks):
            found[left] = ranks[self._places(hashes[left], n, len(ranks))]
            left = left[found[left] < 0]
        if len(self.keys):
            stored = self.keys.take(pa.array(np.maximum(found, 0)))
            same = pc.equal(stored, pa.array(keys, pa.binary())).to_numpy(zero_copy_only=False)
            found[~same] = -1
        return found


def _texts(docs: DataFrame) -> DataFrame:
    """lang, source and text of every document, null as empty."""
    return docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """lang and term (bytes) of every term in ``min_docs`` or more documents of
    its language.  Tasks pass on counts, not words."""
    types = pa.schema([("lang", pa.string()), ("term", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in seen.items():
                columns = [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.binary())]
                table = pa.table([*columns, pa.array(found.values(), pa.int64())], schema=types)
                yield from table.to_batches(max_chunksize=100_000)
            seen.clear()

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                seen[lang].update(set(terms(text)))
            if sum(map(len, seen.values())) > TERMS:
                yield from rows()
        yield from rows()

    counted = _texts(docs).select("lang", "text").mapInArrow(count, "lang string, term binary, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def perfect_hashes(kept: DataFrame) -> DataFrame:
    """The kept terms of every language in shards of about SHARD_TERMS: lang,
    n_terms and the shard's ``hash``."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("n_shards"))
    sharded = kept.join(sizes, "lang").withColumn("shard", F.pmod(F.xxhash64("term"), "n_shards"))

    def build(key: tuple, shard: pa.Table) -> pa.Table:
        built = PerfectHash(shard["term"].to_pylist())
        return pa.table({"lang": [key[0].as_py()], "n_terms": [len(built)], "hash": [pickle.dumps(built)]})

    return sharded.groupBy("lang", "shard").applyInArrow(build, "lang string, n_terms long, hash binary")


def source_counts(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """How often each source of a language uses the terms of ``hashes``: lang,
    source, term and n, for n above 0."""
    spark = docs.sparkSession
    numbered = cut_lineage(hashes.withColumn("id", F.monotonically_increasing_id()))
    loads, room = [], 0
    for row in numbered.select("id", "n_terms").orderBy("id").collect():
        if row["n_terms"] > room:
            loads.append([])
            room = AT_ONCE
        loads[-1].append(row["id"])
        room -= row["n_terms"]
    counted = spark.createDataFrame([], "lang string, source string, term binary, n long")
    for ids in loads:
        sent = defaultdict(list)
        for row in numbered.where(F.col("id").isin(ids)).collect():
            sent[row["lang"]].append(bytes(row["hash"]))
        counted = counted.unionByName(_counted(docs, spark.sparkContext.broadcast(dict(sent))))
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))


def _counted(docs: DataFrame, sent: Broadcast[dict[str, list[bytes]]]) -> DataFrame:
    """One pass over the texts, with the hashes that were sent."""
    types = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = {lang: [pickle.loads(h) for h in shards] for lang, shards in sent.value.items()}
        counters: dict[tuple[str, str], list[np.ndarray]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), shards in counters.items():
                for shard, slots in zip(hashes[lang], shards, strict=True):
                    used = np.flatnonzero(slots)
                    names = [pa.array([name] * len(used), pa.string()) for name in (lang, source)]
                    table = pa.table([*names, shard.keys.take(pa.array(used)), pa.array(slots[used])], schema=types)
                    yield from table.to_batches(max_chunksize=100_000)
            counters.clear()

        for batch in batches:
            groups: dict[tuple[str, str], list[str]] = defaultdict(list)
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if lang in hashes:
                    groups[lang, source].append(text)
            for group, texts in groups.items():
                found = Counter(chain.from_iterable(map(terms, texts)))
                words, n = list(found), np.fromiter(found.values(), np.int64, len(found))
                if group not in counters:
                    counters[group] = [np.zeros(len(shard), np.int64) for shard in hashes[group[0]]]
                for shard, slots in zip(hashes[group[0]], counters[group], strict=True):
                    slot = shard.slots(words)
                    slots[slot[slot >= 0]] += n[slot >= 0]  # no two words share a slot
            if sum(len(s) for shards in counters.values() for s in shards) > COUNTERS:
                yield from rows()
        yield from rows()

    return _texts(docs).mapInArrow(count, "lang string, source string, term binary, n long")


def _share(n: str, total: str, n_terms: str) -> Column:
    """A term's smoothed share of a group's words in billionths, exact."""
    whole = f"1 + CAST({n} + {PRIOR} AS DECIMAL(27, 0)) * {SCALE}BD div ({total} + {PRIOR} * {n_terms})"
    return F.when(F.col(n_terms) > 0, F.expr(whole)).otherwise(0)


def divergent_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Per language and source, how far it is from the language's other sources
    (part ``pair``) and which terms it favours most (part ``term``): lang,
    source, part, item, value and rank.

    The common terms of a language are those in ``min_docs`` or more of its
    documents.  A group's share of a term is smoothed and counted in
    billionths.  A pair's value is the sum of the differences between both
    sources' shares over all common terms; a term's value is the source's share
    less the language's, for terms that the source uses above it, down to rank
    ``top``.  Equal values rank by item.

    Null lang, source and text count as empty.  Every source that occurs counts,
    even without terms; repeated rows count each, further columns are ignored,
    and an empty table gives an empty result.
    """
    kept = cut_lineage(common_terms(docs, min_docs))
    counts = cut_lineage(source_counts(docs, perfect_hashes(kept)))
    n_terms = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = _texts(docs).select("lang", "source").distinct()
    groups = groups.join(totals, ["lang", "source"], "left").join(n_terms, "lang", "left")
    groups = cut_lineage(groups.fillna(0, ["total", "n_terms"]))
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "n_terms"))
    return _pairs(groups, shares).unionByName(_favoured(groups, shares, top))


def _ranked(found: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.col("item").cast("binary"))
    ranked = found.withColumns({"part": F.lit(part), "rank": F.row_number().over(order)})
    return ranked.select("lang", "source", "part", "item", F.col("value").cast("long").alias("value"), "rank")


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The distance of every two sources of a language, summed up by blocks of
    terms that are small enough for a task to hold all sources' shares."""
    per_lang = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) * F.max("n_terms") / SHARES).alias("n_blocks"))
    per_lang = per_lang.withColumn("n_blocks", F.greatest("n_blocks", F.lit(1)))
    used = shares.join(per_lang, "lang").select(
        "lang", F.pmod(F.xxhash64("term"), "n_blocks").alias("block"), "source", "term", "share"
    )
    # A row without a term has the share of all terms that the source never uses.
    unused = groups.withColumn("n", F.lit(0)).join(per_lang, "lang").select(
        "lang",
        F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"),
        "source",
        F.lit(None).cast("binary").alias("term"),
        _share("n", "total", "n_terms").alias("share"),
    )

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("source", "ascending")])
        rest = rows.filter(pc.is_null(rows["term"]))
        rows = rows.filter(pc.is_valid(rows["term"]))
        sources = rest["source"].combine_chunks()
        terms = rows["term"].combine_chunks().dictionary_encode()
        table = np.repeat(rest["share"].to_numpy()[:, None], len(terms.dictionary), axis=1)
        table[pc.index_in(rows["source"], sources).to_numpy(), terms.indices.to_numpy()] = rows["share"].to_numpy()
        one, other = (i.ravel() for i in np.indices((len(sources), len(sources))))
        distances = np.array([np.abs(table - row).sum(axis=1) for row in table]).ravel()
        pairs = pa.table(
            {
                "lang": pa.array([key[0].as_py()] * len(one), pa.string()),
                "source": sources.take(pa.array(one)),
                "item": sources.take(pa.array(other)),
                "value": distances,
            }
        )
        return pairs.filter(pa.array(one != other))

    blocks = used.unionByName(unused).groupBy("lang", "block")
    summed = blocks.applyInArrow(compare, "lang string, source string, item string, value long")
    return _ranked(summed.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "pair")


def _favoured(groups: DataFrame, shares: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses more than its language does."""
    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    by_term = shares.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    beside = shares.join(by_term, ["lang", "term"]).join(whole, "lang")
    value = F.col("share") - _share("lang_n", "lang_total", "n_terms")
    favoured = beside.select("lang", "source", F.col("term").cast("string").alias("item"), value.alias("value"))
    return _ranked(favoured.where("value > 0"), "term").where(F.col("rank") <= top)
