"""A prefix trie of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node, and the empty one the root.
Sums over subtrees are rolled up by bands of depth.  A node adds its values to
its ancestors within its own band only, which gives each band root the sum of
its band.  The band roots form a trie of their own, a band's height shallower;
their totals are found in the same way and then handed to the ancestors in the
band above.  So a node is copied at most twice per band height, and the number
of rounds grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.runtime import cut_lineage

BAND = 8
# Ids of a node's conversations are written out in runs of this many.
RUN = 10_000
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _node(depth: Column | str, a: Column | str, b: Column | str) -> Column:
    return F.struct(F.col(depth).alias("depth"), F.col(a).alias("a"), F.col(b).alias("b"))


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and depth, from 0 on: conv_id, depth, ``node``
    and ``parent`` (keys that equal prefixes share), n_bytes of the last text,
    and whether the conversation ends there.

    A key is the depth with two 64-bit checksums, each the exclusive or over
    hashes of the turns with their places, so it grows with the conversation
    without holding it.
    """
    ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    top = ids.select("conv_id", F.lit(True).alias("top"), *[F.lit(None).alias(c) for c in ("turn", "role", "text")])
    given = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.lit(False).alias("top"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.desc("top"), F.asc_nulls_first("turn"), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = top.unionByName(given).withColumn("depth", F.row_number().over(in_order) - 1)
    hashed = placed.select(
        "*",
        *[
            F.when(F.col("top"), F.lit(0)).otherwise(F.xxhash64(F.lit(n), "depth", "role", "text")).alias(f"h{n}")
            for n in (1, 2)
        ],
    )
    summed = hashed.select("*", *[F.bit_xor(f"h{n}").over(so_far).alias(f"x{n}") for n in (1, 2)])
    before = [F.col(f"x{n}").bitwiseXOR(F.col(f"h{n}")).alias(f"p{n}") for n in (1, 2)]
    return summed.select(
        "*", *before, (F.col("depth") - 1).alias("above"), F.lead("depth").over(in_order).isNull().alias("ends")
    ).select(
        "conv_id",
        "depth",
        _node("depth", "x1", "x2").alias("node"),
        F.when(~F.col("top"), _node("above", "p1", "p2")).alias("parent"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "ends",
    )


def _subtree_sums(paths: DataFrame, own: DataFrame, sums: list[str], stride: int, deepest: int, band: int) -> DataFrame:
    """Sums of ``own`` (node and ``sums``) over each node's subtree.

    ``paths`` has the nodes of every conversation at depths that ``stride``
    divides, and ``own`` those nodes once.
    """
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(-band, Window.currentRow)
    lines = paths.select("node", F.collect_list("node").over(above).alias("line"))
    # The nodes from a band's root down to the node itself; for a band's root
    # also, as ``upper``, those of the band above it.
    height = stride * band
    of_node = lines.groupBy("node").agg(F.any_value("line").alias("line"))
    placed = cut_lineage(own.join(of_node, "node"))
    root_depth = F.col("node.depth") - F.col("node.depth") % height
    in_band = F.filter("line", lambda n: n["depth"] >= root_depth)
    partial = placed.select(F.explode(in_band).alias("node"), *sums)
    partial = partial.groupBy("node").agg(*[F.sum(c).alias(c) for c in sums])
    if deepest < height:
        return partial
    partial = cut_lineage(partial)
    at_root = F.col("node.depth") % height == 0
    totals = _subtree_sums(paths.where(at_root), partial.where(at_root), sums, height, deepest, band)
    upper = F.filter("line", lambda n: n["depth"] < F.col("node.depth"))
    handed = totals.join(placed.select("node", upper.alias("upper")), "node").select(F.explode("upper").alias("node"), *sums)
    # A band root's own total replaces its partial sum; what it hands up adds to others.
    complete = totals.select("node", *sums).unionByName(partial.where(~at_root))
    below_roots = handed.where(~at_root)
    return complete.unionByName(below_roots).groupBy("node").agg(*[F.sum(c).alias(c) for c in sums])


def _written_ends(paths: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending
    and joined by commas.

    A node may end a large share of all conversations.  Its ids are therefore
    sorted and written out by many tasks, in runs, and only the short list of
    runs is read in order by one.
    """
    ends = paths.where("ends").select("node.*", "conv_id")
    key = ["depth", "a", "b"]
    in_order = ends.repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def run() -> pa.RecordBatch:
            row = [*node, ids[0], ",".join(map(str, ids))]
            return pa.RecordBatch.from_pylist([dict(zip([*key, "first", "ids"], row, strict=True))], schema=types)

        for batch in batches:
            for *this, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and (this != node or len(ids) == RUN):
                    yield run()
                    ids = []
                node = this
                ids.append(conv_id)
        if ids:
            yield run()

    types = pa.schema(
        [("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]
    )
    runs = in_order.mapInArrow(write, "depth int, a long, b long, first long, ids string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        out = pa.schema([*list(types)[:3], ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for *this, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if this == node:
                    state.update(b",")
                else:
                    if node:
                        done.append([*node, state.hexdigest()])
                    node, state = this, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, row, strict=True)) for row in done], schema=out)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(out.names, [*node, state.hexdigest()], strict=True))], schema=out)

    joined = runs.repartition(*key).sortWithinPartitions(*key, "first")
    digests = joined.mapInArrow(digest, "depth int, a long, b long, ends_sha256 string")
    return digests.select(_node("depth", "a", "b").alias("node"), "ends_sha256")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """The trie of all conversations, one row per node:

    - conv_id, the smallest member (a conversation that starts with the node),
      and depth, which name the node; parent_conv_id, the same for its parent;
    - n_convs, its members, n_children, and n_leaves, the childless nodes of
      its subtree, itself included;
    - saved_tokens: bytes of text that need not be computed again where members
      share them, summed over its subtree;
    - ends_sha256: the digest of the ids of members that end there.

    ``turns`` has conv_id, turn, role and text; turns are ordered by turn, null
    first, then by role and text, and repeated rows are turns of their own.
    Null roles and texts count as empty.  ``conversations`` (conv_id) may name
    further conversations, which have no turns.  Rows without conv_id belong to
    no conversation and are left out, other columns are ignored, and without
    conversations there are no nodes.
    """
    everyone = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    paths = cut_lineage(prefixes(turns, everyone))
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.any_value("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"),
        F.any_value("n_bytes").alias("n_bytes"),
    )
    nodes = cut_lineage(nodes)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node"))
    nodes = nodes.join(children.agg(F.count(F.lit(1)).alias("n_children")), "node", "left").fillna(0, "n_children")
    own = nodes.select(
        "node",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens"),
    )
    sums = _subtree_sums(paths, own, ["n_leaves", "saved_tokens"], 1, deepest, band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(sums, "node").join(_written_ends(paths), "node", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id",
        F.col("node.depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
