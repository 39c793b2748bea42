"""The conversation trie against a plain version.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from loanbook.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].encode()) if node else 0
    rows = []
    for node, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        counts = (len(inside), children[node], leaves[node], saved[node])
        rows.append((min(inside), len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def found(trie) -> list[tuple]:
    return sorted((tuple(r) for r in trie.collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("band", [2, 3, 8])
def test_trie_of_deep_and_shallow_conversations(spark, band, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RUN", 3)
    rng = random.Random(band)
    conversations = {}
    for conv_id in range(120):
        start = conversations[rng.randrange(conv_id)] if conv_id else []
        own = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "ok", "né"])) for _ in range(rng.randrange(6))]
        conversations[conv_id] = (start[: rng.randrange(len(start) + 1)] if rng.random() < 0.9 else start) + own
    conversations[500] = [("user", "ok")] * 40
    rows = [(c, n, *turn, "x", "y") for c, turns in conversations.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, band)) == plain_trie(conversations)


def test_nulls_repeats_and_missing_ids(spark):
    rows = [
        (1, None, "user", None, None, None),
        (1, 5, None, "b", None, None),
        (1, 5, None, "b", None, None),
        (2, -3, "user", "", None, None),
        (None, 1, "user", "lost", None, None),
    ]
    expected = plain_trie({1: [("user", ""), ("", "b"), ("", "b")], 2: [("user", "")]})
    assert found(prefix_trie.conversation_trie(spark.createDataFrame(rows, SCHEMA))) == expected


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
