"""Recurring lines against a plain version, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.llm.line_templates import RULES, drop_recurring_lines


def plain_rest(texts: dict[int, str], hashes: dict[str, int]) -> dict[int, str]:
    """Every text without its recurring lines; ``hashes`` orders the texts."""
    split = {t: t.split("\n") for t in set(texts.values())}
    words = lambda line: line.count(" ") + 1
    holders, leaves = defaultdict(set), defaultdict(set)
    for t, lines in split.items():
        for line in filter(str.strip, lines):
            holders[line].add(t)
            leaves[words(line), re.sub("[0-9]+", "0", " ".join(line.split(" ")[:3]))].add(line)
    template = {}
    for leaf, lines in leaves.items():
        seen = defaultdict(int)
        for line in lines:
            for place in enumerate(line.split(" ")):
                seen[place] += 1
        for line in lines:
            fields = tuple((p, w) if seen[p, w] >= RULES.same_lines else p for p, w in enumerate(line.split(" ")))
            kept = sum(isinstance(f, tuple) for f in fields)
            if RULES.constant_share * words(line) <= kept < words(line):
                template[line] = (leaf, fields, kept)
    sharing = defaultdict(set)
    for line, found in template.items():
        sharing[found] |= holders[line]
    first = lambda group: min(group, key=hashes.get)
    gone = defaultdict(set)
    pairs = defaultdict(set)
    for t, lines in split.items():
        own = [i for i, line in enumerate(lines) if len(holders[line]) > 1]
        for a, b in zip(own, own[1:]):
            if b - a <= 2:
                pairs[lines[a], lines[b]].add(t)
    for t, lines in split.items():
        own, run = [i for i, line in enumerate(lines) if len(holders[line]) > 1], []
        for a, b in zip(own, [*own[1:], None]):
            run.append(a)
            n = len(pairs[lines[a], lines[b]]) if b is not None and b - a <= 2 else 0
            if n < 2:
                least = min((len(pairs[lines[i], lines[j]]) for i, j in zip(run, run[1:])), default=0)
                if least * sum(words(lines[i]) for i in run) >= RULES.evidence:
                    gone[t] |= {i for i in run if first(holders[lines[i]]) != t}
                run = []
        for i, line in enumerate(lines):
            if (n := len(holders[line])) > 1 and n * words(line) >= RULES.evidence and first(holders[line]) != t:
                gone[t].add(i)
            if line in template:
                group = sharing[template[line]]
                if len(group) > 1 and len(group) * template[line][2] >= RULES.evidence and first(group) != t:
                    gone[t].add(i)
    return {i: "\n".join(line for n, line in enumerate(split[t]) if n not in gone[t]) for i, t in texts.items()}


def made_up_texts() -> dict[int, str]:
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("nrst") + str(rng.randrange(90))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = [prose(30), "", prose(25)]  # long enough only as a whole
    texts = []
    for i in range(160):
        lines = [prose(rng.randrange(1, 30)) for _ in range(rng.randrange(5))]
        if i % 3 == 0:
            lines.append(f"the request of client {rng.randrange(10**6)} took {rng.randrange(10**6)} seconds to answer today")
        if i % 2 == 0:
            lines += ["Share this", " ", "\t"]
        if i % 40 == 1:
            lines += passage
        texts.append("\n".join(rng.sample(lines, len(lines)) if i % 40 != 1 else lines))
    return dict(enumerate([*texts, texts[3], texts[1], "", "\n\n"]))


def test_equal_to_a_plain_version_however_rows_are_dealt(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([*texts.items(), (-1, None)], "doc_id long, text string")
    hashes = {r["text"]: r["h"] for r in docs.select("text", F.xxhash64("text").alias("h")).collect()}
    expected = plain_rest(texts, hashes) | {-1: None}
    assert sum(a != b for a, b in zip(texts.values(), expected.values())) > 80
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "4", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = drop_recurring_lines(docs.repartition(int(partitions))).collect()
            assert {r["doc_id"]: r["text"] for r in found} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("others", [0, 10_000])
def test_templates_survive_in_large_leaves(spark, others):
    rng = random.Random(2)
    noise = ["the request of " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(7)) for _ in range(others)]
    lines = [f"the request of client {n * 7919} took long to answer" for n in range(50)]
    df = drop_recurring_lines(spark.createDataFrame(list(enumerate(lines + noise)), "doc_id long, text string"))
    assert df.where("text <> ''").count() == others + 1
