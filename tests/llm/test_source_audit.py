"""The source audit against a plain version.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from loanbook.llm import source_audit
from loanbook.llm.source_audit import PerfectHash, divergent_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "lang string, source string, text string, term string, share string"


def plain_audit(docs: list[tuple], min_docs: int, top: int) -> list[tuple]:
    in_docs, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [tuple(v or "" for v in d[:3]) for d in docs]:
        words = TERM.findall(text.translate(LOWER))
        in_docs[lang].update(set(words))
        used[lang, source].update(words)
    rows = []
    for lang, counts in in_docs.items():
        kept = [t for t, n in counts.items() if n >= min_docs]

        def shares(own: Counter) -> dict:
            total = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // total for t in kept}

        sources = [s for a, s in used if a == lang]
        whole = shares(sum((used[lang, s] for s in sources), Counter()))
        own = {s: shares(used[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if used[lang, s][t] and own[s][t] > whole[t]]
            for part, found, last in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:last]
                rows += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


def made_up_docs() -> list[tuple]:
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Été", "zu", "A", "bé", "qu") for b in ("x", "Y", "ß", "na", "")]
    docs = [
        (lang, source, "_".join(rng.choices(words, range(1, 26) if source == "web" else None, k=rng.randrange(40))))
        for lang in ("en", "fr", None)
        for source in ("web", "web", "books", None, "é")
        for _ in range(12)
    ]
    docs += [("en", "silent", None), ("de", "few", "words here"), ("de", "", "42 !"), ("xx", "alone", "")]
    return [(*d, "clash", "clash") for d in docs + docs[:5]]


def test_audit_equals_a_plain_version(spark):
    docs = made_up_docs()
    found = divergent_sources(spark.createDataFrame(docs, SCHEMA), min_docs=9, top=4)
    assert sorted(map(tuple, found.collect())) == plain_audit(docs, 9, 4)


def test_terms_may_need_many_shards_and_passes(spark, monkeypatch):
    for name, value in (("SHARD_TERMS", 3), ("AT_ONCE", 7), ("SHARES", 10)):
        monkeypatch.setattr(source_audit, name, value)
    docs = made_up_docs()
    found = divergent_sources(spark.createDataFrame(docs, SCHEMA), min_docs=5, top=50)
    assert sorted(map(tuple, found.collect())) == plain_audit(docs, 5, 50)


def test_no_documents(spark):
    assert divergent_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_perfect_hash_gives_every_key_a_slot_and_knows_others():
    keys = [f"{i:x}".encode() for i in range(5000)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    assert (table.slots([k + b"-" for k in keys]) == -1).all()
    assert PerfectHash([]).slots([b"a"]).tolist() == [-1]
