"""Plain versions of the corpus operators, one text at a time, to test against."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from xxhash import xxh64_intdigest

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SEPARATED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality_counts(text: str | None) -> tuple:
    text = text or ""
    words = SEPARATED.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if SEPARATED.search(line):
            dup += line in seen
            seen.add(line)
    n = len(words)
    failed = n < 50 or 100 * len(repeated) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def benchmark_hits(docs: dict, items: list[tuple]) -> dict:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: pattern.findall((t or "").translate(UPPER))
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    result = {}
    for doc, text in docs.items():
        w = words(text)
        hit, found = set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if (own := windows.get(tuple(w[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= own
        result[doc] = len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)
    return result


def fingerprint(text: str | None) -> int:
    words = SEPARATED.findall((text or "").translate(UPPER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def near_groups(docs: dict) -> dict:
    prints = {d: fingerprint(t) for d, t in docs.items()}
    root = {p: p for p in prints.values()}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    distinct = sorted(root)
    for i, a in enumerate(distinct):
        for b in distinct[i + 1 :]:
            if (a ^ b).bit_count() <= 2:
                root[top(a)] = top(b)
    first: dict[int, int] = {}
    for d in sorted(docs):
        first.setdefault(top(prints[d]), d)
    return {d: (f"{p:016x}", first[top(p)]) for d, p in prints.items()}


def known_secrets(text: str | None) -> list[tuple[int, int, int]]:
    forms = [
        (r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        (r"AKIA[A-Z0-9]+", 0, 16),
        (r"[0-9a-f]+", 0, 32),
    ]
    return sorted(
        (m.start(), kind, m.end())
        for kind, (pattern, group, least) in enumerate(forms)
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    )


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)


def word_scores(docs: dict) -> dict:
    """n_tokens, n_known, train_tokens and base score of each document."""
    held = {d: zlib.crc32(str(d).encode()) % 10 == 0 for d in docs}
    tokens = {d: [*SEPARATED.findall((t or "").translate(UPPER)), None] for d, t in docs.items()}
    counts = Counter(w for d, ws in tokens.items() if not held[d] for w in ws)
    n = counts.total()
    share = n + 0.1 * (len(counts) + 1)
    return {
        d: (held[d], len(ws), sum(counts[w] > 0 for w in ws), n, sum(math.log10((counts[w] + 0.1) / share) for w in ws))
        for d, ws in tokens.items()
    }


def judged_by_rules(url: str | None) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
        host = host.translate(UPPER)
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    fits = []
    for rule in rules:
        name, start = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)
