"""Finding secrets in texts: known forms, and strings that look random.

Known forms are assignments to telling names, access keys and long hexadecimal
numbers.  Other long strings are read in the encoding that their characters
suggest and go through a battery of tests: is the alphabet used evenly, do high
and low symbols alternate as chance has it, are neighbours uncorrelated.  What
passes must also be unlike ordinary text of its length, with the share of false
finds controlled among strings of similar length.

Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.runtime import cut_lineage

# Kind: pattern, group whose length counts, least length.
KNOWN_FORMS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = [*KNOWN_FORMS, "random"]
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
# Encoding: pattern of the whole string, its symbols in order, and how often two
# characters of ordinary text written in these symbols are equal.
ENCODINGS = {
    "hex": (r"^(?=.*[0-9])(?=.*[A-Fa-f])([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef", 0.15),
    "base32": (r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 0.08),
    "base36": (r"^(?=.*[0-9])(?=.*[A-Za-z])([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz", 0.07),
    "base64": (
        r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        0.065,
    ),
}
_SPAN = "array<struct<start: int, kind: int, stop: int>>"
_BINS_PER_DECADE, _MAX_BIN = 10, 150


@dataclass(frozen=True)
class RandomnessRules:
    """Each test rejects randomness beyond ``max_deviation`` standard
    deviations; ``false_share`` is the accepted share of false finds."""

    max_deviation: float = 3.3
    false_share: float = 0.01


RULES = RandomnessRules()


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _running_sums(numbers: Column) -> Column:
    """Sums up to and including each element, by doubling steps."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1.0)).cast("int"))
    add = lambda sums, k: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))
    )
    return F.aggregate(steps, numbers, add)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost non-overlapping matches: start, stop (in code points) and
    ``part``, the text of ``group``."""
    found = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))
    lengths = lambda parts: F.transform(parts, lambda p: F.length(p))
    between = lengths(F.split(text, pattern, -1))
    steps = F.zip_with(between, lengths(found(0)), lambda gap, own: gap + F.coalesce(own, F.lit(0)))

    def placed(stops: Column) -> Column:
        return F.zip_with(
            found(0),
            F.zip_with(found(group), stops, lambda part, stop: F.struct(part.alias("part"), stop.alias("stop"))),
            lambda own, x: F.struct((x["stop"] - F.length(own)).alias("start"), x["stop"].alias("stop"), x["part"].alias("part")),
        )

    placed_all = F.filter(_let(_running_sums(steps), placed), lambda m: m["part"].isNotNull())
    return F.when(text.rlike(pattern), placed_all)


def _known(text: Column, kind: str) -> Column:
    pattern, group, least = KNOWN_FORMS[kind]
    long_enough = F.filter(_matches(text, pattern, group), lambda m: F.length(m["part"]) >= least)
    number = F.lit(KINDS.index(kind))
    span = lambda m: F.struct(m["start"].alias("start"), number.alias("kind"), m["stop"].alias("stop"))
    return F.coalesce(F.transform(long_enough, span), F.array().cast(_SPAN))


def _tests(values: Column, n: Column, size: int, collisions: float, rules: RandomnessRules) -> Column:
    """The chance that ordinary text of ``n`` symbols uses its alphabet as
    evenly as these ``values`` do; null if a test rejects randomness."""
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    pairs = F.zip_with(F.slice(values, 1, n - 1), F.slice(values, 2, n - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    counts = F.transform(F.array_distinct(values), lambda v: F.size(F.filter(values, lambda x: x == v)))
    chi2 = total(F.transform(counts, lambda c: c * c * size / n)) - n
    evenness = (chi2 - (size - 1)) / F.sqrt(2.0 * (size - 1) * (n - 1) / n)
    half = size / 2
    high = total(F.transform(values, lambda v: (v >= half).cast("double")))
    turns = total(F.transform(pairs, lambda p: ((p["a"] >= half) != (p["b"] >= half)).cast("double")))
    mixed = 2 * high * (n - high) / n
    runs = (turns - mixed) / F.sqrt(F.greatest(mixed * (mixed - 1) / (n - 1), F.lit(1e-9)))
    mean = (size - 1) / 2
    serial = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean))) / (
        (size * size - 1) / 12 * F.sqrt(n - 1.0)
    )
    excess = n * (size * collisions - 1)
    z = (chi2 - (size - 1) - excess) / F.sqrt(2 * (size - 1) + 4 * excess)
    tail = 1 / (1 + F.exp(-1.5976 * z - 0.070566 * z * z * z))  # of the normal distribution
    passed = (evenness < rules.max_deviation) & (F.abs(runs) < rules.max_deviation) & (F.abs(serial) < rules.max_deviation)
    return F.when(passed, tail)


def _text_chance(part: Column, rules: RandomnessRules) -> Column:
    """``_tests`` in the first encoding that fits; 1 if randomness is rejected
    and null without a fitting encoding."""
    result = F.lit(None).cast("double")
    for name, (pattern, symbols, collisions) in reversed(ENCODINGS.items()):
        read = F.translate(part, "-_", "+/") if name == "base64" else F.lower(part)
        values = F.transform(F.split(read, ""), lambda c: F.instr(F.lit(symbols), c) - 1)
        chance = _let(values, lambda v: _tests(v, F.size(v), len(symbols), collisions, rules))
        result = F.when(part.rlike(pattern), F.coalesce(chance, F.lit(1.0))).otherwise(result)
    return result


def _candidates(text: Column, rules: RandomnessRules) -> Column:
    tested = F.transform(
        _matches(text, CANDIDATE),
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(KINDS.index("random")).alias("kind"),
            m["stop"].alias("stop"),
            F.least(F.floor(F.log2((m["stop"] - m["start"]).cast("double"))), F.lit(10)).cast("int").alias("band"),
            _text_chance(m["part"], rules).alias("chance"),
        ),
    )
    return F.filter(tested, lambda c: c["chance"].isNotNull())


def _limits(scanned: DataFrame, false_share: float) -> dict[int, float]:
    """For each band of lengths the largest chance at which, by the rule of
    Benjamini and Hochberg, the share of false finds stays in bounds.  Chances
    are counted in a fixed number of bins, each taken at its upper end."""
    bins = F.least(F.floor(-F.log10(F.greatest("c.chance", F.lit(1e-300))) * _BINS_PER_DECADE), F.lit(_MAX_BIN))
    counts = scanned.select(F.explode("candidates").alias("c")).groupBy("c.band", bins.alias("bin")).count().collect()
    limits: dict[int, float] = {}
    for band in {row["band"] for row in counts}:
        own = sorted(((row["bin"], row["count"]) for row in counts if row["band"] == band), reverse=True)
        everything, found = sum(n for _, n in own), 0
        for at, n in own:
            found += n
            chance = 10 ** (-at / _BINS_PER_DECADE)
            if chance * everything <= false_share * found:
                limits[band] = chance
    return limits


def find_secrets(docs: DataFrame, text: str = "text", rules: RandomnessRules = RULES) -> DataFrame:
    """One row per document: doc_id, ``known`` (spans of the known forms) and
    ``spans`` (these and the random strings outside assignments and other known
    forms).  A span has start, kind (its place in ``KINDS``) and stop, counted
    in code points, the stop exclusive; spans are sorted by start, then kind.

    A null or empty text has no spans.  Repeated rows are scanned each; an
    empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    scanned = docs.select(
        "doc_id",
        F.array_sort(F.concat(*(_known(body, kind) for kind in KNOWN_FORMS))).alias("known"),
        F.coalesce(_candidates(body, rules), F.array()).alias("candidates"),
    )
    scanned = cut_lineage(scanned)
    limits = _limits(scanned, rules.false_share)

    def accepted(c: Column) -> Column:
        unlikely = F.lit(False)
        for band, chance in limits.items():
            unlikely = unlikely | ((c["band"] == band) & (c["chance"] <= chance))
        return unlikely & ~F.exists("known", lambda k: (k["start"] < c["stop"]) & (c["start"] < k["stop"]))

    added = F.transform(
        F.filter("candidates", accepted),
        lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["stop"].alias("stop")),
    )
    return scanned.select("doc_id", "known", F.array_sort(F.concat("known", added)).alias("spans"))


def written_spans(spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")
