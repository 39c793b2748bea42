"""Quality rules: plain limits on repetition and length, and the distance of a
text's character classes and common words from what its language usually shows.

Everything is built from Spark's own expressions, one pass over the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.runtime import cut_lineage

SEPARATORS = r"[\x20\x09-\x0D]+"
# The ten most common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that for was it "
    "der die und in den von zu das mit ist "
    "de la le et les des en un une que "
    "el que y a los se del las por con"
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.  Histograms are compared only when a text has
    enough characters or words to be told from chance.  Both distances are
    limited between ordinary prose (99% of it under 0.14 for characters and
    0.19 for words) and symbol junk or bare word lists."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_chars: int = 400
    max_class_distance: float = 0.26
    min_compared_words: int = 100
    max_word_distance: float = 0.22
    common_words: tuple[str, ...] = tuple(dict.fromkeys(COMMON_WORDS.split()))


RULES = QualityRules()


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text has at least twice.

    Windows are compared by a 64-bit hash.  Sorting them with their positions
    brings equal ones together in n log n steps.
    """

    def covered(windows: Column) -> Column:
        same = lambda w, other: F.coalesce(w["hash"] == other["hash"], F.lit(False))
        repeated = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
        starts = F.array_sort(F.transform(repeated, lambda w: w["at"]))
        gaps = lambda s: F.transform(s, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(s, i + 1) - at, F.lit(3))))
        return _let(starts, lambda s: F.aggregate(gaps(s), F.lit(0), lambda a, b: a + b))

    def windows(hashes: Column) -> Column:
        inner = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
        return F.transform(
            inner,
            lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("hash"), i.alias("at")),
        )

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _let(F.sort_array(_let(hashes, windows)), covered)


def text_features(docs: DataFrame, text: str = "text", rules: QualityRules = RULES) -> DataFrame:
    """Counts of every text: the plain rules' numbers, ``classes`` (characters
    that are upper case, digits, punctuation, white space, other) and
    ``common`` (how often each common word occurs, then all other words)."""
    body = F.coalesce(F.col(text), F.lit(""))
    without = lambda pattern: F.length(body) - F.length(F.regexp_replace(body, pattern, ""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    listed = F.filter(F.transform("words", F.lower), lambda w: w.isin(*rules.common_words))

    def occurrences(words: Column, word: str) -> Column:
        return F.size(F.filter(words, lambda w: w == word)).cast("double")

    def histogram(found: Column) -> Column:
        others = (F.size("words") - F.size(found)).cast("double")
        return F.array(*(occurrences(found, word) for word in rules.common_words), others)

    counted = docs.select(
        "doc_id",
        "lang",
        F.xxhash64(text).alias("text_hash"),
        F.length(body).cast("long").alias("chars"),
        F.array_remove(F.split(body, SEPARATORS), "").alias("words"),
        without(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        without("[A-Z]+").alias("upper"),
        without("[0-9]+").alias("digits"),
        without(r"[!-/:-@\[-`{-~]+").alias("marks"),
    )
    word_chars = F.length(F.array_join("words", "")).cast("long")
    spaces = F.col("chars") - word_chars
    other = word_chars - F.col("upper") - F.col("digits") - F.col("marks")
    return counted.select(
        "doc_id",
        "lang",
        "text_hash",
        "chars",
        F.size("words").cast("long").alias("n_words"),
        word_chars.alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform(F.array("upper", "digits", "marks", spaces, other), lambda n: n.cast("double")).alias("classes"),
        _let(listed, histogram).alias("common"),
    )


def divergence(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, between two histograms of counts."""

    def distance(p: Column, q: Column) -> Column:
        part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
        return F.sqrt(F.greatest(_total(F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)), F.lit(0.0)))

    share = lambda h: _let(_total(h), lambda n: F.transform(h, lambda x: x / F.greatest(n, F.lit(1.0))))
    return _let(share(counts), lambda p: _let(share(reference), lambda q: distance(p, q)))


def language_references(features: DataFrame, rules: QualityRules = RULES) -> DataFrame:
    """Summed histograms of all texts of each language."""
    sums = lambda name, n: F.array(*(F.sum(F.col(name)[i]) for i in range(n)))
    return features.groupBy("lang").agg(
        sums("classes", 5).alias("usual_classes"), sums("common", len(rules.common_words) + 1).alias("usual_common")
    )


def judge_documents(docs: DataFrame, text: str = "text", rules: QualityRules = RULES) -> DataFrame:
    """One row per document with its counts, ``class_distance`` and
    ``word_distance`` from its language (null below the minimum length),
    ``base_failed`` and ``kept``; ``text_hash`` tells documents that share an
    id apart.

    References come from all rows of a language; a null language is one of its
    own.  A null or empty text has no words and fails.  Repeated rows are
    judged each; an empty table gives an empty result.
    """
    features = cut_lineage(text_features(docs, text, rules))
    usual = language_references(features, rules).withColumnRenamed("lang", "usual_lang")
    joined = features.join(usual, F.col("lang").eqNullSafe(F.col("usual_lang")), "left")
    class_distance = F.when(F.col("chars") >= rules.min_chars, divergence(F.col("classes"), F.col("usual_classes")))
    word_distance = F.when(
        F.col("n_words") >= rules.min_compared_words, divergence(F.col("common"), F.col("usual_common"))
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col("n_words")
    )
    diverges = F.coalesce(F.col("class_distance") > rules.max_class_distance, F.lit(False)) | F.coalesce(
        F.col("word_distance") > rules.max_word_distance, F.lit(False)
    )
    return (
        joined.withColumns({"class_distance": class_distance, "word_distance": word_distance, "base_failed": base_failed})
        .withColumn("kept", ~F.col("base_failed") & ~diverges)
        .drop("usual_lang", "usual_classes", "usual_common", "classes", "common", "chars")
    )
