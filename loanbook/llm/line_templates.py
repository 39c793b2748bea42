"""Dropping lines that recur across documents, by a tree of line templates.

The tree has a fixed depth: a line goes to the leaf of its word count and its
leading words, numbers masked.  Within a leaf, words that few lines have at
their place are variable fields, which the line's template replaces by a
wildcard.  A template found in enough documents is boilerplate, and so is a
passage of lines that documents share: one text keeps them, all others lose
them.

Everything is counted over the whole corpus, so results depend neither on how
rows are dealt to tasks nor on how many lines share a leaf.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanbook.runtime import cut_lineage

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateRules:
    """A line, template or passage recurs if its constant words times its
    documents reach ``evidence``: long passages from the second document on,
    short phrases only where they are common.  A word is constant at its place
    if ``same_lines`` different lines of the leaf have it there.  A line
    generalises only if ``constant_share`` of its words are constant.
    """

    evidence: int = 100
    constant_share: float = 0.6
    same_lines: int = 5


RULES = TemplateRules()


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """One row per line that is not blank: ``source`` (hash of the whole text,
    so that exact copies count as one document), ``at``, ``line``, its hash
    ``template``, its number of ``words`` and its ``leaf``."""
    lines = docs.select(F.xxhash64(text).alias("source"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    words = F.length("line") - F.length(F.replace("line", F.lit(" "))) + 1
    leading = F.regexp_replace(F.substring_index("line", " ", 3), "[0-9]+", "0")
    return lines.where(F.trim("line") != "").select(
        "source",
        "at",
        "line",
        F.xxhash64("line").alias("template"),
        words.alias("words"),
        F.xxhash64(words, leading).alias("leaf"),
    )


def _shared(found: DataFrame) -> DataFrame:
    """Templates of two or more texts: ``n`` texts, and the ``keeper``, which is
    one of them."""
    texts = found.groupBy("template", "source").agg(F.max("words").alias("words"))
    counted = texts.groupBy("template").agg(
        F.min("source").alias("keeper"), F.count(F.lit(1)).alias("n"), F.max("words").alias("words")
    )
    return counted.where("n > 1")


def _generalised(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """The lines that have variable fields, with their wider template and its
    constant words: source, at, template and words."""
    different = lines.select("leaf", "template").distinct().groupBy("leaf").count()
    busy = different.where(F.col("count") >= rules.same_lines).select("leaf")
    busy_lines = cut_lineage(lines.join(busy, "leaf", "left_semi"))
    places = busy_lines.dropDuplicates(["leaf", "template"]).select(
        "leaf", "template", "words", F.posexplode(F.split("line", " ")).alias("place", "word")
    )
    constant = places.groupBy("leaf", "place", "word").count().where(F.col("count") >= rules.same_lines)
    kept = F.col("count").isNotNull()
    field = F.xxhash64("place", F.when(kept, F.col("word")).otherwise(WILDCARD))
    general = places.join(constant, ["leaf", "place", "word"], "left").groupBy("leaf", "template", "words").agg(
        F.bit_xor(field).alias("fields"), F.count_if(kept).alias("kept")
    )
    general = general.where((F.col("kept") < F.col("words")) & (F.col("kept") >= rules.constant_share * F.col("words")))
    wider = general.select("leaf", "template", F.xxhash64("leaf", "fields").alias("wider"), "kept")
    return busy_lines.join(wider, ["leaf", "template"]).select(
        "source", "at", F.col("wider").alias("template"), F.col("kept").cast("int").alias("words")
    )


def _in_passages(repeated: DataFrame, rules: TemplateRules) -> DataFrame:
    """Lines of passages that several texts share line by line, where only the
    passage as a whole is long enough to count: source, at and template.

    ``repeated`` has the lines that occur in several texts.  Blank lines within
    a passage are passed over.
    """
    in_text = Window.partitionBy("source").orderBy("at")
    near = F.lead("at").over(in_text) - F.col("at") <= 2
    pairs = repeated.withColumn("pair", F.when(near, F.xxhash64("template", F.lead("template").over(in_text))))
    pairs = cut_lineage(pairs)
    texts = pairs.where("pair is not null").select("pair", "source").distinct().groupBy("pair").agg(
        F.count(F.lit(1)).alias("sharing")
    )
    joined = pairs.join(texts.where("sharing > 1"), "pair", "left")
    starts = F.lag("sharing").over(in_text).isNull().cast("int")
    runs = joined.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_text))
    whole = Window.partitionBy("source", "run")
    evidence = F.sum("words").over(whole) * F.min("sharing").over(whole)
    return runs.withColumn("evidence", evidence).where(F.col("evidence") >= rules.evidence).select("source", "at", "template")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def rest(text: str, at) -> str:
        gone = set(at.tolist())
        return "\n".join([line for i, line in enumerate(text.split("\n")) if i not in gone])

    return pd.Series([None if t is None else rest(t, at) for t, at in zip(texts, dropped)], dtype=object)


def drop_recurring_lines(docs: DataFrame, text: str = "text", rules: TemplateRules = RULES) -> DataFrame:
    """``docs`` without the lines that recur across documents, by themselves, by
    their template or in a shared passage, and with ``n_dropped_lines``; a
    column of that name is replaced.

    Of the texts that share a line or template one keeps it, and so do the exact
    copies of that text.  Other lines keep their order and their text.  A text
    of which every line recurs becomes empty; null texts stay null, repeated
    rows are treated alike, and an empty table stays empty.
    """
    lines = _lines(docs, text)
    exact = cut_lineage(_shared(lines))
    repeated = cut_lineage(lines.select("source", "at", "template", "words").join(exact.select("template", "keeper"), "template"))
    general = cut_lineage(_generalised(lines, rules))
    enough = F.col("n") * F.col("words") >= rules.evidence

    by_line = repeated.join(exact.where(enough).select("template"), "template", "left_semi")
    by_passage = _in_passages(repeated, rules).join(exact.select("template", "keeper"), "template")
    by_template = general.join(_shared(general).where(enough).select("template", "keeper"), "template")
    columns = ["source", "at", "keeper"]
    found = by_line.select(columns).union(by_passage.select(columns)).union(by_template.select(columns))
    dropped = found.where("source <> keeper").groupBy(F.col("source").alias("_source")).agg(
        F.collect_set("at").alias("_dropped")
    )
    joined = docs.drop("n_dropped_lines").withColumn("_text_hash", F.xxhash64(text))
    joined = joined.join(dropped, F.col("_text_hash") == F.col("_source"), "left")
    rest = _without_lines(F.when(F.col("_dropped").isNotNull(), F.col(text)), F.coalesce("_dropped", F.array()))
    return joined.withColumns(
        {
            text: F.when(F.col("_dropped").isNull(), F.col(text)).otherwise(rest),
            "n_dropped_lines": F.coalesce(F.size("_dropped"), F.lit(0)),
        }
    ).drop("_text_hash", "_source", "_dropped")
