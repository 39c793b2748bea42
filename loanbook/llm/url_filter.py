"""Judging page addresses by rules, then by boosted trees on lexical features.

The trees learn from addresses whose pages are labelled.  Everything runs on
Spark's own expressions and its machine-learning library.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.runtime import cut_lineage

# A rule names a host, with its subdomains, and the start of a path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["chars", "host_chars", "host_parts", "depth", "digit_share", "mark_share", "entropy", "parameters"]
# What sites have in common: the end of their host, and its last two parts with
# the first folder.
SUFFIXES = ["suffix", "section"]
SUFFIX_FEATURES = [f"{s}_{f}" for s in SUFFIXES for f in ("pages", "bad_share")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (from the first ``://`` up to ``/``, ``?``, ``#``
    or the end) and the path after it; both empty without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def decided(rule: Column, rules: dict[str, str]) -> Column:
    """The verdict of a rule; null without one."""
    return F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), rule) if rules else F.lit(None)


def labels_by_rules(pages: DataFrame, rules: dict[str, str] = RULES, url: str = "url") -> DataFrame:
    """page_id and ``bad`` of the addresses that the rules decide, from which the
    trees can learn what to do with all others."""
    verdict = decided(matching_rule(*host_and_path(F.col(url)), rules), rules)
    return pages.select("page_id", (verdict == "block").cast("int").alias("bad")).where("bad IS NOT NULL")


def lexical_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Adds the ``FEATURES`` of an address and its ``SUFFIXES``; a null address
    counts as empty."""
    body = F.coalesce(F.col(url), F.lit(""))
    count = lambda pattern: F.length(F.regexp_replace(body, pattern, ""))
    n = F.greatest(F.length(body), F.lit(1))
    parts = F.split("host", r"\.")
    occurs = F.transform(F.array_distinct(F.split(body, "")), lambda c: F.length(body) - F.length(F.replace(body, c, F.lit(""))))
    entropy = F.aggregate(occurs, F.lit(0.0), lambda a, k: a - F.when(k > 0, k / n * F.log2(k / n)).otherwise(0.0))
    return pages.withColumns(
        {
            "chars": F.length(body),
            "host_chars": F.length("host"),
            "host_parts": F.size(parts),
            "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")),
            "digit_share": count("[^0-9]+") / n,
            "mark_share": count("[A-Za-z0-9]+") / n,
            "entropy": entropy,
            "parameters": F.size(F.filter(F.split(F.regexp_extract(body, r"\?([^#]*)", 1), "&"), lambda p: p != "")),
            "suffix": F.substring_index("host", ".", -3),
            "section": F.concat(F.substring_index("host", ".", -2), F.regexp_extract("path", "^/?[^/]*", 0), F.lit("/")),
        }
    )


def train_url_model(
    labelled: DataFrame, suffixes: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 4
) -> PipelineModel | None:
    """Boosted trees that tell ``bad`` addresses (1.0) from good ones (0.0),
    fitted on at most ``max_rows`` labelled rows, those of the lowest hashes.
    None if the labels do not hold both classes.  A row's own label is left
    out of its suffix statistics."""
    chosen = labelled.orderBy("pick", "chars", "bad").limit(max_rows)
    rows = _with_suffixes(chosen, suffixes, F.col("bad"), F.lit(1))
    rows = rows.repartition(1).sortWithinPartitions("pick", "chars", "bad")  # a run again learns alike
    rows = cut_lineage(rows.select("bad", *FEATURES, *SUFFIX_FEATURES))
    if rows.select("bad").distinct().count() < 2:
        return None
    features = VectorAssembler(inputCols=[*FEATURES, *SUFFIX_FEATURES], outputCol="features", handleInvalid="keep")
    boosted = GBTClassifier(labelCol="bad", featuresCol="features", maxIter=trees, maxDepth=depth, seed=7, cacheNodeIds=False)
    return PipelineModel([features, boosted.fit(features.transform(rows))])


def _suffix_statistics(known: DataFrame, overall: float) -> DataFrame:
    """Pages, labels and bad labels of every suffix."""
    return known.select(F.explode(F.array(*SUFFIXES)).alias("_suffix"), "bad").groupBy("_suffix").agg(
        F.count("*").alias("_rows"),
        F.coalesce(F.sum("bad"), F.lit(0.0)).alias("_bad"),
        F.count("bad").alias("_labelled"),
        F.lit(overall).alias("_overall"),
    )


def _with_suffixes(rows: DataFrame, suffixes: DataFrame, own_bad: Column, own_labels: Column) -> DataFrame:
    """Adds the statistics of each suffix, less a row's own labels; the share of
    bad addresses is drawn towards the overall share by five made-up labels."""
    for name in SUFFIXES:
        share = (F.col("_bad") - own_bad + 5 * F.col("_overall")) / (F.col("_labelled") - own_labels + 5)
        joined = rows.join(suffixes, F.col(name) == F.col("_suffix"), "left")
        joined = joined.withColumns({f"{name}_pages": F.log2("_rows"), f"{name}_bad_share": share})
        rows = joined.drop(*suffixes.columns)
    return rows


def judge_urls(
    pages: DataFrame, labels: DataFrame, rules: dict[str, str] = RULES, url: str = "url", max_training_rows: int = 20_000
) -> DataFrame:
    """Host, path, rule and verdict (``allow`` or ``block``) of every page:
    page_id, host, path, rule, verdict, bad_probability.

    ``labels`` has page_id and ``bad`` (0 or 1); rows with a null in either
    are no labels, and of repeated ones the worst counts.  The longest fitting
    rule decides, else the model, which blocks what is more likely bad than
    good.  Without labels of both classes it allows.  A null address has an
    empty host and path.  Repeated rows are judged each; an empty table gives
    an empty result.
    """
    host, path = host_and_path(F.col(url))
    given = lexical_features(pages.select("page_id", F.col(url).alias("url")).withColumns({"host": host, "path": path}), "url")
    bad = labels.where("page_id IS NOT NULL AND bad IS NOT NULL").groupBy("page_id").agg(F.max("bad").cast("double").alias("bad"))
    known = given.join(bad, "page_id", "left")
    known = cut_lineage(known.withColumn("pick", F.xxhash64("page_id", "url")).drop("url"))
    overall = known.agg(F.avg("bad")).first()[0]
    suffixes = cut_lineage(_suffix_statistics(known, overall or 0.0))
    model = train_url_model(known.where("bad IS NOT NULL"), suffixes, max_training_rows)
    scored = _with_suffixes(known, suffixes, F.lit(0), F.lit(0))
    if model is None:
        scored = scored.withColumn("bad_probability", F.lit(0.0))
    else:
        scored = model.transform(scored).withColumn("bad_probability", vector_to_array("probability")[1])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("bad_probability") > 0.5, "block").otherwise("allow")
    return scored.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(decided(F.col("rule"), rules), by_model).alias("verdict"), "bad_probability"
    )
