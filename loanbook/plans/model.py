"""A twelve-month default probability for live accounts.

The model is a risk grid: live account-months are placed in cells by
their current DPD bucket, their worst DPD bucket over the last twelve
months and the bank's NPL flag, and each cell's score is its observed rate
of charge-off within twelve months, shrunk towards the book's overall rate.
Training and scoring are aggregations and joins on Spark; the fitted grid
has a fixed, small number of cells, so it is broadcast to the scoring rows.
Features look only at the row itself and earlier rows of the account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.functions.calendar import month_index
from loanbook.functions.codes import closure, dpd_ladder
from loanbook.runtime import cut_lineage
from loanbook.sources.tables import Book

CELL = ["_dpd_now", "_dpd_worst", "_npl"]


def _features(curated: DataFrame, horizon: int = 12) -> DataFrame:
    by_month = Window.partitionBy("baseloanid", "loanid").orderBy("_mi")
    past = by_month.rangeBetween(-(horizon - 1), 0)
    future = by_month.rangeBetween(1, horizon)
    c = closure()
    df = curated.select(
        "baseloanid",
        "loanid",
        "date",
        "dpd",
        "npl_flag",
        month_index("date").alias("_mi"),
        c.isin(*C.LIVE_CODES).alias("_live"),
        (c == C.CHARGED_OFF).cast("int").alias("_co"),
    )
    return df.select(
        "loanid",
        "date",
        F.coalesce(F.col("_live"), F.lit(False)).alias("_live"),
        F.coalesce(F.max("_co").over(future), F.lit(0)).alias("label"),
        dpd_ladder("dpd").alias("_dpd_now"),
        dpd_ladder(F.max("dpd").over(past)).alias("_dpd_worst"),
        F.coalesce(F.upper(F.col("npl_flag")), F.lit("?")).alias("_npl"),
    )


def default_probability_model(
    book: Book,
    train_from: dt.date = dt.date(2013, 5, 31),
    train_to: dt.date = dt.date(2021, 5, 31),
    score_at: dt.date = dt.date(2022, 5, 31),
    prior_weight: float = 20.0,
) -> DataFrame:
    """Scores every account live at ``score_at`` with its probability of a
    charge-off within twelve months, learnt from live rows dated
    ``train_from`` to ``train_to``."""
    rows = _features(book.curated).filter("_live")
    train = F.col("date").between(F.lit(train_from), F.lit(train_to))
    scored = F.when(F.col("date") == F.lit(score_at), F.col("loanid"))
    # One pass over the tape leaves a row per cell and one per scored account.
    counts = cut_lineage(
        rows.filter(train | scored.isNotNull())
        .groupBy(*CELL, scored.alias("loanid"))
        .agg(F.sum(F.when(train, F.col("label"))).alias("_k"), F.count_if(train).alias("_n"))
    )
    k, n = counts.agg(F.sum("_k"), F.sum("_n")).first()
    prior = k / n if n else 0.0  # the book's overall rate
    cells = counts.groupBy(*CELL).agg(F.sum("_k").alias("_k"), F.sum("_n").alias("_n")).filter("_n > 0")
    grid = cells.select(
        *CELL, ((F.col("_k") + F.lit(prior_weight * prior)) / (F.col("_n") + F.lit(prior_weight))).alias("score")
    )
    out = counts.filter("loanid IS NOT NULL").join(grid, CELL, "left")
    return out.select("loanid", F.coalesce(F.col("score"), F.lit(float(prior))).cast("double").alias("score"))
