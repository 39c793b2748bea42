"""What changed the book's balance from one month end to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook import config as C
from loanbook.functions.calendar import month_index
from loanbook.functions.codes import closure
from loanbook.operators.measures import account_rows
from loanbook.operators.scope import in_scope
from loanbook.schemas import SUM
from loanbook.sources.tables import Book

REDEEMED = (C.REFINANCED, C.REPAID, C.REPAID_EARLY)


def monthly_balance_bridge(book: Book) -> DataFrame:
    """Per date: opening balance, what entered, went missing, was redeemed,
    charged off and amortised, and closing balance.

    An account's earlier balance comes from its own rows, so accounts with a row
    on both days or only now need no join.  Those with an earlier row only have
    no row now to report them: their balance is what the opening balance holds
    beyond the accounts found again.
    """
    month_end = F.col("date") == F.last_day("date")
    rows = in_scope(book.curated, book.config).select(
        "baseloanid",
        "loanid",
        "date",
        month_index("date").alias("month"),
        F.coalesce("balance", F.lit(0)).cast(SUM).alias("now"),
        F.coalesce(closure(), F.lit("")).alias("code"),
    )
    month_before = account_rows().orderBy("month").rangeBetween(-1, -1)
    change = rows.withColumn("then", F.max(F.when(month_end, F.col("now"))).over(month_before))
    fall = F.col("then") - F.col("now")
    by_code = F.when(F.col("code").isin(*REDEEMED), "redeemed").when(F.col("code") == C.CHARGED_OFF, "charged_off")
    cause = by_code.otherwise("amortised")
    moves = change.withColumn("cause", cause).groupBy("date", "month").agg(
        F.sum("now").alias("closing_balance"),
        F.sum(F.when(F.col("then").isNull(), F.col("now"))).alias("entered"),
        F.sum("then").alias("found_again"),
        *[F.sum(F.when(F.col("cause") == c, fall)).alias(c) for c in ("redeemed", "charged_off", "amortised")],
    )
    # One row per date is left, so this window is small.
    day_before = Window.orderBy("month").rangeBetween(-1, -1)
    opening = F.max(F.when(month_end, F.col("closing_balance"))).over(day_before)
    zero = lambda c: F.coalesce(c, F.lit(0)).cast(SUM)
    return moves.withColumn("opening_balance", zero(opening)).select(
        "date",
        "opening_balance",
        zero("entered").alias("entered"),
        (F.col("opening_balance") - zero("found_again")).cast(SUM).alias("missing"),
        *[zero(c).alias(c) for c in ("redeemed", "charged_off", "amortised")],
        zero("closing_balance").alias("closing_balance"),
    )
