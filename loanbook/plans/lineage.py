"""Following restructured loans back to their original IDs.

Chains are walked by doubling: every round replaces the ID that an account has
reached by the one that *that* ID has reached, so a chain of a thousand links
takes ten rounds.  IDs that point at each other in a circle never come to an
end; they are found by the smallest ID on the circle, which is the only one to
meet itself as the smallest ID on its way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.runtime import cut_lineage


def _seen(loanid: str, at: Column) -> Column:
    return F.struct(F.col(loanid).alias("loanid"), at.alias("at"))


def _doubled(steps: DataFrame) -> DataFrame:
    """Lets every account go on from the ID it has reached as far as that ID has
    got: ``to`` after ``n`` links, and the smallest ID ``seen`` on the way."""
    further = steps.select(*[F.col(c).alias(f"_{c}") for c in ("loanid", "to", "n", "seen")])
    both = steps.drop("moving").join(further, F.col("to") == F.col("_loanid"), "left")
    later = F.when(F.col("_seen").isNotNull(), _seen("_seen.loanid", F.col("_seen.at") + F.col("n")))
    return both.select(
        "loanid",
        F.coalesce("_to", "to").alias("to"),
        (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"),
        F.least("seen", later).alias("seen"),
        F.col("_loanid").isNotNull().alias("moving"),
    )


def _all_circling(steps: DataFrame, moving: DataFrame) -> bool:
    """Whether every chain that still moves is known to lead into a circle."""
    smallest = steps.where("seen.loanid = loanid").select(F.col("loanid").alias("_smallest"))
    if smallest.isEmpty():
        return False
    ahead = steps.select(F.col("loanid").alias("_at"), F.col("seen.loanid").alias("_smallest"))
    known = ahead.join(smallest, "_smallest", "left_semi")
    return moving.join(known, F.col("to") == F.col("_at"), "left_anti").isEmpty()


def _circling(rounds: list[DataFrame]) -> DataFrame:
    """The ends of chains that lead into a circle: each stops before the ID that
    it would visit again.

    ``rounds`` has the links after 1, 2, 4, ... steps.  After the last, every
    such chain is on its circle.
    """
    links, last = rounds[0], rounds[-1].where("moving")
    circle = cut_lineage(last.select(F.col("to").alias("on")).distinct())
    length = rounds[-1].where("seen.loanid = loanid").select(F.col("loanid").alias("_smallest"), F.col("seen.at").alias("length"))
    smallest = rounds[-1].select(F.col("loanid").alias("before"), F.col("seen.loanid").alias("_smallest"))
    steps = links.join(circle, F.col("loanid") == F.col("on"), "left_semi")
    entries = steps.select(F.col("to").alias("entry"), F.col("loanid").alias("before"))
    entries = cut_lineage(entries.join(smallest, "before").join(length, "_smallest").drop("_smallest"))

    # The last ID before the circle: the longest jumps that stay outside it.
    outside = last.join(circle, F.col("loanid") == F.col("on"), "left_anti")
    walked = outside.select("loanid", F.col("loanid").alias("at"), F.lit(0).cast("long").alias("n"))
    for jumps in reversed(rounds):
        jump = jumps.where("moving").select(F.col("loanid").alias("at"), F.col("to").alias("_to"), F.col("n").alias("_n"))
        free = jump.join(circle, F.col("_to") == F.col("on"), "left_anti")
        walked = cut_lineage(
            walked.join(free, "at", "left").select(
                "loanid", F.coalesce("_to", "at").alias("at"), (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n")
            )
        )
    first = links.select(F.col("loanid").alias("at"), F.col("to").alias("entry"))
    arrived = walked.join(first, "at").select("loanid", "entry", (F.col("n") + 1).alias("n"))
    inside = circle.select(F.col("on").alias("loanid"), F.col("on").alias("entry"), F.lit(0).cast("long").alias("n"))
    return arrived.unionByName(inside).join(entries, "entry").select(
        "loanid", F.col("before").alias("root_loanid"), (F.col("n") + F.col("length") - 1).alias("depth")
    )


def loan_id_lineage(curated: DataFrame) -> DataFrame:
    """Each account's original loan ID and the number of links back to it.

    An account's link is the old ID on its latest row, if that is another ID.
    A chain that would visit an ID again stops before it.  Every round is
    checkpointed, and the number of rounds grows with the logarithm of the
    longest chain.
    """
    latest = cut_lineage(
        curated.groupBy("baseloanid", "loanid").agg(F.max_by("loanid_old", "date").alias("to")).drop("baseloanid")
    )
    linked = latest.where("to is not null and to <> loanid")
    steps = linked.select("loanid", "to", F.lit(1).cast("long").alias("n"), _seen("to", F.lit(1).cast("long")).alias("seen"))
    rounds = [steps.withColumn("moving", F.lit(True))]
    while True:
        rounds.append(cut_lineage(_doubled(rounds[-1])))
        moving = rounds[-1].where("moving")
        if moving.isEmpty():
            ended = rounds[-1]
            found = ended.select("loanid", F.col("to").alias("root_loanid"), F.col("n").alias("depth"))
            break
        if _all_circling(rounds[-1], moving):
            rounds.append(cut_lineage(_doubled(rounds[-1])))
            ended = rounds[-1].where("not moving").select("loanid", F.col("to").alias("root_loanid"), F.col("n").alias("depth"))
            found = ended.unionByName(_circling(rounds))
            break
    own = latest.select("loanid").join(found, "loanid", "left")
    return own.select(
        "loanid",
        F.coalesce("root_loanid", "loanid").alias("root_loanid"),
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
    )
