"""Formatting conversations as training text with loss flags.

A declarative template says how a turn is marked, which roles may follow each
other and whose text is learned.  Texts may contain the template's own control
strings, so these are escaped reversibly.  Everything is built from Spark's
own expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks ``<|name|>`` around turns, and the state machine over roles.

    ``follows`` lists for each state the roles that may come next; a role that
    is accepted is the next state.  A conversation may end in a state of
    ``final``.  The texts of ``learned`` roles carry loss.
    """

    begin: str = "<|im_start|>"
    end: str = "<|im_end|>"
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "start": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )
    final: tuple[str, ...] = ("assistant",)
    learned: tuple[str, ...] = ("assistant",)


CHATML = ChatTemplate()
_NEW_LINE = "<|nl|>"


def escape(text: Column) -> Column:
    """Adds a backslash to each ``<|``, ``<\\|``, ``<\\\\|`` ..., so that no
    ``<|`` is left; ``unescape`` takes it away again."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _valid(turns: Column, template: ChatTemplate) -> Column:
    steps = [F.lit(f"{state}>{role}") for state, roles in template.follows.items() for role in roles]
    state = F.aggregate(
        turns,
        F.lit("start"),
        lambda state, turn: F.when(F.concat_ws(">", state, turn["role"]).isin(*steps), turn["role"]).otherwise("none"),
    )
    return state.isin(*template.final)


def format_conversations(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation: conv_id, ``valid`` (the order of roles is one
    that the template accepts), ``segments`` (array of text and loss) and
    ``formatted``, the segments' texts in one string.

    Turns are taken by ``turn``, then role and text, nulls first; repeated rows
    are turns of their own.  A null text or role counts as empty.  Conversations
    in a wrong order are formatted too, with ``valid`` false.  A conversation is
    one training example, so its turns are gathered in one row.  Other columns
    are ignored; an empty table gives an empty result.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def marked(turn: Column) -> Column:
        role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_NEW_LINE))
        return F.array(
            segment(F.concat(F.lit(template.begin), role, F.lit("\n")), F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.end + "\n"), F.lit(False)),
        )

    return gathered.select(
        "conv_id",
        _valid(F.col("turns"), template).alias("valid"),
        F.flatten(F.transform("turns", marked)).alias("segments"),
    ).withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column, template: ChatTemplate = CHATML) -> Column:
    """The turns (array of role and text) that a formatted string holds."""
    quoted = [mark.replace("|", r"\|") for mark in (template.begin, template.end)]
    pattern = F.lit(r"(?s){}(.*?)\n(.*?){}\n".format(*quoted))

    def part(group: int) -> Column:
        return F.regexp_extract_all(formatted, pattern, F.lit(group))

    return F.zip_with(
        part(1),
        part(2),
        lambda role, text: F.struct(
            unescape(F.replace(role, F.lit(_NEW_LINE), F.lit("\n"))).alias("role"), unescape(text).alias("text")
        ),
    )


def formatting_digests(conversations: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """What the formatted conversations hold, read back from the output: the
    number and digest of their turns, length and digest of the learned text,
    and the formatted length; and whether the template accepts their order."""
    done = format_conversations(conversations, template).select(
        "conv_id",
        "valid",
        "formatted",
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(
            F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), ""
        ).alias("learned"),
    )
    each = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(each, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
