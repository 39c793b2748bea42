"""Cleaning the raw static loan file into typed account attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.loanid import id_parts
from loanbook.functions.parse import DATE_PATTERN, number_ok, stripped, to_number
from loanbook.schemas import MONEY, RATE, STATIC_RAW_COLUMNS

RENAMED = {
    "loan_id_current": "loanid",
    "loan_id_historical": "loanid_old",
    "original_principal_balance": "original_balance",
}
NUMBERS = {"original_ltv": RATE, "original_principal_balance": MONEY}
DATES = ("origination_date", "maturity_date")


def read_static_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw static file at ``path``, every field as text.

    The first line names the fields, so they may come in any order; of every
    line the first 15 fields count and any later ones are dropped.  Fields are
    separated by ``;`` and lines by line feeds, and nothing else is special.
    Blank lines and repeats of the header line hold no account.  A file that
    is missing, or whose header lacks a field, is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    header = lines.where("_metadata.file_block_start = 0").first()
    names = [n.strip().lower() for n in header["value"].lstrip("\ufeff").split(";")] if header else []
    names = names[: len(STATIC_RAW_COLUMNS)]
    if missing := set(STATIC_RAW_COLUMNS) - set(names):
        raise ValueError(f"the header of {path} lacks {', '.join(sorted(missing))}")
    data = lines.where((F.col("value") != header["value"]) & (F.trim("value") != ""))
    fields = data.select(F.split("value", ";", -1).alias("f"))
    return fields.select(*[F.get("f", F.lit(names.index(c))).alias(c) for c in STATIC_RAW_COLUMNS])


def clean_static_tape(raw: DataFrame) -> DataFrame:
    """Typed static attributes with both loan IDs split into their parts.

    Fields are stripped and empty text becomes NULL (other text, the word
    ``nan`` included, is kept).  Dates that are not real ``yyyyMMdd`` dates
    become NULL.  A malformed non-empty number fails the job with an error
    naming the field, instead of turning silently into NULL.
    """
    cols = []
    for c in STATIC_RAW_COLUMNS:
        s = stripped(c)
        name = RENAMED.get(c, c)
        if c in DATES:
            cols.append(F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyyMMdd")).alias(name))
        elif c in NUMBERS:
            bad = F.raise_error(F.concat(F.lit(f"malformed number in {c}: "), s))
            cols.append(F.when(number_ok(s, NUMBERS[c]), to_number(s, NUMBERS[c])).otherwise(bad).alias(name))
        else:
            cols.append(s.alias(name))
    df = raw.select(*cols)
    return df.select("*", *id_parts("loanid"), *id_parts("loanid_old", "_old"))
