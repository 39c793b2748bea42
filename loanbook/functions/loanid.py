"""The five-part loan identifier ``prefix-product-branch-baseloan-subaccount``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.schemas import ID_PART_FIELDS


def id_parts(col: str | Column, suffix: str = "") -> list[Column]:
    """Product, branch, base loan and sub-account parsed from an ID.

    Parts 2 to 5 of the ID split on ``-``; a missing or non-numeric part is
    NULL, and so are all four for a NULL ID.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, "-")
    return [
        F.get(parts, i + 1).try_cast(dtype).alias(name + suffix)
        for i, (name, dtype) in enumerate(ID_PART_FIELDS)
    ]


def with_id_parts(df, col: str, suffix: str = ""):
    """Appends the four ID parts of ``col`` to ``df``."""
    return df.select("*", *id_parts(col, suffix))
