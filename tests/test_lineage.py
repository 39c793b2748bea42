"""Loan ID chains against a walk one link at a time, on links made up here."""

from __future__ import annotations

import random

import pytest

from loanbook.plans.lineage import loan_id_lineage


def walked(links: dict[str, str | None], start: str) -> tuple[str, int]:
    seen = [start]
    while (old := links.get(seen[-1])) is not None and old not in seen:
        seen.append(old)
    return seen[-1], len(seen) - 1


def check(spark, links: dict[str, str | None]) -> None:
    rows = [(1, loanid, "2023-04-30", "ignored") for loanid in links]
    rows += [(1, loanid, "2023-05-31", old) for loanid, old in links.items()]
    tape = spark.createDataFrame(rows, "baseloanid long, loanid string, date string, loanid_old string")
    found = {r["loanid"]: (r["root_loanid"], r["depth"]) for r in loan_id_lineage(tape).collect()}
    assert found == {loanid: walked(links, loanid) for loanid in links}


def test_long_chains_and_ids_outside_the_tape(spark):
    links = {f"a{i:03}": f"a{i + 1:03}" for i in range(100)} | {"self": "self", "none": None, "old": "outside"}
    check(spark, links)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_circles_and_the_chains_that_lead_into_them(spark, seed):
    rng = random.Random(seed)
    ids = [f"n{i:02}" for i in range(60)]
    check(spark, {i: rng.choice([*ids, None, "outside"]) for i in ids})
    # one long circle with a tail of smaller IDs
    circle = {f"z{i:02}": f"z{(i + 1) % 37:02}" for i in range(37)}
    check(spark, circle | {f"b{i}": f"b{i + 1}" for i in range(9)} | {"b9": "z05"})
