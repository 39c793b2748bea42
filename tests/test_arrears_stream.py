"""The arrears stream: late, repeated and conflicting rows in any order."""

from __future__ import annotations

import random
from collections import defaultdict

from helpers import D, rows_equal, tape_row, write_book
from loanbook import jobs
from loanbook.runtime import work_folder
from loanbook.schemas import TAPE
from loanbook.streaming.arrears import KEPT_ROWS, KEPT_VERSIONS, batch_changes, changes, read_arrears_summary, start_arrears_stream, tape_row_stream


def test_small_steps_add_up_to_one_large_step():
    rng = random.Random(3)
    rows = []
    for account in ("a", "b"):
        for day in range(12):
            for version in range(rng.choice([1, 1, 1, 2])):  # two versions conflict
                bucket = rng.choice(["Performing", "Charged-off"])
                money = [rng.choice([None, D(rng.randrange(900))]) for _ in range(2)]
                rows += [(account, day, version, "PL", bucket, *money)] * rng.choice([1, 2])
    _, at_once = changes([], rows)
    for _ in range(20):
        rng.shuffle(rows)
        months, sums = [], defaultdict(lambda: [0] * 7)
        for start in range(0, len(rows), 3):
            months, deltas = changes(months, rows[start : start + 3])
            for *key, n, b, bn, c, cn, a, an in deltas:
                sums[tuple(key)] = [x + y for x, y in zip(sums[tuple(key)], (n, b, bn, c, cn, a, an))]
        assert {(*key, *total) for key, total in sums.items() if any(total)} == set(at_once)


def test_stream_equals_the_batch_summary_and_drops_old_versions(spark):
    months = [f"2021-{m:02d}-28" for m in range(1, 13)]
    rows = [tape_row(base, date, sub, balance=100 * base - i, arrears=sub) for base in (1, 2) for sub in (0, 1) for i, date in enumerate(months)]
    rows += [tape_row(3, date, balance=50, closure_type="92 SOFFERENZA" if date > "2021-06" else "10 IN ESSERE") for date in months]
    rows += [rows[0], tape_row(1, months[4], balance=7)]  # a repeat and a conflict
    folder = write_book(spark, work_folder(spark, "arrears-book"), rows)
    random.Random(1).shuffle(rows)
    files = KEPT_VERSIONS + 2
    for i in range(files):
        spark.createDataFrame(rows[i::files], TAPE).coalesce(1).write.parquet(f"{folder}/landing/part={i}")
    stream = tape_row_stream(spark, f"{folder}/landing", max_files_per_trigger=1)
    exclusions = spark.read.parquet(f"{folder}/exclusion_criteria.parquet")
    start_arrears_stream(spark, stream, exclusions, f"{folder}/summary", f"{folder}/_checkpoint").awaitTermination()
    found = read_arrears_summary(spark, f"{folder}/summary").collect()
    assert found and rows_equal(found, jobs.arrears_summary(spark, folder).collect())
    assert spark.read.parquet(f"{folder}/summary").select("version").distinct().count() == KEPT_VERSIONS


def test_tasks_add_up_the_changes_of_their_loans(spark):
    """What a batch sends on grows with the summary, not with the loans."""
    rows = [(n, True, f"a{n}", 18000, n, "PL", "Performing", 1050, None, 1) for n in range(500)]
    rows += [(n, False, f"a{n}", 18000, n, "PL", "Performing", 1050, None, 0) for n in range(100, 900)]
    found = batch_changes(spark.createDataFrame(rows, KEPT_ROWS)).collect()
    assert len(found) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Loans 100 to 499 are repeats; the later ones have no new rows.
    assert [sum(r[c] for r in found) for c in ("d_loans", "d_balance", "d_arrears_n")] == [100, D("1050.00"), 0]
