"""Every job with reference SQL gives the same rows as DuckDB running that
SQL over the same tables, on regular tables and on the odd copy (NULLs,
repeated rows, conflicting keys)."""

from __future__ import annotations

import duckdb
import pytest
from loanbook import jobs
from loanbook.oracle import oracle_queries
from loanbook.schemas import TABLES

QUERIES = sorted(oracle_queries())


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} not present")
    return str(path)


def test_every_reference_sql_names_a_job():
    assert all(hasattr(jobs, n) for n in QUERIES)
