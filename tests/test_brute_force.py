"""Jobs without reference SQL, checked against brute-force computations in
plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import tape_row, write_book
from loanbook import jobs
from loanbook.plans import quality


def _follow(links, start):
    path, cur = [start], start
    while cur in links and links[cur] not in path:
        cur = links[cur]
        path.append(cur)
    return cur, len(path) - 1


def test_lineage_with_chain_and_cycle(spark, tmp_path):
    r = tape_row
    a, b, c, x, y = (f"001-006-00100-{n:012d}-000" for n in (1, 2, 3, 4, 5))
    rows = [
        r(1, "2013-01-31", loanid_old=None),
        r(2, "2013-01-31", loanid_old="001-006-00100-000000000099-000"),
        r(2, "2013-02-28", loanid_old=a),
        r(3, "2013-01-31", loanid_old=b),
        r(4, "2013-01-31", loanid_old=y),
        r(5, "2013-01-31", loanid_old=x),
    ]
    book = write_book(spark, str(tmp_path), rows)
    got = {g["loanid"]: (g["root_loanid"], g["depth"]) for g in jobs.loan_id_lineage(spark, book).collect()}
    links = {b: a, c: b, x: y, y: x}
    assert got == {i: _follow(links, i) for i in (a, b, c, x, y)}


def test_lineage_matches_brute_force_on_tables(spark, data_dir):
    folder = str(data_dir / "odd")
    cur = jobs.curated_tape(spark, folder).select("loanid", "date", "loanid_old").toPandas()
    latest = cur.sort_values("date").groupby("loanid").tail(1)
    links = {r.loanid: r.loanid_old for r in latest.itertuples() if r.loanid_old is not None and r.loanid_old != r.loanid}
    got = {g["loanid"]: (g["root_loanid"], g["depth"]) for g in jobs.loan_id_lineage(spark, folder).collect()}
    assert got == {i: _follow(links, i) for i in cur["loanid"].unique()}


def test_approx_loans_within_five_percent(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    approx = {r["date"]: r["approx_n_loans"] for r in jobs.approx_loans_by_month(spark, folder).collect()}
    exact = pd.read_parquet(f"{folder}/loan_months.parquet").groupby("date")["baseloanid"].nunique()
    assert set(approx) == set(exact.index)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= 0.05 * n


def test_balance_quantile_ranks(spark, data_dir):
    folder = str(data_dir / "odd")
    cur = jobs.curated_tape(spark, folder).filter("productid = 6 AND balance > 0").select("date", "balance").toPandas()
    got = {r["date"]: r for r in jobs.balance_quantiles_by_month(spark, folder).collect()}
    for d, g in cur.groupby("date"):
        vals = np.sort(g["balance"].astype(float).to_numpy())
        n = len(vals)
        assert got[d]["n_rows"] == n
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[d][col]
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1, (d, col)


def test_projection_matches_matrix_powers(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rolls = jobs.roll_rate(spark, folder).toPandas()
    rolls["month"] = pd.to_datetime(rolls["date"])
    window = rolls[(rolls["month"] >= "2022-06-01") & (rolls["month"] <= "2023-05-01")]
    got = jobs.roll_matrix_projection(spark, folder).toPandas()
    for lt, g in window.groupby("loan_type"):
        flows = g.groupby(["bucket_som", "bucket"])["som_total_balance"].sum().astype(float)
        v0 = g[g["month"] == "2023-05-01"].groupby("bucket")["eom_total_balance"].sum().astype(float)
        states = sorted(set(flows.index.get_level_values(0)) | set(flows.index.get_level_values(1)) | set(v0.index))
        ix = {s: n for n, s in enumerate(states)}
        p = np.zeros((len(states), len(states)))
        den = flows.groupby(level=0).sum()
        for (i, j), val in flows.items():
            if den[i] > 0:
                p[ix[i], ix[j]] = val / den[i]
        for s in states:
            if not (s in den.index and den[s] > 0):
                p[ix[s], ix[s]] = 1.0
        v = np.zeros(len(states))
        for s, bal in v0.items():
            v[ix[s]] = bal
        mine = got[got["loan_type"] == lt]
        for k in range(1, 13):
            v = v @ p
            row = mine[mine["month_ahead"] == k].set_index("bucket")["projected_balance"]
            for s in states:
                assert row[s] == pytest.approx(v[ix[s]], rel=1e-9, abs=1e-6)
            assert row.sum() == pytest.approx(v0.sum(), rel=1e-9)


def _auc(labels, scores):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = np.asarray(labels) == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_default_model_auc(spark, data_dir, scale):
    folder = str(data_dir / scale)
    cur = jobs.curated_tape(spark, folder).select("loanid", "date", "closure_type").toPandas()
    cur["code"] = cur["closure_type"].str.rstrip(" ").str.upper()
    cur["mi"] = pd.to_datetime(cur["date"]).dt.year * 12 + pd.to_datetime(cur["date"]).dt.month
    co = cur[cur["code"] == "92 SOFFERENZA"].groupby("loanid")["mi"].apply(list).to_dict()
    at = cur[(cur["date"] == dt.date(2022, 5, 31)) & cur["code"].isin(["05 CONTR. APERTO", "08 PREDISP. CHIUSURA", "10 IN ESSERE"])]
    labels = {r.loanid: int(any(r.mi < m <= r.mi + 12 for m in co.get(r.loanid, []))) for r in at.itertuples()}
    scores = {r["loanid"]: r["score"] for r in jobs.default_probability_model(spark, folder).collect()}
    assert set(scores) == set(labels)
    assert all(0 <= s <= 1 for s in scores.values())
    ids = sorted(labels)
    y = [labels[i] for i in ids]
    if 0 < sum(y) < len(y):
        assert _auc(y, [scores[i] for i in ids]) >= 0.70


def test_pool_stratification_shares(spark, data_dir):
    out = jobs.pool_stratification(spark, str(data_dir / "odd")).toPandas()
    assert set(out["dimension"]) == {"property_region", "purpose", "ltv_band"}
    for _, g in out.groupby("dimension"):
        assert g["balance_share"].sum() == pytest.approx(1.0)
        assert g["n_accounts"].sum() == out[out["dimension"] == "purpose"]["n_accounts"].sum()


def test_missing_months_brute_force(spark, data_dir):
    folder = str(data_dir / "odd")
    lm = pd.read_parquet(f"{folder}/loan_months.parquet")
    expected = set()
    for loan, g in lm.groupby("loanid"):
        dates = set(g["date"])
        lo, hi = min(dates), max(dates)
        for me in pd.date_range(lo, hi, freq="ME").date:
            if lo < me < hi and me not in dates:
                expected.add((loan, me))
    got = {(r["loanid"], r["missing_date"]) for r in quality.missing_months(spark.read.parquet(f"{folder}/loan_months.parquet")).collect()}
    assert got == expected


def test_late_delivery_rows(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    late = jobs.late_delivery_rows(spark, folder).toPandas()
    assert (late["date"] < late["file_date"]).all()
    fd = pd.to_datetime(late["file_date"])
    d = pd.to_datetime(late["date"])
    assert ((fd.dt.year - d.dt.year) * 12 + fd.dt.month - d.dt.month == late["months_late"]).all()
    accepted = jobs.ingest_dynamic_tape(spark, folder).toPandas()
    accepted["fd"] = pd.to_datetime(accepted["file_name"].str.extract(r"(\d{8})")[0], format="%Y%m%d").dt.date
    assert len(late) == int((accepted["date"] < accepted["fd"]).sum())
