"""Queries without an exact SQL answer, checked against brute force or held-out accuracy."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from centinela.plans import jobs
from centinela.plans import reference_sql as ref
from tests.compare import duckdb_over
from tests.conftest import data_root

BASE_ROWS_SQL = "WITH " + ref.STAGED_CTE.strip() + "\nSELECT * FROM staged WHERE copia = 0"


@pytest.fixture(scope="module")
def base_rows(sf_small):
    return duckdb_over(sf_small).execute(BASE_ROWS_SQL).df()


def test_distinct_customers_within_error(spark, sf_small, base_rows):
    got = {r["merchant_id"]: r["clientes"]
           for r in jobs.approx_distinct_customers_per_merchant(spark, sf_small).collect()}
    kept = base_rows.dropna(subset=["merchant_id", "customer_id"])
    exact = kept.groupby("merchant_id")["customer_id"].nunique()
    assert set(got) == set(exact.index)
    for merchant, n in exact.items():
        tol = 1.0 if n < 20 else 0.05 * n
        assert abs(got[merchant] - n) <= tol, (merchant, got[merchant], n)


def test_score_quantiles_within_rank_error(spark, sf_odd):
    rows = duckdb_over(sf_odd).execute(BASE_ROWS_SQL).df()
    rows = rows[rows["anomaly_score"].notna()]
    got = jobs.approx_score_quantiles(spark, sf_odd).collect()
    assert len(got) == rows["categoria"].fillna("<null>").nunique()
    for r in got:
        cat = r["categoria"]
        scores = (rows[rows["categoria"].isna()] if cat is None
                  else rows[rows["categoria"] == cat])["anomaly_score"].to_numpy()
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            # v is a q-quantile within the rank error when the scores strictly below it
            # are at most q + 0.01 and those at or below it at least q - 0.01.
            assert (scores < v).mean() <= q + 0.01 and (scores <= v).mean() >= q - 0.01, (
                cat, q, v)
            assert scores.min() <= v <= scores.max()


def test_top_customers_within_error(spark, sf_odd):
    records = duckdb_over(sf_odd).execute(
        "SELECT customerid FROM transaction_records WHERE customerid IS NOT NULL").df()
    exact = records["customerid"].value_counts()
    total = len(records)
    got = jobs.approx_top_customers(spark, sf_odd).collect()
    assert len(got) == min(10, len(exact))
    tenth = exact.iloc[min(10, len(exact)) - 1]
    returned = {r["customerid"] for r in got}
    for r in got:
        assert abs(r["compras"] - exact[r["customerid"]]) <= 0.01 * total
        assert exact[r["customerid"]] >= tenth - 0.01 * total
    for cust, n in exact.items():
        if n > tenth + 0.01 * total:
            assert cust in returned


def _newton(x, y):
    b = np.array([math.log(y.mean() / (1 - y.mean())), 0.0])
    X = np.column_stack([np.ones_like(x), x])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ b))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        b = b + step
        if np.abs(step).sum() < 1e-13:
            break
    return b


def test_logistic_fit_matches_brute_force(spark, sf_small, base_rows):
    rows = base_rows[base_rows["anomaly_score"].notna()]
    want = _newton(rows["anomaly_score"].to_numpy(float), rows["es_fraude"].to_numpy(float))
    got = jobs.fraud_probability_by_score(spark, sf_small).first()
    assert got["filas"] == len(rows)
    assert got["intercepto"] == pytest.approx(want[0], rel=1e-3)
    assert got["pendiente"] == pytest.approx(want[1], rel=1e-3)


def test_fraud_rings_match_union_find(spark, sf_odd):
    rows = duckdb_over(sf_odd).execute(BASE_ROWS_SQL).df()
    fraud = rows[(rows["es_fraude"] == 1) & rows["customer_id"].notna()
                 & rows["merchant_id"].notna()]
    parent: dict = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for c, m in zip(fraud["customer_id"], fraud["merchant_id"]):
        parent[find(("c", int(c)))] = find(("m", int(m)))
    members: dict = {}
    for node in list(parent):
        members.setdefault(find(node), []).append(node)
    want = {}
    for nodes in members.values():
        cust = [n[1] for n in nodes if n[0] == "c"]
        merch = [n for n in nodes if n[0] == "m"]
        for c in cust:
            want[c] = (min(cust), len(cust), len(merch))
    got = {r["customer_id"]: (r["anillo"], r["clientes"], r["comercios"])
           for r in jobs.fraud_ring_components(spark, sf_odd).collect()}
    assert got == want


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s, y = np.asarray(scores)[order], np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(y) - pos))


def test_classifier_beats_threshold_on_held_out_rows(spark):
    source_dir = os.path.join(data_root(), "sf0.01")
    rows = duckdb_over(source_dir).execute(BASE_ROWS_SQL).df()
    held = rows[rows["transaction_id"] % 5 == 0]
    got = jobs.fraud_classifier(spark, source_dir).toPandas()
    assert len(got) == len(held)
    assert got["probabilidad"].between(0, 1).all() and got["probabilidad"].notna().all()
    labels = held.groupby("transaction_id")["es_fraude"].max()
    merged = got.groupby("transaction_id")["probabilidad"].max()
    auc = _auc(merged.to_numpy(), labels.loc[merged.index].to_numpy())
    score_auc = _auc(held["anomaly_score"].fillna(0).to_numpy(), held["es_fraude"].to_numpy())
    assert auc >= 0.64 and auc >= score_auc - 0.02, (auc, score_auc)


def test_segments_and_risk_cover_every_node(spark, sf_small, base_rows):
    seg = jobs.customer_segments(spark, sf_small).toPandas()
    assert seg["customer_id"].is_unique
    assert set(seg["customer_id"]) == set(base_rows["customer_id"].dropna().astype(int))
    risk = jobs.merchant_risk_propagation(spark, sf_small).toPandas()
    assert (risk["riesgo"] >= 0).all()
    assert (risk.loc[risk["fraudes"] > 0, "riesgo"] > 0).all()
