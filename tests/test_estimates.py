"""Survival shares and interval estimates against plain versions over the extracts."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from centinela.plans import jobs
from tests.compare import duckdb_over

PURCHASES = """SELECT DISTINCT r.transactionid, r.customerid, m.timestamp AS t,
    coalesce(f.fraudindicator = 1, false) AS fraud
FROM transaction_records r JOIN transaction_metadata m USING (transactionid)
LEFT JOIN fraud_indicators f USING (transactionid) WHERE r.customerid IS NOT NULL"""

PAIRS = """SELECT DISTINCT r.transactionid, r.customerid, c.category,
    coalesce(f.fraudindicator = 1, false) AS fraud
FROM transaction_records r LEFT JOIN transaction_category_labels c USING (transactionid)
LEFT JOIN fraud_indicators f USING (transactionid) WHERE r.customerid IS NOT NULL"""


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_shares_free_of_fraud(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb_over(folder)
    flags = dict(con.execute("SELECT customerid, coalesce(suspiciousflag, 0) "
                             "FROM suspicious_activity").fetchall())
    first, fraud, last = {}, {}, None
    for _, customer, t, is_fraud in con.execute(PURCHASES).fetchall():
        first[customer] = min(first.get(customer, t), t)
        last = max(last or t, t)
        if is_fraud:
            fraud[customer] = min(fraud.get(customer, t), t)
    durations = defaultdict(list)
    for customer, t in first.items():
        days = (fraud.get(customer, last) - t) // timedelta(days=1)
        durations[flags.get(customer, 0)].append((days, customer in fraud))
    expected = {}
    for flag, own in durations.items():
        free = 100.0
        for day in range(max(own)[0] + 1):
            at_risk = sum(d >= day for d, _ in own)
            frauds = sum(d == day and f for d, f in own)
            free *= 1 - frauds / at_risk
            expected[flag, day] = (at_risk, frauds, pytest.approx(free, abs=1e-9))
    found = {(r.es_sospechoso, r.dia): (r.en_riesgo, r.fraudes, r.pct_libres)
             for r in jobs.time_to_first_fraud(spark, folder).collect()}
    assert found == expected


def test_intervals_hold_under_drawn_customers(spark, sf_odd):
    pairs = duckdb_over(sf_odd).execute(PAIRS).fetchall()
    customers = sorted({c for _, c, _, _ in pairs})
    place = {c: i for i, c in enumerate(customers)}
    rng = np.random.default_rng(1)
    draws = np.array([np.bincount(rng.integers(0, len(customers), len(customers)),
                                  minlength=len(customers)) for _ in range(4000)])
    rows = jobs.fraud_rate_intervals(spark, sf_odd).collect()
    assert {r.categoria for r in rows} == {c for *_, c, _ in pairs}
    for row in rows:
        n, frauds = np.zeros((2, len(customers)), dtype=np.int64)
        for _, customer, category, is_fraud in pairs:
            if category == row.categoria:
                n[place[customer]] += 1
                frauds[place[customer]] += is_fraud
        assert (row.transacciones, row.fraudes) == (n.sum(), frauds.sum())
        assert row.porcentaje == 100 * frauds.sum() / n.sum()
        drawn = draws @ n
        rates = 100.0 * (draws @ frauds)[drawn > 0] / drawn[drawn > 0]
        # Some room for chance in this test's own draws.
        assert np.mean(rates < row.bajo) <= 0.045 and np.mean(rates <= row.bajo) >= 0.008
        assert np.mean(rates < row.alto) <= 0.992 and np.mean(rates <= row.alto) >= 0.955
    assert sorted(jobs.fraud_rate_intervals(spark, sf_odd).collect(), key=str) == sorted(rows, key=str)
