"""Histories before each event and lasting changes of a rate, against plain versions."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from centinela.operators import histories, shifts
from centinela.plans import history_sql, jobs
from tests.compare import compare_rows, duckdb_over


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_merchant_state_matches_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = duckdb_over(folder).execute(history_sql.MERCHANT_STATE_AT_PURCHASE_SQL).fetchall()
    assert not compare_rows(jobs.merchant_state_at_purchase(spark, folder).collect(), expected)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("job", [jobs.card_sessions, jobs.streaming_card_sessions])
def test_sessions_match_reference_sql(spark, request, folder, job):
    folder = request.getfixturevalue(folder)
    expected = duckdb_over(folder).execute(history_sql.CARD_SESSIONS_SQL).fetchall()
    assert not compare_rows(job(spark, folder).collect(), expected)


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_high_purchases_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = duckdb_over(folder).execute(history_sql.HIGH_PURCHASES_SQL).fetchall()
    assert expected
    assert not compare_rows(jobs.streaming_customer_baseline(spark, folder).collect(), expected)


def test_high_purchases_forget_what_a_long_pause_precedes(spark):
    start, days = datetime(2024, 1, 1, 12), [0, 1, 2, 3, 3, 33, 33, 64, 65, 66, 67, 68, 69]
    amounts = [10, 10, 10, 10, 10, 51, 50, 10, 10, 10, 10, 10, 50.5]  # pauses of exactly 30, then 31 days
    rows = [(i, 7, start + timedelta(days=d), float(a)) for i, (d, a) in enumerate(zip(days, amounts))]
    odd = [(90, None, start, 900.0), (91, 7, None, 900.0), (92, 7, start, -900.0), (93, 7, start, None),
           (94, 8, start, 900.0)]
    found = histories.high_purchases(spark.createDataFrame(
        rows + odd, "transaction_id long, customer_id long, fecha_completa timestamp_ntz, monto double"))
    assert sorted((r.transaction_id, r.compras_previas, r.media_previa) for r in found.collect()) == [
        (5, 5, 10.0), (12, 5, 10.0)]
    assert histories.high_purchases(spark.createDataFrame(
        odd[:4], "transaction_id long, customer_id long, fecha_completa timestamp_ntz, monto double")
        ).collect() == []


def test_sessions_over_hours_and_exact_pauses(spark):
    start = datetime(2024, 1, 1, 23, 10)
    minutes = [0, 30, 60, 89, 120, 151, 151, 400]  # pauses of exactly 30, then 31 minutes
    rows = [(1, m % 3 or None, start + timedelta(minutes=m), -1.5 if m else None) for m in minutes]
    found = histories.sessions(spark.createDataFrame(
        rows + [(None, 1, start, 1.0), (2, 1, None, 1.0)],
        "customer_id long, merchant_id long, fecha_completa timestamp_ntz, monto double")).collect()
    assert sorted(((r.inicio - start).seconds // 60, r.compras, r.gasto) for r in found) == [
        (0, 4, -4.5), (120, 1, -1.5), (151, 2, -3.0), (400, 1, -1.5)]


def test_earlier_events_with_ties_gaps_and_missing_values(spark):
    rng = random.Random(2)
    start = datetime(2024, 1, 1)
    rows = [(i, rng.choice(["a", "a", "b", None]),
             rng.choice([None, *(start + timedelta(minutes=m * 25) for m in range(40))]),
             rng.choice([True, False, None])) for i in range(300)]
    found = histories.earlier_events(
        spark.createDataFrame(rows, "id int, who string, t timestamp_ntz, bad boolean"), "who", "t",
        F.col("bad"), "n", "n_bad", "last_bad").collect()
    for row in found:
        before = [r for r in rows if None not in (row.who, row.t, r[2]) and r[1] == row.who
                  and r[2] < row.t]
        bad = [r[2] for r in before if r[3]]
        assert (row.n, row.n_bad, row.last_bad) == (len(before), len(bad), max(bad, default=None))
    assert len(found) == len(rows)


def all_partitions_best(frauds, n, cut_cost):
    def cost(f, m):
        return 2 * sum(k * math.log(m / k) for k in (f, m - f) if k)

    found = []
    for k in range(len(n)):
        for cuts in combinations(range(1, len(n)), k):
            edges = [0, *cuts, len(n)]
            found.append((sum(cost(sum(frauds[a:b]), sum(n[a:b])) for a, b in zip(edges, edges[1:]))
                          + cut_cost * k, k, list(cuts)))
    least = min(found)[0]
    return min((k, cuts) for total, k, cuts in found if total <= least + 1e-6)[1]


def test_best_cuts_match_all_partitions():
    import numpy as np
    rng = random.Random(4)
    for _ in range(150):
        days = rng.randint(1, 9)
        n = [rng.randint(1, 30) for _ in range(days)]
        change = rng.randint(0, days)
        frauds = [sum(rng.random() < (0.1 if d < change else 0.8) for _ in range(m))
                  for d, m in enumerate(n)]
        if rng.random() < 0.3:  # equal halves make ties
            n, frauds = n + n[::-1], frauds + frauds[::-1]
        for cut_cost in (10.0, 2.0):
            assert shifts.best_cuts(np.array(frauds), np.array(n), cut_cost) == all_partitions_best(
                frauds, n, cut_cost)


def test_shift_of_a_tampered_terminal(spark):
    start = datetime(2024, 3, 1, 23, 30)
    rows = [(m, start + timedelta(days=d, minutes=i), int(m == 1 and d >= 6 and i % 2 == 0))
            for m in (1, 2) for d in range(12) for i in range(20)]
    rows += [(None, start, 1), (3, None, 1), (2, start, None)]
    found = shifts.fraud_rate_shifts(spark.createDataFrame(
        rows, "merchant_id long, fecha_completa timestamp_ntz, es_fraude int")).collect()
    assert [tuple(r) for r in found] == [(1, date(2024, 3, 7), 0.0, 50.0)]
