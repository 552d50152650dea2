"""Unusual purchases stand out without labels."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np

from centinela.operators import isolation

SCHEMA = "transaction_id long, customer_id long, fecha_completa timestamp_ntz, monto double"


def test_rows_far_from_the_rest_need_few_splits():
    random_rows = np.random.default_rng(1)
    one, two = (isolation.grow_tree(np.arange(n, dtype=float)[:, None], random_rows) for n in (1, 2))
    assert one[2][0] == 0 and set(two[2][two[2] > 0]) == {1}
    rows = np.vstack([random_rows.standard_normal((255, 2)), [[9.0, -9.0]]])
    lengths = np.zeros(len(rows))
    for _ in range(50):
        feature, value, length = isolation.grow_tree(rows, random_rows)
        for i, row in enumerate(rows):
            node = 0
            while node < len(value):
                node = 2 * node + 1 + int(row[feature[node]] > value[node])
            lengths[i] += length[node - len(value)]
    assert lengths.argmin() == 255
    assert lengths[255] < lengths[:255].mean() / 2


def test_unusual_purchases_come_first_and_scores_repeat(spark):
    rng = random.Random(3)
    noon = datetime(2024, 1, 1, 12)
    rows = [(i, i % 40 or None, noon + timedelta(days=i % 60, minutes=rng.randrange(-240, 240)),
             rng.lognormvariate(3, 0.5)) for i in range(3000)]
    strange = [(9000, 5, noon, 50_000.0), (9001, 6, noon, -400.0)]
    at_night = [(9100 + i, i, noon + timedelta(days=i, hours=15), 20.0) for i in range(15)]
    missing = [(9003, 1, None, 5.0), (9004, 1, noon, None), (9005, 1, noon, float("nan"))]
    frame = spark.createDataFrame(rows + strange + at_night + missing, SCHEMA)
    scores = {r[0]: r[1] for r in isolation.unusual_purchases(frame).collect()}
    assert len(scores) == len(rows + strange + at_night) and all(0 < s < 1 for s in scores.values())
    order = sorted(scores, key=scores.get, reverse=True)
    assert {9000, 9001} <= set(order[:30])
    assert np.mean([order.index(i) for i, *_ in at_night]) < 0.05 * len(order)
    again = isolation.unusual_purchases(frame.repartition(7)).collect()
    assert {r[0]: r[1] for r in again} == scores


def test_no_purchase_and_equal_purchases(spark):
    noon = datetime(2024, 1, 1, 12)
    assert isolation.unusual_purchases(spark.createDataFrame([], SCHEMA)).collect() == []
    for n in (1, 5):
        found = isolation.unusual_purchases(
            spark.createDataFrame([(i, None, noon, 1.0) for i in range(n)], SCHEMA)).collect()
        assert len({r.rareza for r in found}) == 1 and len(found) == n
