"""Totals kept from batch to batch equal the totals of everything that has arrived."""

from __future__ import annotations

import random
import tempfile

import pytest

from centinela.operators import running_totals as RT
from centinela.sources import warehouse_store as store

SCHEMA = "transaction_id long, categoria string, es_fraude int, monto double"


def totals(spark, root):
    return {r.categoria: (r.transacciones, r.fraudes, r.monto)
            for r in RT.category_totals(spark, root).collect()}


def expected(rows):
    found = {}
    for _, category, fraud, amount in set(rows):
        n, frauds, total = found.get(category, (0, 0, 0.0))
        found[category] = (n + 1, frauds + fraud, total + amount)
    return found


def test_batches_with_repeated_rows_and_a_stop_midway(spark, monkeypatch):
    rng = random.Random(4)
    rows = [(i, category, i % 7 == 0, float(i % 50)) for i in range(-40, 400)
            for category in rng.sample(["Food", " Food", "Travel", None], rng.choice([1, 1, 2]))]
    rows = [(i, c, int(f), a) for i, c, f, a in rows]
    late = [i for i in range(-40, 400) if i % 3 == 0]
    first = [r for r in rows if r[0] not in late and r[0] < 300]
    second = [r for r in rows if r[0] in late or r[0] >= 250]  # and some of the first once more
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert totals(spark, root) == {}

    RT.merge_category_totals(spark.createDataFrame(first * 2, SCHEMA), root)
    assert totals(spark, root) == expected(first)

    batch = spark.createDataFrame(second, SCHEMA)
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            RT.merge_category_totals(batch, root)
    assert totals(spark, root) == expected(first)

    for again in (batch, batch, batch.limit(0)):
        RT.merge_category_totals(again, root)
        assert totals(spark, root) == expected(rows)
