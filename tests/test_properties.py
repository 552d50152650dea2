"""Properties of the operators, edge cases of the expressions and shapes of the plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from centinela.functions import expressions as X
from centinela.operators import ordering as O
from centinela.operators.quality import ValidationError
from centinela.plans import jobs
from centinela.plans import warehouse as W
from centinela.schemas import SOURCES
from centinela.session import scratch_path
from centinela.sources import warehouse_store as store
from centinela.sources.extracts import read_source_extracts


def test_dense_keys_do_not_depend_on_layout(spark, sf_odd):
    customers = read_source_extracts(spark, sf_odd)["customer"]
    a = O.assign_surrogate_keys(customers.repartition(3), ["customerid"], "k", 3)
    b = O.assign_surrogate_keys(customers.orderBy(F.rand(5)).repartition(11), ["customerid"],
                                "k", 7)
    ka = {r["customerid"]: r["k"] for r in a.collect()}
    kb = {r["customerid"]: r["k"] for r in b.collect()}
    assert ka == kb
    assert sorted(ka.values()) == list(range(1, len(ka) + 1))
    assert [ka[c] for c in sorted(ka)] == list(range(1, len(ka) + 1))


def test_identical_rows_take_consecutive_keys(spark):
    # Made-up rows: a repeated natural key with a repeated full row.
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (0, "z")], "k long, v string")
    got = sorted((r["k"], r["v"], r["key"]) for r in
                 O.assign_surrogate_keys(df, ["k"], "key", 3).collect())
    assert got == [(0, "z", 1), (1, "a", 2), (1, "a", 3), (1, "b", 4)]


def test_global_rank_ties_share_and_leave_gaps(spark):
    df = spark.createDataFrame([("a", 9), ("b", 9), ("c", 7), ("d", 1)], "n string, loss int")
    got = {r["n"]: r["r"] for r in O.global_rank(df, "loss", "r", True, 3).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4}


def test_expression_edge_cases(spark):
    # Made-up rows exercising the card rule, rounding and calendar edges.
    rows = spark.createDataFrame([
        (3000000001, 0.80, 2, 23, 160, dt.datetime(2024, 1, 7, 10, 0), "12e"),
        (3000000001, 0.75, 2, 0, 0, dt.datetime(2024, 1, 8, 0, 0), "12f"),
        (3000000001, float("nan"), 2, 1, 3, dt.datetime(2024, 1, 6, 0, 0), "12"),
        (None, None, 3, 2, 3, dt.datetime(2024, 1, 5, 0, 0), "13"),
    ], "c long, s double, t long, p long, w long, ts timestamp_ntz, hid string")
    got = rows.select(
        X.card_token("c", "s", "t").alias("tok"),
        X.exact_percentage("p", "w").alias("pct"),
        X.iso_weekday("ts").alias("dow"),
        X.id_is_even("hid").alias("even"),
        X.minutes_between(F.col("ts") + F.expr("INTERVAL 90 SECONDS"), "ts").alias("gap"),
    ).collect()
    assert got[0]["tok"] == "7997487C49FAF12A"
    assert got[1]["tok"] == got[2]["tok"] == "F99E95E863C5B636"
    assert got[3]["tok"] is None
    assert str(got[0]["pct"]) == "14.38" and got[1]["pct"] is None
    assert str(got[2]["pct"]) == "33.33" and str(got[3]["pct"]) == "66.67"
    assert [r["dow"] for r in got] == [7, 1, 6, 5]
    assert [r["even"] for r in got] == [True, False, True, False]
    assert all(r["gap"] == 1.5 for r in got)
    with pytest.raises(Exception):
        spark.createDataFrame([("12z",)], "hid string").select(X.id_is_even("hid")).collect()


def _tiny_sources(spark, amount: float):
    # Made-up extracts: one customer, one merchant, one transaction.
    data = {
        "records": [(1, 5.0, 10)], "metadata": [(1, dt.datetime(2024, 1, 1), 20)],
        "amount": [(1, amount)], "anomaly": [(1, 0.9)], "fraud_indicators": [(1, 1)],
        "category": [(1, "Food")], "customer": [(10, "Ana", 30, "Calle 1")],
        "activity": [(10, 1.0, dt.datetime(2024, 1, 1))], "suspicious": [(10, 0)],
        "merchant": [(20, "Tienda", "Lima")],
    }
    return {k: spark.createDataFrame(v, SOURCES[k][1]) for k, v in data.items()}


def test_failed_load_leaves_previous_version(spark):
    root = scratch_path(spark, "failing")
    W.load_warehouse(spark, _tiny_sources(spark, 10.0), root)
    first = store.current_version(spark, root)
    with pytest.raises(Exception):
        W.load_warehouse(spark, _tiny_sources(spark, 1e12), root)
    assert store.current_version(spark, root) == first
    assert store.read_version(spark, root).fact_transacciones.count() == 15


def test_duplicate_customer_fails_validation(spark):
    src = _tiny_sources(spark, 10.0)
    src["activity"] = src["activity"].unionByName(src["activity"])
    root = scratch_path(spark, "dupes")
    with pytest.raises(ValidationError):
        W.load_warehouse(spark, src, root)
    assert store.current_version(spark, root) is None


@pytest.mark.parametrize("name", ["purchase_gaps", "customer_rolling_spend", "merchant_fraud_loss",
                                  "category_fraud_rate", "velocity_alerts", "sliced_kpis"])
def test_plans_stay_in_the_jvm_and_never_multiply(spark, sf_small, name):
    plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_previous_purchase_window_is_split_by_time_bucket(spark, sf_small):
    plan = jobs.purchase_gaps(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "_b" in plan and "Window" in plan
