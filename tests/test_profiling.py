"""How the intake reports and sketches spread their work."""

from __future__ import annotations

from centinela.operators import approx, profiling
from centinela.schemas import SOURCES


def test_references_are_counted_without_a_join(spark):
    src = {name: spark.createDataFrame([], schema) for name, (_stem, schema) in SOURCES.items()}
    src["records"] = spark.createDataFrame([(1, 0.0, 5), (2, 0.0, 6), (3, 0.0, 6)], SOURCES["records"][1])
    src["customer"] = spark.createDataFrame([(5, "n", 30, "a")], SOURCES["customer"][1])
    src["amount"] = spark.createDataFrame([(1, 2.0), (9, 2.0), (None, 2.0)], SOURCES["amount"][1])
    found = profiling.orphan_references(src)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("amount", 9, 1), ("records.customerid", 6, 2)]


def test_a_merchant_is_sketched_in_one_task(spark):
    rows = spark.range(1000).selectExpr("id % 10 AS merchant_id", "id % 50 AS customer_id")
    found = approx.distinct_customers_per_merchant(rows)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "REPARTITION_BY_NUM" in plan
    assert {r["clientes"] for r in found.collect()} == {5.0}
