"""Automatic prevention rules on past purchases, and the cases that await a verdict."""

from __future__ import annotations

import tempfile

import pytest

from centinela.plans import jobs, prevention
from tests.compare import compare_rows, duckdb_over

SCHEMA = ("transaction_id long, customer_id long, monto double, es_fraude int, es_sospechoso int, "
          "puntaje boolean, velocidad boolean, perfil boolean")


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.prevention_rule_backtest, prevention.RULE_BACKTEST_SQL),
    (jobs.pending_fraud_cases, prevention.PENDING_CASES_SQL)])
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    expected = duckdb_over(folder).execute(sql).fetchall()
    assert expected and not compare_rows(job(spark, folder).collect(), expected)


def test_frauds_that_only_one_rule_catches(spark):
    rows = [(1, 1, 10.0, 1, 0, True, False, False), (2, 1, 20.0, 1, 1, True, False, True),
            (3, 2, 40.0, 0, 1, False, False, True), (4, None, 80.0, 1, 0, False, False, False),
            (5, 2, 160.0, None, 1, True, False, True)]
    found = {r[0]: tuple(r[1:]) for r in
             prevention.rule_backtest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"puntaje": (3, 2, 30.0, 1, 2 / 3, 2 / 3), "velocidad": (0, 0, 0.0, 0, None, 0.0),
                     "perfil": (3, 1, 20.0, 0, 1 / 3, 1 / 3), "cualquiera": (4, 2, 30.0, 1, 0.5, 2 / 3)}
    nothing = prevention.rule_backtest(spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r)[1:] for r in nothing] == [(0, 0, 0.0, 0, None, None)] * 4


def test_new_cases_replace_those_of_the_last_run(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(1, 1, 10.0, None, 0, True, False, False), (2, 2, 20.0, None, 1, False, True, True),
            (3, 2, 5.0, 1, 1, False, True, True), (4, 3, 5.0, 0, 0, True, True, False)]
    for known, expected in ((rows, [(1, 1, 10.0, 1, 0, 0, 0), (2, 1, 20.0, 0, 1, 1, 1)]),
                            (rows[1:], [(2, 1, 20.0, 0, 1, 1, 1)]), ([], [])):
        prevention.publish_cases(
            prevention.pending_cases(spark.createDataFrame(known, SCHEMA)), root)
        assert sorted(tuple(r) for r in prevention.open_cases(spark, root).collect()) == expected
