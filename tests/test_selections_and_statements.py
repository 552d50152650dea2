"""Category selections, the analytical SQL statements, emptied tables and refused appends."""

from __future__ import annotations

from decimal import Decimal

import pytest

from centinela.plans import analytical_statements as AS
from centinela.plans import jobs, warehouse
from centinela.plans import reports as R
from centinela.sources import catalog
from centinela.sources import warehouse_store as store
from centinela.sources.tables import AppendError, append_by_name


@pytest.fixture(scope="module")
def loaded(spark, sf_odd, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("load") / "warehouse")
    warehouse.run_fraud_warehouse_load(spark, sf_odd, root)
    return root


@pytest.mark.parametrize("statement, report", [
    (AS.PURCHASE_VELOCITY, R.purchase_velocity),
    (AS.MERCHANT_RISK_RANKING, R.merchant_risk_ranking),
    (AS.CATEGORY_FRAUD_RATE, R.category_fraud_rate)])
def test_statements_by_table_name_give_the_reports_rows(spark, loaded, statement, report):
    catalog.register_tables(spark, loaded, "statements_test")
    found = AS.run_statement(spark, statement, "statements_test")
    expected = report(store.read_version(spark, loaded))
    assert found.columns == expected.columns
    assert found.collect() == expected.collect()


@pytest.mark.parametrize("selection", [None, [], ["Online"], ["Online", None], [None],
                                       ["online", "Retail", "absent"]])
def test_selected_categories(spark, loaded, selection):
    wh = store.read_version(spark, loaded)
    rows = [r for r in wh.fact_transacciones.collect()
            if selection is None or r.categoria in selection]
    kpis = R.sliced_kpis(wh, selection).first()
    assert kpis.volumen_operaciones == len(rows)
    assert kpis.capital_auditado == sum((r.monto for r in rows), Decimal("0.00"))
    assert kpis.incidentes_confirmados == sum(r.es_fraude for r in rows)
    rates = {r.categoria: (r.total, r.fraudes) for r in R.sliced_category_rates(
        wh, selection).collect()}
    assert rates == {c: (sum(r.categoria == c for r in rows),
                         sum(r.es_fraude for r in rows if r.categoria == c))
                     for c in {r.categoria for r in rows} - {None}}
    loss = {}
    names = {r.comercio_key: r.nombre_comercio for r in wh.dim_comercios.collect()}
    for r in rows:
        if r.es_fraude == 1 and names[r.comercio_key] is not None:
            loss[names[r.comercio_key]] = loss.get(names[r.comercio_key], 0) + r.monto
    assert [tuple(r) for r in R.sliced_top_merchants(wh, selection).collect()] == sorted(
        loss.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:5]


def test_full_refresh_empties_all_tables_in_one_version(spark, sf_small, tmp_path):
    root = str(tmp_path / "warehouse")
    warehouse.run_fraud_warehouse_load(spark, sf_small, root)
    before = store.read_version(spark, root)
    counts = {r.tabla: r.filas for r in store.full_refresh(spark, root).collect()}
    assert counts == dict.fromkeys(["dim_clientes", "dim_comercios", "dim_tiempo",
                                    "fact_transacciones"], 0)
    emptied = store.read_version(spark, root)
    assert emptied.version != before.version
    for name, table in emptied.tables().items():
        assert table.schema == before.tables()[name].schema
    # A reader of the earlier version still has all of its rows, and a reload starts from nothing.
    n = before.fact_transacciones.count()
    warehouse.run_fraud_warehouse_load(spark, sf_small, root)
    assert store.read_version(spark, root).fact_transacciones.count() == n > 0


@pytest.mark.parametrize("batch, message", [
    ("SELECT 1L AS id, 'x' AS other", "other"),
    ("SELECT 1L AS id, 'abc' AS amount", "amount"),
    ("SELECT 5000000000L AS small", "small")])
def test_refused_appends_leave_the_table_as_it_was(spark, tmp_path, batch, message):
    path = str(tmp_path / "table")
    spark.sql("SELECT 7L AS id, 1.5D AS amount, 3 AS small").write.parquet(path)
    with pytest.raises(AppendError, match=message):
        append_by_name(spark, spark.sql(batch), path)
    assert spark.read.parquet(path).collect() == [(7, 1.5, 3)]
    added = append_by_name(spark, spark.sql("SELECT 8L AS ID, '2.5' AS Amount"), path)
    assert added.orderBy("id").collect() == [(7, 1.5, 3), (8, 2.5, None)]


def test_sequence_reports_join_the_fact_once(spark, sf_small):
    for job in (jobs.purchase_gaps, jobs.velocity_alerts, jobs.impossible_travel,
                jobs.dormant_reactivation, jobs.customer_rolling_spend):
        plan = job(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        customers = [x for x in plan.splitlines() if "Relation" in x and "direccion" in x]
        assert len(customers) == 1, job.__name__
