"""Loads of a few hand-written extracts: what is refused, what is published and how it is named."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from centinela.functions import expressions as X
from centinela.operators import dimensions as D
from centinela.operators import quality as Q
from centinela.operators import staging
from centinela.plans import reports as R
from centinela.plans import warehouse as W
from centinela.schemas import SOURCES, WAREHOUSE_TABLES
from centinela.session import scratch_path
from centinela.sources import catalog, extracts
from centinela.sources import warehouse_store as store

NOON = dt.datetime(2024, 1, 1, 12)


def _extracts(spark, amount=10.0, first_id=1):
    """Three purchases of two customers at two merchants; the second one is a fraud."""
    ids = [first_id, first_id + 1, first_id + 2]
    rows = {
        "records": [{"transactionid": i, "amount": 0.0, "customerid": c}
                    for i, c in zip(ids, (1, 1, 2))],
        "metadata": [{"transactionid": i, "timestamp": NOON + dt.timedelta(minutes=i - first_id),
                      "merchantid": m} for i, m in zip(ids, (7, 8, 7))],
        "amount": [{"transactionid": i, "transactionamount": amount} for i in ids],
        "anomaly": [{"transactionid": i, "anomalyscore": 0.5} for i in ids],
        "fraud_indicators": [{"transactionid": ids[1], "fraudindicator": 1}],
        "category": [{"transactionid": i, "category": "Food"} for i in ids],
        "customer": [{"customerid": c, "name": f"n{c}", "age": 30,
                      "address": 'Calle "Sol", 3\nMadrid '} for c in (1, 2)],
        "activity": [{"customerid": 1, "accountbalance": 5.0, "lastlogin": NOON}],
        "suspicious": [{"customerid": 2, "suspiciousflag": 1}],
        "merchant": [{"merchantid": m, "merchantname": "Bar", "location": "Vigo"} for m in (7, 8)],
    }
    return {name: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields)
                                         for r in rows[name]], schema)
            for name, (_stem, schema) in SOURCES.items()}


@pytest.fixture(scope="module")
def loaded(spark):
    root = scratch_path(spark, "small")
    return root, W.load_warehouse(spark, _extracts(spark), root).collect()


def test_counts_cover_every_output(loaded):
    assert dict(map(tuple, loaded[1])) == {
        "dim_clientes": 2, "dim_comercios": 2, "dim_tiempo": 45, "fact_staged": 45,
        "fact_transacciones": 45, "rechazos": 0}


def test_an_oversized_amount_fails_the_bounds_check(spark, loaded):
    root = loaded[0]
    before = store.published_versions(spark, root)
    with pytest.raises(Q.ValidationError, match="bounds"):
        W.load_warehouse(spark, _extracts(spark, amount=9.99e9), root)  # the last copies overflow
    assert store.published_versions(spark, root) == before


def test_every_check_reports_its_violation(spark):
    time = dict(tiempo_key=1, fecha_completa=NOON, anio=2024, mes=1, dia=1, hora=12, minuto=0,
                dia_semana=1, es_fin_de_semana=False)
    fact = dict(transaction_id="1", cliente_key=1, comercio_key=1, tiempo_key=1)
    rows = {
        "dim_clientes": [dict(cliente_key=1, customer_id="1", nombre="x" * 101)],
        "dim_comercios": [dict(comercio_key=1, merchant_id="7"),
                          dict(comercio_key=2, merchant_id="7")],
        "dim_tiempo": [time],
        "fact_transacciones": [dict(fact, transaccion_key=1, monto=None),
                               dict(fact, transaccion_key=2, monto=Decimal(1), cliente_key=5)],
    }
    tables = {}
    for name, schema in WAREHOUSE_TABLES.items():
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        tables[name] = spark.createDataFrame(
            [tuple(r.get(f.name) for f in schema.fields) for r in rows[name]], columns)
    assert [tuple(r) for r in Q.check_not_null(tables).where("nulos > 0").collect()] == [
        ("fact_transacciones", "monto", 1)]
    assert [tuple(r) for r in Q.check_unique(tables).collect()] == [
        ("dim_comercios", "merchant_id", "7", 2)]
    assert [tuple(r) for r in Q.check_foreign_keys(tables).collect()] == [("cliente_key", 5, 1)]
    assert [tuple(r) for r in Q.check_bounds(tables).collect()] == [
        ("dim_clientes", "nombre", "x" * 101, "longitud")]


def test_keys_are_checked_without_gathering_or_moving_the_fact(spark, loaded):
    tables = store.read_version(spark, loaded[0]).tables()
    plan = Q.check_foreign_keys(tables)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Broadcast" not in plan
    twice = tables["fact_transacciones"].unionByName(tables["fact_transacciones"].limit(1))
    found = Q.check_unique({**tables, "fact_transacciones": twice}).collect()
    assert [(r["columna"], r["veces"]) for r in found] == [("transaccion_key", 2)]


def test_clean_keys_are_checked_by_bits_and_a_missing_or_repeated_time_is_found(spark, loaded):
    tables = store.read_version(spark, loaded[0]).tables()
    plan = Q.check_foreign_keys(tables)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    times = tables["dim_tiempo"]
    first = times.orderBy("tiempo_key").first()
    missing = Q.check_foreign_keys({**tables, "dim_tiempo": times.where(F.col("tiempo_key") != first[0])})
    assert [tuple(r) for r in missing.collect()] == [("tiempo_key", first[0], 1)]
    twice = times.unionByName(times.where(F.col("tiempo_key") == first[0]))
    found = Q.check_unique({**tables, "dim_tiempo": twice}).collect()
    assert {(r["columna"], r["veces"]) for r in found} == {("tiempo_key", 2), ("fecha_completa", 2)}


def test_copies_are_stored_compactly_and_their_times_do_not_move(spark, loaded):
    files = store.read_version(spark, loaded[0]).fact_transacciones.inputFiles()
    part = pq.ParquetFile(files[0].removeprefix("file://")).metadata.row_group(0).column(0)
    assert part.compression == "ZSTD"
    plan = D.staged_timestamps(_extracts(spark))._jdf.queryExecution().executedPlan().toString()
    copied = plan.split("== Initial Plan ==")[-1].split("Generate")[0]
    assert "Exchange" not in copied


def test_the_wide_view_never_sorts_the_fact(spark, loaded):
    wh = store.read_version(spark, loaded[0])
    many = R.wide_transaction_view(wh, few=1)
    plan = many._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert sorted(many.collect()) == sorted(R.wide_transaction_view(wh).collect())


def test_money_is_rounded_half_away_from_zero_and_an_overflow_fails(spark):
    amounts = [0.125, -0.005, 2.675, 9999999999.994, None, float("nan")]
    rows = spark.createDataFrame([(x,) for x in amounts], "x double")
    assert [r["x"] for r in rows.select(X.round_money("x").alias("x")).collect()] == [
        Decimal("0.13"), Decimal("-0.01"), Decimal("2.68"), Decimal("9999999999.99"), None, None]
    with pytest.raises(Exception, match="monto overflows"):
        spark.createDataFrame([(9999999999.995,)], "x double").select(X.round_money("x")).collect()


def test_a_load_begun_on_an_older_version_is_refused(spark, loaded):
    with pytest.raises(store.StaleVersionError):
        store.publish(spark, loaded[0], store.new_version_id(), parent="an older version")


def test_ids_of_a_batch_lie_within_one_stride_of_all_loaded_ones(spark, loaded):
    with pytest.raises(ValueError, match="stride"):
        W.merge_warehouse_batch(spark, _extracts(spark, first_id=10**13 + 1), loaded[0])


def test_a_later_batch_adds_only_new_members_and_moves_its_keyed_rows_once(spark, monkeypatch):
    root, plans, write = scratch_path(spark, "batches"), {}, W.written
    W.load_warehouse(spark, _extracts(spark), root)

    def recorded(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return write(df, label)

    monkeypatch.setattr(W, "written", recorded)
    later = _extracts(spark, first_id=4)
    for name, row in (("customer", (3, "n3", 40, "Lugo")), ("activity", (3, 7.5, NOON)),
                      ("merchant", (9, "Pub", "Lugo"))):
        later[name] = later[name].unionByName(spark.createDataFrame([row], SOURCES[name][1]))
    W.merge_warehouse_batch(spark, later, root)
    merged = store.read_version(spark, root)
    assert sorted(map(tuple, merged.dim_clientes.select(
        "cliente_key", "customer_id", "saldo_cuenta", "es_sospechoso").collect()), key=str) == [
        (1, "1", Decimal("5.00"), 0), (2, "2", None, 1), (3, "3", Decimal("7.50"), 0)]
    assert sorted(map(tuple, merged.dim_comercios.select("comercio_key", "merchant_id").collect())) == [
        (1, "7"), (2, "8"), (3, "9")]
    assert (merged.fact_transacciones.count(), merged.dim_tiempo.count()) == (90, 45)
    assert "SortMergeJoin [customerid" in plans["keyed"] and "REBALANCE" not in plans["keyed"]


def test_assembled_rows_have_the_staged_timestamps(spark):
    src = _extracts(spark)
    src["records"] = src["records"].where("transactionid > 1")  # the first timestamp has no record
    alone, reused = D.staged_timestamps(src), D.staged_timestamps(
        src, assembled=staging.assemble_transactions(src))
    assert reused.count() == 30 and sorted(alone.collect()) == sorted(reused.collect())
    assert "Join" not in D.staged_timestamps(
        src, assembled=src["metadata"])._jdf.queryExecution().executedPlan().toString()


def test_tables_answer_sql_by_name(spark, loaded):
    for _ in range(2):  # naming them again replaces the names
        catalog.register_tables(spark, loaded[0])
    found = spark.sql(f"""
        SELECT c.nombre_comercio, sum(f.monto) AS perdida, count(*) AS n
        FROM {catalog.SCHEMA}.fact_transacciones f
        JOIN {catalog.SCHEMA}.dim_comercios c ON f.comercio_key = c.comercio_key
        WHERE f.es_fraude = 1 GROUP BY 1""").collect()
    assert [tuple(r) for r in found] == [("Bar", Decimal("155.25"), 15)]
    described = {(r["tabla"], r["columna"]): r for r in catalog.describe_tables(spark).collect()}
    assert described["dim_clientes", "saldo_cuenta"]["llenos"] == 1
    assert described["fact_transacciones", "monto"]["tipo"] == "decimal(12,2)"


def test_slice_summary_adds_up(spark, loaded):
    rows = R.dashboard_slice_summary(store.read_version(spark, loaded[0])).collect()
    assert [tuple(r) for r in rows] == [
        ("Food", "Bar", 45, Decimal("465.75"), 15, Decimal("155.25"), 45, Decimal("22.5000"))]


def test_exposure_ends_with_the_first_fraud(spark):
    rows = R.common_point_of_compromise(_extracts(spark)).collect()
    # Customer 1 bought at 7 before the fraud at 8, customer 2 at 7 without ever meeting one.
    assert [tuple(r) for r in rows] == [(7, 2, 1, 50.0)]


def _write_csv(spark, src, **changed):
    folder = scratch_path(spark, "csv")
    for name, df in src.items():
        df = changed.get(name, df)
        times = [c for c, t in df.dtypes if t == "timestamp_ntz"]
        df = df.withColumns({c: df[c].cast("string") for c in times}) if times else df
        df.write.option("header", True).option("escape", '"').option(
            "ignoreTrailingWhiteSpace", False).csv(f"{folder}/{SOURCES[name][0]}.csv")
    return folder


def test_csv_extracts_keep_quoted_text_and_times(spark):
    src = _extracts(spark)
    found = extracts.read_source_extracts(spark, _write_csv(spark, src), "csv")
    for name in ("customer", "metadata", "activity"):
        assert sorted(found[name].collect()) == sorted(src[name].collect())


def test_bad_csv_extracts_name_what_is_wrong(spark):
    src = _extracts(spark)
    amounts = src["amount"].selectExpr("transactionid", "'much' AS transactionamount")
    folder = _write_csv(spark, src, amount=amounts, merchant=src["merchant"].drop("location"))
    with pytest.raises(Exception, match="transactionamount"):
        extracts.read_extract(spark, folder, "amount", "csv").collect()
    with pytest.raises(extracts.MissingExtractError, match="location"):
        extracts.read_extract(spark, folder, "merchant", "csv")
    with pytest.raises(extracts.MissingExtractError, match="merchant"):
        extracts.read_extract(spark, f"{folder}/nowhere", "merchant", "csv")


def test_a_changed_extract_changes_the_fingerprint(spark):
    folder = scratch_path(spark, "extracts")
    src = _extracts(spark)
    for name, df in src.items():
        df.write.parquet(f"{folder}/{SOURCES[name][0]}.parquet")
    first = extracts.files_fingerprint(spark, folder)
    assert extracts.files_fingerprint(spark, folder) == first
    src["records"].write.mode("append").parquet(f"{folder}/{SOURCES['records'][0]}.parquet")
    assert extracts.files_fingerprint(spark, folder) != first
