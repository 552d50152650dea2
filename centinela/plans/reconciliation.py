"""Reconciles a loaded warehouse with its sources, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centinela.functions import expressions as X
from centinela.operators.staging import BASE_ONLY, stage_fact
from centinela.session import written
from centinela.sources.warehouse_store import Warehouse

_PARTS = {"transacciones": "monto", "filas_repetidas": "monto_repetido",
          "filas_rechazadas": "monto_rechazado", "filas_cargadas": "monto_cargado"}


def reconcile_load(src: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Per day: what the sources hold, what repeats add, what was rejected and what was loaded.

    transacciones and monto count each transaction of the sources once. filas_repetidas are the rows
    that repeats and several matches add to them. filas_rechazadas and filas_cargadas are read from the
    written tables, so transactions + repeats - rejected = loaded holds only if the load lost and made up
    nothing, in rows and in money. Shifted copies are left out; their ids lie above all of the sources'.
    dia is null for transactions without a time. Amounts are rounded as the load rounds them, and a
    missing one is 0.
    """
    money = F.coalesce(X.round_money("monto"), F.lit(0).cast("decimal(12,2)"))
    known = written(
        stage_fact(src, BASE_ONLY).select(
            "transaction_id", F.to_date("fecha_completa").alias("dia"), money.alias("monto"))
        .groupBy("transaction_id", "dia").agg(
            F.count(F.lit(1)).alias("filas"), F.max("monto").alias("monto"),
            F.sum("monto").alias("total")), "known")
    last = known.agg(F.max("transaction_id")).first()[0]

    def part(rows: DataFrame, name: str, count: Column, amount: str | Column) -> DataFrame:
        return rows.groupBy("dia").agg(F.sum(count).alias(name), F.sum(amount).alias(_PARTS[name]))

    loaded = wh.fact_transacciones.where(
        F.col("transaction_id").cast("long") <= F.lit(last)).withColumn(
        "dia", F.to_date(X.key_time("tiempo_key")))
    rejected = wh.rechazos.where(F.col("transaction_id") <= F.lit(last)).select(
        F.col("transaction_id").alias("id"), F.to_date("fecha_completa").alias("dia")).join(
        known.select("transaction_id", F.col("dia").alias("known_dia"), "monto"),
        (F.col("id") == F.col("transaction_id")) & F.col("dia").eqNullSafe(F.col("known_dia")))
    found = part(known, "transacciones", F.lit(1), "monto")
    for other in (
            part(known, "filas_repetidas", F.col("filas") - 1, F.col("total") - F.col("monto")),
            part(rejected, "filas_rechazadas", F.lit(1), "monto"),
            part(loaded, "filas_cargadas", F.lit(1), "monto")):
        found = found.unionByName(other, allowMissingColumns=True)
    return found.groupBy("dia").agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
        for pair in _PARTS.items() for name, kind in zip(pair, ("long", "decimal(22,2)"))])
