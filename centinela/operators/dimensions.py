"""The three dimensions of the star schema and the customer upsert.

Dimensions keep no history: a load replaces them, and the upsert overwrites
changed attributes in place while keeping every existing surrogate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centinela.functions import expressions as X
from centinela.operators.ordering import assign_surrogate_keys
from centinela.operators.staging import Augmentation

CUSTOMER_COLUMNS = ("cliente_key", "customer_id", "nombre", "edad", "direccion",
                    "saldo_cuenta", "ultimo_login", "es_sospechoso")
MERCHANT_COLUMNS = ("comercio_key", "merchant_id", "nombre_comercio", "ubicacion")
TIME_COLUMNS = ("tiempo_key", "fecha_completa", "anio", "mes", "dia", "hora", "minuto",
                "dia_semana", "es_fin_de_semana")


def customer_rows(src: dict[str, DataFrame]) -> DataFrame:
    """Customers left-joined to account activity, then to the suspicious flag, unkeyed.

    Every match makes its own row; activity or flags of unknown customers are
    ignored. Text is kept exactly as given and a missing flag is 0. The balance
    stays unrounded until the rows are typed for writing (``type_customers``),
    so bound checks can report an overflow instead of failing on it.
    ``customerid`` is kept for key order.
    """
    joined = (src["customer"]
              .join(src["activity"], "customerid", "left")
              .join(src["suspicious"], "customerid", "left"))
    return joined.select(
        "customerid",
        F.col("customerid").cast("string").alias("customer_id"),
        F.col("name").alias("nombre"),
        F.col("age").alias("edad"),
        F.col("address").alias("direccion"),
        F.col("accountbalance").alias("saldo_cuenta"),
        F.col("lastlogin").alias("ultimo_login"),
        F.coalesce(F.col("suspiciousflag"), F.lit(0)).cast(T.IntegerType()).alias("es_sospechoso"),
    )


def keyed_customers(src: dict[str, DataFrame]) -> DataFrame:
    """Customer rows with dense keys in customer id order, balance unrounded."""
    keyed = assign_surrogate_keys(customer_rows(src), ["customerid"], "cliente_key")
    return keyed.select(*CUSTOMER_COLUMNS)


def type_customers(keyed: DataFrame) -> DataFrame:
    """Rounds the balance half away from zero to ``decimal(12,2)``; overflow fails."""
    return keyed.withColumn("saldo_cuenta", X.round_money("saldo_cuenta", "saldo_cuenta"))


def build_customer_dimension(src: dict[str, DataFrame]) -> DataFrame:
    """``dim_clientes`` with dense keys in customer id order, in warehouse types."""
    return type_customers(keyed_customers(src))


def build_merchant_dimension(src: dict[str, DataFrame]) -> DataFrame:
    """``dim_comercios``: one row per merchant, name and location exactly as given."""
    rows = src["merchant"].select(
        "merchantid",
        F.col("merchantid").cast("string").alias("merchant_id"),
        F.col("merchantname").alias("nombre_comercio"),
        F.col("location").alias("ubicacion"),
    )
    keyed = assign_surrogate_keys(rows, ["merchantid"], "comercio_key")
    return keyed.select(*MERCHANT_COLUMNS)


def staged_timestamps(src: dict[str, DataFrame], aug: Augmentation = Augmentation(),
                      assembled: DataFrame | None = None) -> DataFrame:
    """Distinct timestamps of all staged copies, before any row is dropped.

    Only metadata rows whose id has a record count, orphans included. Distinct
    base timestamps are found first (a left-semi join with the records, then an
    aggregate), so the copies are generated from a set bounded by the clock's
    resolution rather than by the number of transactions. Copies are whole days apart, so equal ones
    have the same time of day: the base timestamps are dealt out by it, and no copy moves afterwards.
    ``assembled`` may hold the assembled rows; they have the same timestamps and need no join.
    """
    clock = F.pmod(X.epoch_micros("timestamp"), F.lit(X.MICROS_PER_DAY))
    rows = (src["metadata"].select("transactionid", "timestamp")
            .join(src["records"].select("transactionid"), "transactionid", "left_semi")
            if assembled is None else assembled)
    base = (rows.where(F.col("timestamp").isNotNull())
            .select("timestamp", clock.alias("_clock")).repartition("_clock").distinct())
    shifts = base.withColumn("copia", F.explode(F.sequence(F.lit(0), F.lit(aug.copies - 1))))
    return shifts.select(
        X.shift_days("timestamp", F.col("copia") * F.lit(aug.day_step)).alias("fecha_completa"),
        "_clock").distinct().drop("_clock")


def calendar_parts(ts_rows: DataFrame) -> DataFrame:
    ts = F.col("fecha_completa")
    return ts_rows.select(
        *ts_rows.columns,
        F.year(ts).alias("anio"),
        F.month(ts).alias("mes"),
        F.dayofmonth(ts).alias("dia"),
        F.hour(ts).alias("hora"),
        F.minute(ts).alias("minuto"),
        X.iso_weekday(ts).alias("dia_semana"),
        X.is_weekend(X.iso_weekday(ts)).alias("es_fin_de_semana"),
    )


def build_time_dimension(src: dict[str, DataFrame], aug: Augmentation = Augmentation(),
                         assembled: DataFrame | None = None) -> DataFrame:
    """``dim_tiempo``: one row per distinct staged timestamp, keyed by it, with calendar parts."""
    keyed = staged_timestamps(src, aug, assembled).withColumn(
        "tiempo_key", X.time_key("fecha_completa"))
    return calendar_parts(keyed).select(*TIME_COLUMNS)


def upsert_customer_dimension(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changed customer rows into ``dim_clientes`` by ``customer_id``.

    ``changes`` holds unkeyed customer rows (the columns of ``dim_clientes``
    without ``cliente_key``). Matched customers take the new attributes and keep
    their key; new customers get dense keys above the current maximum; customers
    absent from ``changes`` are kept as they are. Old values are overwritten.
    """
    attrs = [c for c in CUSTOMER_COLUMNS if c != "cliente_key"]
    keys = current.select("cliente_key", "customer_id")
    matched = changes.join(keys, "customer_id", "inner").select(*CUSTOMER_COLUMNS)
    untouched = current.join(changes.select("customer_id"), "customer_id", "left_anti") \
        .select(*CUSTOMER_COLUMNS)
    fresh = changes.join(keys, "customer_id", "left_anti")
    top = current.agg(F.coalesce(F.max("cliente_key"), F.lit(0)).alias("m")).first()["m"]
    fresh_keyed = assign_surrogate_keys(
        fresh.withColumn("_num", F.col("customer_id").try_cast("long")),
        ["_num", "customer_id"], "cliente_key")
    inserted = fresh_keyed.select(
        (F.col("cliente_key") + F.lit(int(top))).alias("cliente_key"), *attrs)
    return matched.unionByName(untouched).unionByName(inserted)
