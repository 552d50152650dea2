"""Source and warehouse schemas.

Source column names are the extract headers in lower case; warehouse column
names keep the Spanish names of the published star schema, since reports and
dashboards bind to them.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(12, 2)
SCORE = T.DecimalType(6, 4)


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


# Source name -> (table file stem, schema). The first column is each extract's id.
SOURCES: dict[str, tuple[str, T.StructType]] = {
    "records": ("transaction_records", _struct(
        ("transactionid", LONG, True), ("amount", DOUBLE, True), ("customerid", LONG, True))),
    "metadata": ("transaction_metadata", _struct(
        ("transactionid", LONG, True), ("timestamp", TS, True), ("merchantid", LONG, True))),
    "amount": ("amount_data", _struct(
        ("transactionid", LONG, True), ("transactionamount", DOUBLE, True))),
    "anomaly": ("anomaly_scores", _struct(
        ("transactionid", LONG, True), ("anomalyscore", DOUBLE, True))),
    "fraud_indicators": ("fraud_indicators", _struct(
        ("transactionid", LONG, True), ("fraudindicator", INT, True))),
    "category": ("transaction_category_labels", _struct(
        ("transactionid", LONG, True), ("category", STRING, True))),
    "customer": ("customer_data", _struct(
        ("customerid", LONG, True), ("name", STRING, True), ("age", INT, True),
        ("address", STRING, True))),
    "activity": ("account_activity", _struct(
        ("customerid", LONG, True), ("accountbalance", DOUBLE, True),
        ("lastlogin", TS, True))),
    "suspicious": ("suspicious_activity", _struct(
        ("customerid", LONG, True), ("suspiciousflag", INT, True))),
    "merchant": ("merchant_data", _struct(
        ("merchantid", LONG, True), ("merchantname", STRING, True), ("location", STRING, True))),
}

TRANSACTION_SOURCES = ("records", "metadata", "amount", "anomaly", "fraud_indicators", "category")
MASTER_SOURCES = ("customer", "activity", "suspicious", "merchant")

DIM_CLIENTES = _struct(
    ("cliente_key", LONG, False), ("customer_id", STRING, False), ("nombre", STRING, True),
    ("edad", INT, True), ("direccion", STRING, True), ("saldo_cuenta", MONEY, True),
    ("ultimo_login", TS, True), ("es_sospechoso", INT, True))

DIM_COMERCIOS = _struct(
    ("comercio_key", LONG, False), ("merchant_id", STRING, False),
    ("nombre_comercio", STRING, True), ("ubicacion", STRING, True))

DIM_TIEMPO = _struct(
    ("tiempo_key", LONG, False), ("fecha_completa", TS, False), ("anio", INT, False),
    ("mes", INT, False), ("dia", INT, False), ("hora", INT, False), ("minuto", INT, False),
    ("dia_semana", INT, False), ("es_fin_de_semana", BOOL, False))

FACT_TRANSACCIONES = _struct(
    ("transaccion_key", LONG, False), ("transaction_id", STRING, False),
    ("cliente_key", LONG, False), ("comercio_key", LONG, False), ("tiempo_key", LONG, False),
    ("monto", MONEY, False), ("anomaly_score", SCORE, True), ("categoria", STRING, True),
    ("es_fraude", INT, True), ("tarjeta_simulada_hash", STRING, True))

REJECTS = _struct(
    ("transaction_id", LONG, True), ("customer_id", LONG, True), ("merchant_id", LONG, True),
    ("fecha_completa", TS, True), ("sin_cliente", BOOL, False), ("sin_comercio", BOOL, False),
    ("sin_tiempo", BOOL, False))

WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "dim_clientes": DIM_CLIENTES,
    "dim_comercios": DIM_COMERCIOS,
    "dim_tiempo": DIM_TIEMPO,
    "fact_transacciones": FACT_TRANSACCIONES,
}

# Declared sizes of the warehouse's text and numeric columns, checked before publishing:
# maximum characters per text column, and the exclusive magnitude limit of each decimal.
TEXT_LIMITS = {
    ("dim_clientes", "customer_id"): 50,
    ("dim_clientes", "nombre"): 100,
    ("dim_comercios", "merchant_id"): 50,
    ("dim_comercios", "nombre_comercio"): 150,
    ("dim_comercios", "ubicacion"): 150,
    ("fact_transacciones", "transaction_id"): 50,
    ("fact_transacciones", "categoria"): 100,
    ("fact_transacciones", "tarjeta_simulada_hash"): 64,
}
NUMERIC_LIMITS = {
    ("dim_clientes", "saldo_cuenta"): (2, 10**10),
    ("fact_transacciones", "monto"): (2, 10**10),
    ("fact_transacciones", "anomaly_score"): (4, 100),
}

# Columns the warehouse declares NOT NULL.
REQUIRED_COLUMNS = {
    "dim_clientes": ("cliente_key", "customer_id"),
    "dim_comercios": ("comercio_key", "merchant_id"),
    "dim_tiempo": tuple(f.name for f in DIM_TIEMPO.fields),
    "fact_transacciones": ("transaccion_key", "transaction_id", "cliente_key", "comercio_key",
                           "tiempo_key", "monto"),
}

# Columns the warehouse declares unique (primary keys and unique natural keys).
UNIQUE_COLUMNS = {
    "dim_clientes": ("cliente_key", "customer_id"),
    "dim_comercios": ("comercio_key", "merchant_id"),
    "dim_tiempo": ("tiempo_key", "fecha_completa"),
    "fact_transacciones": ("transaccion_key",),
}

# Fact foreign keys and the dimension each one references.
FOREIGN_KEYS = (
    ("cliente_key", "dim_clientes"),
    ("comercio_key", "dim_comercios"),
    ("tiempo_key", "dim_tiempo"),
)
