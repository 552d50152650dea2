"""The three analytical questions as SQL statements over the named warehouse tables.

They are what an analyst types in a SQL client once ``catalog.register_tables`` has named the tables.
Each gives the rows of the report of the same name. ``{schema}`` stands for the schema's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centinela.sources.catalog import SCHEMA

PURCHASE_VELOCITY = """
WITH compradores AS (  -- each has a purchase, so the first 100 customers hold the first 100 purchases
    SELECT cliente_key, customer_id
    FROM (SELECT cliente_key, count(*) AS n FROM {schema}.fact_transacciones GROUP BY cliente_key)
    JOIN {schema}.dim_clientes USING (cliente_key)
    ORDER BY customer_id LIMIT 100
), compras AS (
    SELECT f.transaction_id, c.customer_id, m.nombre_comercio, t.fecha_completa, f.monto
    FROM {schema}.fact_transacciones f
    JOIN compradores c USING (cliente_key)
    JOIN {schema}.dim_comercios m USING (comercio_key)
    JOIN {schema}.dim_tiempo t USING (tiempo_key)
), con_anterior AS (
    SELECT *, lag(fecha_completa) OVER (
        PARTITION BY customer_id ORDER BY fecha_completa, transaction_id
    ) AS fecha_transaccion_anterior
    FROM compras
)
SELECT *, timestampdiff(SECOND, fecha_transaccion_anterior, fecha_completa) / 60D
    AS minutos_desde_ultima_compra
FROM con_anterior
ORDER BY customer_id, fecha_completa, transaction_id, fecha_transaccion_anterior NULLS FIRST
LIMIT 100
"""

MERCHANT_RISK_RANKING = """
WITH perdidas AS (
    SELECT m.nombre_comercio, m.ubicacion,
        sum(f.monto) FILTER (WHERE f.es_fraude = 1) AS total_perdido_fraude,
        count(*) AS transacciones_totales
    FROM {schema}.fact_transacciones f
    JOIN {schema}.dim_comercios m USING (comercio_key)
    GROUP BY m.nombre_comercio, m.ubicacion
)
SELECT *, rank() OVER (ORDER BY total_perdido_fraude DESC) AS ranking_riesgo
FROM perdidas
WHERE total_perdido_fraude IS NOT NULL
ORDER BY ranking_riesgo, nombre_comercio NULLS LAST, ubicacion NULLS LAST
LIMIT 5
"""

CATEGORY_FRAUD_RATE = """
SELECT categoria, count(*) AS transacciones_totales,
    count_if(es_fraude = 1) AS fraudes_detectados,
    CAST(round(CAST(100 * count_if(es_fraude = 1) AS DECIMAL(20, 0)) / count(*), 2)
        AS DECIMAL(5, 2)) AS porcentaje_efectivo_fraude
FROM {schema}.fact_transacciones
GROUP BY categoria
ORDER BY porcentaje_efectivo_fraude DESC, categoria
"""


def run_statement(spark: SparkSession, statement: str, schema: str = SCHEMA) -> DataFrame:
    """The rows of one of the statements above over the tables of ``schema``."""
    return spark.sql(statement.format(schema=schema))
