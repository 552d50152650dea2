"""Reference SQL for the jobs, in DuckDB's dialect, as an independent check.

Each constant computes, from the ten extracts registered as views under their
table names, what the job of the same name returns. The SQL is written from
the rules the jobs implement, not from the jobs' plans: it uses plain global
windows and joins, which are fine for test-sized tables.
"""

from __future__ import annotations

# Money and scores are rounded half away from zero on the shortest decimal
# text of the double, as Spark's cast from double to decimal does.
_MONEY = "CAST(CAST({x} AS VARCHAR) AS DECIMAL(12,2))"
_SCORE = "CAST(CAST({x} AS VARCHAR) AS DECIMAL(6,4))"
_PCT = ("CAST(CAST((20000 * CAST({p} AS BIGINT) + CAST({w} AS BIGINT)) // "
        "(2 * CAST({w} AS BIGINT)) AS DECIMAL(20,0)) / 100 AS DECIMAL(5,2))")


def _pct(p: str, w: str) -> str:
    return _PCT.format(p=p, w=w)


ASSEMBLED_CTE = """
assembled AS (
  SELECT r.transactionid, r.customerid, m.merchantid, m."timestamp" AS "timestamp",
         a.transactionamount, s.anomalyscore, c.category, f.fraudindicator
  FROM transaction_records r
  LEFT JOIN transaction_metadata m ON m.transactionid = r.transactionid
  LEFT JOIN amount_data a ON a.transactionid = r.transactionid
  LEFT JOIN anomaly_scores s ON s.transactionid = r.transactionid
  LEFT JOIN fraud_indicators f ON f.transactionid = r.transactionid
  LEFT JOIN transaction_category_labels c ON c.transactionid = r.transactionid
),
tokened AS (
  SELECT *, upper(substr(md5('CARD_' || CAST(customerid AS VARCHAR) ||
      CASE WHEN (CASE WHEN isnan(anomalyscore) THEN NULL ELSE anomalyscore END) > 0.75
                AND transactionid % 2 = 0 THEN '_FRAUD_ATTEMPT' ELSE '' END), 1, 16)) AS token
  FROM assembled
)"""

STAGED_CTE = ASSEMBLED_CTE + """,
copies AS (SELECT *, unnest(range(15)) AS copia FROM tokened),
staged AS (
  SELECT transactionid + copia * 10000000000000 AS transaction_id,
         customerid AS customer_id, merchantid AS merchant_id,
         "timestamp" + to_days(CAST(copia AS INTEGER)) AS fecha_completa,
         transactionamount * (1.0::DOUBLE + 0.005::DOUBLE * copia) AS monto,
         CASE WHEN isnan(anomalyscore) THEN NULL ELSE anomalyscore END AS anomaly_score,
         category AS categoria, coalesce(fraudindicator, 0) AS es_fraude,
         token AS tarjeta_simulada_hash, CAST(copia AS INTEGER) AS copia
  FROM copies
)"""

CUSTOMERS_CTE = """
customers AS (
  SELECT c.customerid, CAST(c.customerid AS VARCHAR) AS customer_id, c.name AS nombre,
         c.age AS edad, c.address AS direccion,
         """ + _MONEY.format(x="a.accountbalance") + """ AS saldo_cuenta,
         a.lastlogin AS ultimo_login, coalesce(s.suspiciousflag, 0) AS es_sospechoso
  FROM customer_data c
  LEFT JOIN account_activity a ON a.customerid = c.customerid
  LEFT JOIN suspicious_activity s ON s.customerid = c.customerid
)"""

LOADED_CTE = STAGED_CTE + "," + CUSTOMERS_CTE + """,
loaded AS (
  SELECT CAST(s.transaction_id AS VARCHAR) AS transaction_id,
         CAST(s.customer_id AS VARCHAR) AS customer_id,
         CAST(s.merchant_id AS VARCHAR) AS merchant_id,
         s.fecha_completa, """ + _MONEY.format(x="s.monto") + """ AS monto,
         """ + _SCORE.format(x="s.anomaly_score") + """ AS anomaly_score,
         s.categoria, s.es_fraude, s.tarjeta_simulada_hash,
         md.merchantname AS nombre_comercio, md.location AS ubicacion,
         cu.edad, cu.es_sospechoso
  FROM staged s
  JOIN merchant_data md ON md.merchantid = s.merchant_id
  JOIN customers cu ON cu.customerid = s.customer_id
  WHERE s.fecha_completa IS NOT NULL
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body


ASSEMBLE_TRANSACTIONS_SQL = _with(ASSEMBLED_CTE, """
SELECT transactionid, customerid, merchantid, "timestamp", transactionamount, anomalyscore,
       category, fraudindicator FROM assembled""")

AUGMENT_TRANSACTIONS_SQL = _with(ASSEMBLED_CTE, """
, copies AS (SELECT *, unnest(range(15)) AS copia FROM assembled)
SELECT transactionid + copia * 10000000000000 AS transactionid, customerid, merchantid,
       "timestamp" + to_days(CAST(copia AS INTEGER)) AS "timestamp",
       transactionamount * (1.0::DOUBLE + 0.005::DOUBLE * copia) AS transactionamount,
       anomalyscore, category, fraudindicator, CAST(copia AS INTEGER) AS copia
FROM copies""")

CARD_FINGERPRINT_SQL = _with(ASSEMBLED_CTE, """
SELECT transactionid, customerid, token AS tarjeta_simulada_hash FROM tokened""")

STAGE_FACT_TRANSACTIONS_SQL = _with(STAGED_CTE, """
SELECT transaction_id, customer_id, merchant_id, fecha_completa, monto, anomaly_score,
       categoria, es_fraude, tarjeta_simulada_hash FROM staged""")

CONFORM_WAREHOUSE_TYPES_SQL = _with(STAGED_CTE, """
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id,
       CAST(customer_id AS VARCHAR) AS customer_id, CAST(merchant_id AS VARCHAR) AS merchant_id,
       fecha_completa, """ + _MONEY.format(x="monto") + """ AS monto,
       """ + _SCORE.format(x="anomaly_score") + """ AS anomaly_score,
       categoria, es_fraude, tarjeta_simulada_hash FROM staged""")

LOAD_WAREHOUSE_TABLES_SQL = _with(LOADED_CTE, """
SELECT transaction_id, customer_id, merchant_id, fecha_completa, monto, anomaly_score,
       categoria, es_fraude, tarjeta_simulada_hash FROM loaded""")

WIDE_TRANSACTION_VIEW_SQL = _with(LOADED_CTE, """
SELECT transaction_id, monto, anomaly_score, categoria, es_fraude, tarjeta_simulada_hash,
       nombre_comercio, ubicacion, fecha_completa FROM loaded""")

REJECTED_TRANSACTIONS_SQL = _with(STAGED_CTE, """
, flagged AS (
  SELECT transaction_id, customer_id, merchant_id, fecha_completa,
         customer_id IS NULL OR customer_id NOT IN (SELECT customerid FROM customer_data)
           AS sin_cliente,
         merchant_id IS NULL OR merchant_id NOT IN (SELECT merchantid FROM merchant_data)
           AS sin_comercio,
         fecha_completa IS NULL AS sin_tiempo
  FROM staged)
SELECT * FROM flagged WHERE sin_cliente OR sin_comercio OR sin_tiempo""")

LOAD_RECONCILIATION_SQL = _with(ASSEMBLED_CTE, """
, base AS (
  SELECT CAST("timestamp" AS DATE) AS dia, coalesce(""" + _MONEY.format(x="transactionamount") + """, 0)
           AS monto,
         row_number() OVER (PARTITION BY transactionid) > 1 AS repetida,
         coalesce(customerid IN (SELECT customerid FROM customer_data)
                  AND merchantid IN (SELECT merchantid FROM merchant_data), false)
           AND "timestamp" IS NOT NULL AS cargada
  FROM assembled)
SELECT dia, count(*) FILTER (NOT repetida) AS transacciones,
       coalesce(sum(monto) FILTER (NOT repetida), 0) AS monto,
       count(*) FILTER (repetida) AS filas_repetidas,
       coalesce(sum(monto) FILTER (repetida), 0) AS monto_repetido,
       count(*) FILTER (NOT cargada) AS filas_rechazadas,
       coalesce(sum(monto) FILTER (NOT cargada), 0) AS monto_rechazado,
       count(*) FILTER (cargada) AS filas_cargadas,
       coalesce(sum(monto) FILTER (cargada), 0) AS monto_cargado
FROM base GROUP BY dia""")

BUILD_CUSTOMER_DIMENSION_SQL = _with(CUSTOMERS_CTE, """
SELECT row_number() OVER (ORDER BY customerid, nombre, edad, direccion, saldo_cuenta,
                          ultimo_login, es_sospechoso) AS cliente_key,
       customer_id, nombre, edad, direccion, saldo_cuenta, ultimo_login, es_sospechoso
FROM customers""")

BUILD_MERCHANT_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY merchantid) AS comercio_key,
       CAST(merchantid AS VARCHAR) AS merchant_id, merchantname AS nombre_comercio,
       location AS ubicacion
FROM merchant_data"""

_TIMES_CTE = ASSEMBLED_CTE + """,
times AS (
  SELECT DISTINCT "timestamp" + to_days(CAST(i AS INTEGER)) AS fecha_completa
  FROM (SELECT "timestamp", unnest(range(15)) AS i FROM assembled
        WHERE "timestamp" IS NOT NULL))"""

# The key of a timestamp: microseconds from the year 1, plus 1.
_TIME_KEY = "epoch_us(fecha_completa) - epoch_us(TIMESTAMP '0001-01-01 00:00:00') + 1"

BUILD_TIME_DIMENSION_SQL = _with(_TIMES_CTE, f"""
SELECT {_TIME_KEY} AS tiempo_key, fecha_completa,
       year(fecha_completa) AS anio, month(fecha_completa) AS mes, day(fecha_completa) AS dia,
       hour(fecha_completa) AS hora, minute(fecha_completa) AS minuto,
       isodow(fecha_completa) AS dia_semana, isodow(fecha_completa) IN (6, 7) AS es_fin_de_semana
FROM times""")

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT customerid, row_number() OVER (ORDER BY customerid) AS clave FROM customer_data"""

READ_SOURCE_EXTRACTS_SQL = """
SELECT 'records' AS fuente, count(*) AS filas FROM transaction_records
UNION ALL SELECT 'metadata', count(*) FROM transaction_metadata
UNION ALL SELECT 'amount', count(*) FROM amount_data
UNION ALL SELECT 'anomaly', count(*) FROM anomaly_scores
UNION ALL SELECT 'fraud_indicators', count(*) FROM fraud_indicators
UNION ALL SELECT 'category', count(*) FROM transaction_category_labels
UNION ALL SELECT 'customer', count(*) FROM customer_data
UNION ALL SELECT 'activity', count(*) FROM account_activity
UNION ALL SELECT 'suspicious', count(*) FROM suspicious_activity
UNION ALL SELECT 'merchant', count(*) FROM merchant_data"""

CONFORM_SOURCE_NAMES_SQL = """
SELECT transactionid AS transaction_id, amount, customerid AS customer_id
FROM transaction_records"""

CATEGORY_SPELLING_VARIANTS_SQL = """
WITH labels AS (
  SELECT category, count(*) AS filas,
         lower(regexp_replace(trim(category), ' +', ' ', 'g')) AS folded
  FROM transaction_category_labels WHERE category IS NOT NULL GROUP BY category),
known(canonica) AS (VALUES ('Food'), ('Online'), ('Other'), ('Retail'), ('Travel'))
SELECT l.category AS variante, k.canonica, l.filas
FROM labels l JOIN known k ON lower(k.canonica) = l.folded
WHERE l.category <> k.canonica"""

ORPHAN_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'records.customerid' AS relacion, customerid AS clave FROM transaction_records
    WHERE customerid IS NOT NULL AND customerid NOT IN (SELECT customerid FROM customer_data)
  UNION ALL SELECT 'metadata.merchantid', merchantid FROM transaction_metadata
    WHERE merchantid IS NOT NULL AND merchantid NOT IN (SELECT merchantid FROM merchant_data)
  UNION ALL SELECT 'metadata', transactionid FROM transaction_metadata
    WHERE transactionid NOT IN (SELECT transactionid FROM transaction_records)
  UNION ALL SELECT 'amount', transactionid FROM amount_data
    WHERE transactionid NOT IN (SELECT transactionid FROM transaction_records)
  UNION ALL SELECT 'anomaly', transactionid FROM anomaly_scores
    WHERE transactionid NOT IN (SELECT transactionid FROM transaction_records)
  UNION ALL SELECT 'fraud', transactionid FROM fraud_indicators
    WHERE transactionid NOT IN (SELECT transactionid FROM transaction_records)
  UNION ALL SELECT 'category', transactionid FROM transaction_category_labels
    WHERE transactionid NOT IN (SELECT transactionid FROM transaction_records)
  UNION ALL SELECT 'activity', customerid FROM account_activity
    WHERE customerid NOT IN (SELECT customerid FROM customer_data)
  UNION ALL SELECT 'suspicious', customerid FROM suspicious_activity
    WHERE customerid NOT IN (SELECT customerid FROM customer_data))
SELECT relacion, clave, count(*) AS filas FROM refs GROUP BY relacion, clave"""

_DUP = """SELECT '{t}' AS tabla, {k} AS clave, count(*) AS veces,
       count(DISTINCT ({cols})) AS variantes
FROM (SELECT {k}, {norm} FROM {t}) GROUP BY {k} HAVING count(*) > 1"""


def _dup(table: str, key: str, cols: list[str], doubles: tuple[str, ...] = ()) -> str:
    # NaN equals NaN and NULL equals NULL when comparing whole rows.
    norm = ", ".join(
        (f"CASE WHEN isnan({c}) THEN 'NaN' ELSE coalesce(CAST({c} AS VARCHAR), '<null>') END AS {c}"
         if c in doubles else f"coalesce(CAST({c} AS VARCHAR), '<null>') AS {c}") for c in cols)
    return _DUP.format(t=table, k=key, cols=", ".join(cols), norm=norm)


DUPLICATE_SOURCE_KEYS_SQL = "\nUNION ALL\n".join([
    _dup("transaction_records", "transactionid", ["amount", "customerid"], ("amount",)),
    _dup("transaction_metadata", "transactionid", ["timestamp", "merchantid"]),
    _dup("amount_data", "transactionid", ["transactionamount"], ("transactionamount",)),
    _dup("anomaly_scores", "transactionid", ["anomalyscore"], ("anomalyscore",)),
    _dup("fraud_indicators", "transactionid", ["fraudindicator"]),
    _dup("transaction_category_labels", "transactionid", ["category"]),
    _dup("customer_data", "customerid", ["name", "age", "address"]),
    _dup("account_activity", "customerid", ["accountbalance", "lastlogin"], ("accountbalance",)),
    _dup("suspicious_activity", "customerid", ["suspiciousflag"]),
    _dup("merchant_data", "merchantid", ["merchantname", "location"]),
])

CATEGORY_FRAUD_RATE_SQL = _with(LOADED_CTE, """
, g AS (SELECT categoria, count(*) AS transacciones_totales,
               count(*) FILTER (WHERE es_fraude = 1) AS fraudes_detectados
        FROM loaded GROUP BY categoria)
SELECT categoria, transacciones_totales, fraudes_detectados,
       """ + _pct("fraudes_detectados", "transacciones_totales") + """
       AS porcentaje_efectivo_fraude
FROM g ORDER BY porcentaje_efectivo_fraude DESC, categoria""")

_MERCHANT_GROUPS = """
, groups AS (
  SELECT nombre_comercio, ubicacion,
         CAST(sum(monto) FILTER (WHERE es_fraude = 1) AS DECIMAL(22,2)) AS total_perdido_fraude,
         count(*) AS transacciones_totales
  FROM loaded GROUP BY nombre_comercio, ubicacion),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY total_perdido_fraude DESC) AS INTEGER) AS ranking_riesgo
  FROM groups WHERE total_perdido_fraude IS NOT NULL)"""

MERCHANT_RISK_RANKING_SQL = _with(LOADED_CTE, _MERCHANT_GROUPS + """
SELECT * FROM ranked
ORDER BY ranking_riesgo, nombre_comercio NULLS LAST, ubicacion NULLS LAST LIMIT 5""")

MERCHANT_FRAUD_LOSS_SQL = _with(LOADED_CTE, _MERCHANT_GROUPS + """
SELECT * FROM ranked""")

SLICED_KPIS_SQL = _with(LOADED_CTE, """
SELECT CAST(coalesce(sum(monto), 0) AS DECIMAL(22,2)) AS capital_auditado,
       count(*) AS volumen_operaciones,
       CAST(coalesce(sum(es_fraude), 0) AS BIGINT) AS incidentes_confirmados,
       avg(CAST(anomaly_score AS DOUBLE)) AS riesgo_promedio
FROM loaded""")

FORMATTED_KPIS_SQL = _with(LOADED_CTE, """
, k AS (SELECT CAST(coalesce(sum(monto), 0) AS DECIMAL(22,2)) AS m, count(*) AS n,
               CAST(coalesce(sum(es_fraude), 0) AS BIGINT) AS f,
               avg(CAST(anomaly_score AS DOUBLE)) AS r FROM loaded)
SELECT '$' || format('{:,.2f}', m) AS capital_auditado,
       format('{:,}', n) AS volumen_operaciones,
       format('{:,}', f) AS incidentes_confirmados,
       coalesce(printf('%.4f', r), 'nan') AS riesgo_promedio
FROM k""")

SLICED_TOP_MERCHANTS_SQL = _with(LOADED_CTE, """
SELECT nombre_comercio, CAST(sum(monto) AS DECIMAL(22,2)) AS monto
FROM loaded WHERE es_fraude = 1 AND nombre_comercio IS NOT NULL
GROUP BY nombre_comercio ORDER BY monto DESC, nombre_comercio LIMIT 5""")

SLICED_CATEGORY_RATES_SQL = _with(LOADED_CTE, """
SELECT categoria, count(*) AS total, CAST(sum(es_fraude) AS BIGINT) AS fraudes,
       100.0 * sum(es_fraude) / count(*) AS pct_fraude
FROM loaded WHERE categoria IS NOT NULL GROUP BY categoria""")

CATEGORY_RATE_SHARE_SQL = _with(LOADED_CTE, """
, r AS (SELECT categoria, count(*) AS total, CAST(sum(es_fraude) AS BIGINT) AS fraudes,
               100.0 * sum(es_fraude) / count(*) AS pct_fraude
        FROM loaded WHERE categoria IS NOT NULL GROUP BY categoria)
SELECT *, CASE WHEN sum(pct_fraude) OVER () <> 0
               THEN pct_fraude * 100.0 / sum(pct_fraude) OVER () END AS pct_share
FROM r""")

CATEGORY_OPTIONS_SQL = _with(LOADED_CTE, "SELECT DISTINCT categoria FROM loaded")

INCIDENT_SHARE_SQL = _with(LOADED_CTE, """
, g AS (SELECT categoria, count(*) FILTER (WHERE es_fraude = 1) AS fraudes
        FROM loaded GROUP BY categoria)
SELECT categoria, fraudes,
       CASE WHEN sum(fraudes) OVER () > 0 THEN fraudes * 100.0 / sum(fraudes) OVER () END
         AS pct_incidentes
FROM g""")

_RATE_COLS = """count(*) AS transacciones,
       count(*) FILTER (WHERE es_fraude = 1) AS fraudes,
       CAST(coalesce(sum(monto) FILTER (WHERE es_fraude = 1), 0) AS DECIMAL(22,2)) AS perdida"""


def _rate_sql(keys: str, key_exprs: str, extra: str = "") -> str:
    return _with(LOADED_CTE, f"""
, g AS (SELECT {key_exprs}, {_RATE_COLS} {extra}
        FROM loaded GROUP BY ALL)
SELECT {keys}, transacciones, fraudes, perdida,
       {_pct('fraudes', 'transacciones')} AS porcentaje
FROM g""")


FRAUD_BY_TIME_SQL = _rate_sql(
    "hora, es_fin_de_semana",
    "hour(fecha_completa) AS hora, isodow(fecha_completa) IN (6, 7) AS es_fin_de_semana")

FRAUD_BY_PROFILE_SQL = _rate_sql("es_sospechoso", "es_sospechoso")

FRAUD_BY_AGE_BAND_SQL = _rate_sql(
    "banda", "CAST(10 * floor(edad / 10) AS INTEGER) AS banda")

DAILY_FRAUD_TREND_SQL = _with(LOADED_CTE, f"""
, g AS (SELECT CAST(fecha_completa AS DATE) AS fecha, {_RATE_COLS},
               CAST(sum(monto) AS DECIMAL(22,2)) AS monto_total
        FROM loaded GROUP BY 1)
SELECT fecha, transacciones, monto_total, fraudes, perdida,
       {_pct('fraudes', 'transacciones')} AS porcentaje
FROM g""")

WEEKDAY_HOUR_FRAUD_MATRIX_SQL = _with(LOADED_CTE, """
SELECT isodow(fecha_completa) AS dia_semana, hour(fecha_completa) AS hora,
       count(*) AS transacciones, count(*) FILTER (WHERE es_fraude = 1) AS fraudes,
       100.0 * count(*) FILTER (WHERE es_fraude = 1) / count(*) AS pct_fraude
FROM loaded GROUP BY 1, 2""")

MERCHANT_FRAUD_RATE_SQL = _with(LOADED_CTE, f"""
, g AS (SELECT merchant_id, any_value(nombre_comercio) AS nombre_comercio,
               any_value(ubicacion) AS ubicacion, {_RATE_COLS}
        FROM loaded GROUP BY merchant_id)
SELECT merchant_id, nombre_comercio, ubicacion, transacciones, fraudes, perdida,
       {_pct('fraudes', 'transacciones')} AS porcentaje
FROM g""")

LOCATION_FRAUD_LOSS_SQL = _with(LOADED_CTE, f"""
SELECT ubicacion, count(DISTINCT merchant_id) AS comercios, {_RATE_COLS}
FROM loaded GROUP BY ubicacion""")

SCORE_BAND_FRAUD_RATE_SQL = _with(LOADED_CTE, f"""
, g AS (SELECT CASE WHEN anomaly_score IS NOT NULL
                    THEN CAST(least(floor(anomaly_score * 10), 9) AS INTEGER) END AS banda,
               count(*) AS transacciones, count(*) FILTER (WHERE es_fraude = 1) AS fraudes
        FROM loaded GROUP BY 1)
SELECT banda, transacciones, fraudes, {_pct('fraudes', 'transacciones')} AS porcentaje
FROM g""")

SCORE_THRESHOLD_CONFUSION_SQL = _with(LOADED_CTE, """
, c AS (SELECT count(*) FILTER (WHERE anomaly_score > 0.75 AND es_fraude = 1) AS vp,
               count(*) FILTER (WHERE anomaly_score > 0.75 AND es_fraude <> 1) AS fp,
               count(*) FILTER (WHERE anomaly_score <= 0.75 AND es_fraude = 1) AS fn,
               count(*) FILTER (WHERE anomaly_score <= 0.75 AND es_fraude <> 1) AS vn
        FROM loaded WHERE anomaly_score IS NOT NULL)
SELECT vp, fp, fn, vn,
       CASE WHEN vp + fp > 0 THEN vp / (vp + fp) END AS precision,
       CASE WHEN vp + fn > 0 THEN vp / (vp + fn) END AS recall
FROM c""")

CUSTOMER_RISK_PROFILE_SQL = _with(LOADED_CTE, """
SELECT customer_id, count(*) AS compras, CAST(sum(monto) AS DECIMAL(22,2)) AS monto_total,
       count(*) FILTER (WHERE es_fraude = 1) AS fraudes,
       CAST(coalesce(sum(monto) FILTER (WHERE es_fraude = 1), 0) AS DECIMAL(22,2)) AS perdida,
       min(fecha_completa) AS primera, max(fecha_completa) AS ultima,
       count(DISTINCT tarjeta_simulada_hash) AS tokens, any_value(es_sospechoso) AS es_sospechoso
FROM loaded GROUP BY customer_id""")

CARD_TOKEN_SUMMARY_SQL = _with(LOADED_CTE, """
, t AS (SELECT customer_id, es_fraude,
               tarjeta_simulada_hash IS DISTINCT FROM
                 upper(substr(md5('CARD_' || customer_id), 1, 16)) AS intento
        FROM loaded),
g AS (SELECT customer_id, count(*) AS filas, count(*) FILTER (WHERE intento) AS intentos,
             count(*) FILTER (WHERE intento AND es_fraude = 1) AS intentos_fraude,
             count(*) FILTER (WHERE NOT intento AND es_fraude = 1) AS fraudes_sin_intento
      FROM t GROUP BY customer_id)
SELECT * FROM g WHERE intentos > 0""")

FRAUD_LOSS_CONCENTRATION_SQL = _with(LOADED_CTE, """
, m AS (SELECT merchant_id, CAST(sum(monto) AS DECIMAL(22,2)) AS perdida
        FROM loaded WHERE es_fraude = 1 GROUP BY merchant_id),
o AS (SELECT *, row_number() OVER (ORDER BY perdida DESC, merchant_id) AS orden FROM m)
SELECT merchant_id, perdida, orden,
       CASE WHEN sum(perdida) OVER () <> 0 THEN
         CAST(sum(perdida) OVER (ORDER BY orden ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DOUBLE) * 100.0 / CAST(sum(perdida) OVER () AS DOUBLE) END AS pct_acumulado
FROM o""")

_GAPS = """
, gaps AS (
  SELECT *, lag(fecha_completa) OVER w AS fecha_transaccion_anterior,
         lag(merchant_id) OVER w AS comercio_anterior,
         lag(ubicacion) OVER w AS ubicacion_anterior
  FROM loaded
  WINDOW w AS (PARTITION BY customer_id ORDER BY fecha_completa, transaction_id)),
gapped AS (
  SELECT *, (epoch_us(fecha_completa) - epoch_us(fecha_transaccion_anterior)) / 60000000.0
            AS minutos_desde_ultima_compra
  FROM gaps)"""

PURCHASE_GAPS_SQL = _with(LOADED_CTE, _GAPS + """
SELECT transaction_id, customer_id, nombre_comercio, fecha_completa, monto,
       fecha_transaccion_anterior, minutos_desde_ultima_compra FROM gapped""")

PURCHASE_VELOCITY_SQL = _with(LOADED_CTE, _GAPS + """
SELECT transaction_id, customer_id, nombre_comercio, fecha_completa, monto,
       fecha_transaccion_anterior, minutos_desde_ultima_compra FROM gapped
ORDER BY customer_id, fecha_completa, transaction_id, fecha_transaccion_anterior NULLS FIRST
LIMIT 100""")

VELOCITY_ALERTS_SQL = _with(LOADED_CTE, _GAPS + """
SELECT transaction_id, customer_id, fecha_completa, merchant_id, comercio_anterior,
       minutos_desde_ultima_compra AS minutos
FROM gapped
WHERE fecha_transaccion_anterior IS NOT NULL AND merchant_id <> comercio_anterior
  AND minutos_desde_ultima_compra <= 10""")

IMPOSSIBLE_TRAVEL_SQL = _with(LOADED_CTE, _GAPS + """
SELECT transaction_id, customer_id, fecha_completa, ubicacion, ubicacion_anterior,
       minutos_desde_ultima_compra AS minutos
FROM gapped
WHERE fecha_transaccion_anterior IS NOT NULL AND ubicacion IS NOT NULL
  AND ubicacion_anterior IS NOT NULL AND ubicacion <> ubicacion_anterior
  AND minutos_desde_ultima_compra < 60""")

DORMANT_REACTIVATION_SQL = _with(LOADED_CTE, _GAPS + """
SELECT transaction_id, customer_id, fecha_completa, monto, es_fraude,
       minutos_desde_ultima_compra / 1440.0 AS dias_inactivo
FROM gapped WHERE minutos_desde_ultima_compra > 43200""")

CUSTOMER_ROLLING_SPEND_SQL = _with(LOADED_CTE, """
SELECT transaction_id, customer_id, fecha_completa, monto,
       count(*) OVER w AS compras_24h, CAST(sum(monto) OVER w AS DECIMAL(22,2)) AS gasto_24h
FROM loaded
WINDOW w AS (PARTITION BY customer_id ORDER BY epoch_us(fecha_completa)
             RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)""")

PURCHASE_BURSTS_SQL = _with(LOADED_CTE, """
, c AS (SELECT customer_id, fecha_completa,
               count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(fecha_completa)
                              RANGE BETWEEN CURRENT ROW AND 600000000 FOLLOWING) AS n
        FROM loaded),
m AS (SELECT customer_id, max(n) AS max_compras_10min FROM c GROUP BY customer_id)
SELECT m.customer_id, m.max_compras_10min, min(c.fecha_completa) AS inicio
FROM m JOIN c ON c.customer_id = m.customer_id AND c.n = m.max_compras_10min
WHERE m.max_compras_10min >= 5
GROUP BY m.customer_id, m.max_compras_10min""")

VALIDATE_WAREHOUSE_SQL = """
SELECT * FROM (VALUES ('not_null', 0::BIGINT), ('unique', 0::BIGINT),
                      ('foreign_keys', 0::BIGINT), ('bounds', 0::BIGINT)) t(chequeo, violaciones)"""

READ_DIMENSION_KEYS_SQL = _with(CUSTOMERS_CTE + "," + _TIMES_CTE.strip(), """
SELECT 'dim_clientes' AS dimension, row_number() OVER (ORDER BY customerid) AS clave,
       customer_id AS natural FROM customers
UNION ALL
SELECT 'dim_comercios', row_number() OVER (ORDER BY merchantid), CAST(merchantid AS VARCHAR)
FROM merchant_data
UNION ALL
SELECT 'dim_tiempo', """ + _TIME_KEY + """,
       strftime(fecha_completa, '%Y-%m-%d %H:%M:%S') FROM times""")

_BASE_ROWS = "\n, base AS (SELECT * FROM staged WHERE copia = 0)"

STREAMING_TRANSACTION_ENRICHMENT_SQL = _with(STAGED_CTE, _BASE_ROWS + """
SELECT transaction_id, customer_id, merchant_id, fecha_completa, monto, anomaly_score,
       categoria, es_fraude, tarjeta_simulada_hash FROM base""")

STREAMING_CATEGORY_FRAUD_RATE_SQL = _with(STAGED_CTE, _BASE_ROWS + """
, g AS (SELECT categoria, count(*) AS transacciones,
               count(*) FILTER (WHERE es_fraude = 1) AS fraudes
        FROM base GROUP BY categoria)
SELECT categoria, transacciones, fraudes, """ + _pct("fraudes", "transacciones") + """
       AS porcentaje FROM g""")

STREAMING_MERCHANT_LOSS_SQL = _with(STAGED_CTE, _BASE_ROWS + """
SELECT merchant_id, count(*) AS transacciones, count(*) FILTER (WHERE es_fraude = 1) AS fraudes,
       coalesce(sum(monto) FILTER (WHERE es_fraude = 1), 0.0) AS perdida
FROM base WHERE merchant_id IS NOT NULL GROUP BY merchant_id""")

STREAMING_HOURLY_FRAUD_COUNTS_SQL = _with(STAGED_CTE, _BASE_ROWS + """
SELECT date_trunc('hour', fecha_completa) AS inicio, count(*) AS transacciones,
       count(*) FILTER (WHERE es_fraude = 1) AS fraudes
FROM base WHERE fecha_completa IS NOT NULL GROUP BY 1""")

SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS tabla, '{column}' AS columna, count(*) AS filas, "
    f"count(*) FILTER (WHERE {column} IS NULL) AS nulos, count(DISTINCT {column}) AS distintos "
    f"FROM {table}"
    for table, columns in (
        ("transaction_records", ("transactionid", "amount", "customerid")),
        ("transaction_metadata", ("transactionid", '"timestamp"', "merchantid")),
        ("amount_data", ("transactionid", "transactionamount")),
        ("anomaly_scores", ("transactionid", "anomalyscore")),
        ("fraud_indicators", ("transactionid", "fraudindicator")),
        ("transaction_category_labels", ("transactionid", "category")),
        ("customer_data", ("customerid", "name", "age", "address")),
        ("account_activity", ("customerid", "accountbalance", "lastlogin")),
        ("suspicious_activity", ("customerid", "suspiciousflag")),
        ("merchant_data", ("merchantid", "merchantname", "location")))
    for column in columns).replace("""'"timestamp"'""", "'timestamp'")

CHECK_NOT_NULL_SQL = """
SELECT * FROM (VALUES
  ('dim_clientes', 'cliente_key', 0::BIGINT), ('dim_clientes', 'customer_id', 0::BIGINT),
  ('dim_comercios', 'comercio_key', 0::BIGINT), ('dim_comercios', 'merchant_id', 0::BIGINT),
  ('dim_tiempo', 'tiempo_key', 0::BIGINT), ('dim_tiempo', 'fecha_completa', 0::BIGINT),
  ('dim_tiempo', 'anio', 0::BIGINT), ('dim_tiempo', 'mes', 0::BIGINT),
  ('dim_tiempo', 'dia', 0::BIGINT), ('dim_tiempo', 'hora', 0::BIGINT),
  ('dim_tiempo', 'minuto', 0::BIGINT), ('dim_tiempo', 'dia_semana', 0::BIGINT),
  ('dim_tiempo', 'es_fin_de_semana', 0::BIGINT),
  ('fact_transacciones', 'transaccion_key', 0::BIGINT),
  ('fact_transacciones', 'transaction_id', 0::BIGINT),
  ('fact_transacciones', 'cliente_key', 0::BIGINT),
  ('fact_transacciones', 'comercio_key', 0::BIGINT),
  ('fact_transacciones', 'tiempo_key', 0::BIGINT), ('fact_transacciones', 'monto', 0::BIGINT)
) t(tabla, columna, nulos)"""
