"""Reference SQL (DuckDB, over the extracts) for jobs on the history of merchants and customers."""

_PURCHASES = """
WITH purchases AS (
    SELECT DISTINCT r.transactionid, r.customerid, m.merchantid, m.timestamp AS t,
        coalesce(f.fraudindicator = 1, false) AS fraud
    FROM transaction_records r
    JOIN transaction_metadata m USING (transactionid)
    LEFT JOIN fraud_indicators f USING (transactionid)
)
"""

MERCHANT_STATE_AT_PURCHASE_SQL = _PURCHASES + """
SELECT transactionid AS transaction_id, merchantid AS merchant_id, t AS fecha_completa,
    count(*) OVER earlier AS compras_previas,
    count(*) FILTER (WHERE fraud) OVER earlier AS fraudes_previos,
    max(t) FILTER (WHERE fraud) OVER earlier AS ultimo_fraude
FROM purchases
WHERE merchantid IS NOT NULL
WINDOW earlier AS (PARTITION BY merchantid ORDER BY t
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

CARD_SESSIONS_SQL = _PURCHASES + """, spent AS (
    SELECT p.customerid, p.merchantid, p.t, coalesce(a.transactionamount, 0) AS amount,
        t - lag(t) OVER (PARTITION BY p.customerid ORDER BY t) > INTERVAL 30 MINUTE AS pause
    FROM purchases p
    LEFT JOIN (SELECT DISTINCT transactionid, transactionamount FROM amount_data) a
        USING (transactionid)
    WHERE p.customerid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY customerid ORDER BY t) AS session
    FROM spent
)
SELECT customerid AS customer_id, min(t) AS inicio, max(t) AS fin, count(*) AS compras,
    count(DISTINCT merchantid) AS comercios, sum(amount) AS gasto
FROM numbered
GROUP BY customerid, session
"""

HIGH_PURCHASES_SQL = _PURCHASES + """, spent AS (
    SELECT p.transactionid, p.customerid, p.t, a.transactionamount AS amount,
        p.t - lag(p.t) OVER (PARTITION BY p.customerid ORDER BY p.t) > INTERVAL 30 DAY AS pause
    FROM purchases p
    JOIN (SELECT DISTINCT transactionid, transactionamount FROM amount_data) a USING (transactionid)
    WHERE p.customerid IS NOT NULL AND a.transactionamount > 0
), numbered AS (
    SELECT *, count(*) FILTER (WHERE pause) OVER (PARTITION BY customerid ORDER BY t) AS run
    FROM spent
), compared AS (
    SELECT *, count(*) OVER earlier AS n, avg(amount) OVER earlier AS mean
    FROM numbered
    WINDOW earlier AS (PARTITION BY customerid, run ORDER BY t
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT transactionid AS transaction_id, customerid AS customer_id, t AS fecha_completa,
    amount AS monto, n AS compras_previas, mean AS media_previa
FROM compared
WHERE n >= 5 AND amount > 5 * mean
"""
