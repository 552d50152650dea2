"""What the automatic prevention rules flag: how well they caught past frauds, and the purchases that
still await a verdict.

Three rules flag a purchase: its anomaly score is high, it follows another one too soon at a different
merchant, or its customer is marked as suspicious.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centinela.sources import warehouse_store as store
from centinela.streaming import pipelines as SP

SCORE_ABOVE = 0.75
RULES = ("puntaje", "velocidad", "perfil")
CASES = "casos"


def purchase_evidence(src: dict[str, DataFrame]) -> DataFrame:
    """One row per transaction: transaction_id, customer_id, monto, es_fraude, es_sospechoso and a flag
    for each of the RULES.

    es_fraude is null while there is no verdict, and monto is 0 where the amount is missing. Scores that
    are null or NaN flag nothing. Repeated rows of the extracts count once. All joins but the last share
    one partitioning by transaction id.
    """
    score = F.col("anomalyscore")
    scores = src["anomaly"].where(~F.isnan(score) & (score > SCORE_ABOVE)).select(
        "transactionid", F.lit(True).alias("puntaje")).distinct()
    alerts = SP.velocity_alerts(SP.velocity_groups(src["metadata"], src["records"])).select(
        F.col("transaction_id").alias("transactionid"), F.lit(True).alias("velocidad")).distinct()
    verdicts = src["fraud_indicators"].groupBy("transactionid").agg(
        (F.max("fraudindicator") == 1).cast("int").alias("es_fraude"))
    amounts = src["amount"].groupBy("transactionid").agg(F.max("transactionamount").alias("monto"))
    suspects = src["suspicious"].groupBy("customerid").agg(
        F.coalesce(F.max("suspiciousflag"), F.lit(0)).cast("int").alias("es_sospechoso"))
    rows = src["records"].groupBy("transactionid").agg(F.max("customerid").alias("customerid"))
    for side in (verdicts, amounts, scores, alerts):
        rows = rows.join(side, "transactionid", "left")
    flag = F.coalesce("es_sospechoso", F.lit(0))
    return rows.join(suspects, "customerid", "left").select(
        F.col("transactionid").alias("transaction_id"), F.col("customerid").alias("customer_id"),
        F.coalesce("monto", F.lit(0.0)).alias("monto"), "es_fraude", flag.alias("es_sospechoso"),
        F.coalesce("puntaje", F.lit(False)).alias("puntaje"),
        F.coalesce("velocidad", F.lit(False)).alias("velocidad"), (flag == 1).alias("perfil"))


def rule_backtest(evidence: DataFrame) -> DataFrame:
    """How each rule, and any of them ('cualquiera'), did on past transactions.

    alertas are the transactions flagged, fraudes the confirmed frauds among them, perdida their amount
    and fraudes_exclusivos the frauds that exactly this rule flags (exactly one rule, for 'cualquiera').
    precision and cobertura are the frauds' share of the alerts and of all frauds, null without any.
    """
    fraud = F.coalesce(F.col("es_fraude") == 1, F.lit(False))
    matches = sum((F.col(rule).cast("int") for rule in RULES), F.lit(0))
    rules = {**{rule: F.col(rule) for rule in RULES}, "cualquiera": matches > 0}

    def figures(name: str, flagged: Column) -> Column:
        return F.struct(
            F.lit(name).alias("regla"), F.count_if(flagged).alias("alertas"),
            F.count_if(flagged & fraud).alias("fraudes"),
            F.coalesce(F.sum(F.when(flagged & fraud, F.col("monto"))), F.lit(0.0)).alias("perdida"),
            F.count_if(flagged & fraud & (matches == 1)).alias("fraudes_exclusivos"))

    found = evidence.agg(F.count_if(fraud).alias("todos"), F.array(
        *[figures(*rule) for rule in rules.items()]).alias("reglas"))
    return found.select("todos", F.inline("reglas")).select(
        "regla", "alertas", "fraudes", "perdida", "fraudes_exclusivos",
        F.try_divide("fraudes", "alertas").alias("precision"),
        F.try_divide("fraudes", "todos").alias("cobertura"))


def pending_cases(evidence: DataFrame) -> DataFrame:
    """One case per customer with purchases that await a verdict.

    pendientes and monto_pendiente are those purchases and their amount, con_puntaje and con_velocidad
    how many of them these rules flag, and fraudes the customer's confirmed frauds.
    """
    pending = F.col("es_fraude").isNull()
    return evidence.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        F.count_if(pending).alias("pendientes"),
        F.sum(F.when(pending, F.col("monto"))).alias("monto_pendiente"),
        F.count_if(pending & F.col("puntaje")).alias("con_puntaje"),
        F.count_if(pending & F.col("velocidad")).alias("con_velocidad"),
        F.count_if(F.col("es_fraude") == 1).alias("fraudes"),
        F.max("es_sospechoso").alias("es_sospechoso")).where("pendientes > 0")


def publish_cases(cases: DataFrame, root: str) -> None:
    """Publishes ``cases`` below ``root`` in place of the last run's; readers never see a part of them."""
    parent, version = store.current_version(cases.sparkSession, root), store.new_version_id()
    store.write_table(cases, root, version, CASES)
    store.publish(cases.sparkSession, root, version, parent, store.own_parts(version, [CASES]))


def open_cases(spark: SparkSession, root: str) -> DataFrame:
    """The cases published last below ``root``."""
    return spark.read.parquet(store.table_path(root, store.current_version(spark, root), CASES))


# Reference SQL (DuckDB, over the extracts).
_EVIDENCE = """
WITH placed AS (
    SELECT DISTINCT r.customerid, m.transactionid, m.timestamp AS t, m.merchantid
    FROM transaction_metadata m
    JOIN transaction_records r USING (transactionid)
    WHERE r.customerid IS NOT NULL AND m.merchantid IS NOT NULL
), fast AS (
    SELECT DISTINCT transactionid FROM (
        SELECT *, lag(merchantid) OVER before AS other, lag(t) OVER before AS previous FROM placed
        WINDOW before AS (PARTITION BY customerid ORDER BY t, transactionid, merchantid))
    WHERE other <> merchantid AND t - previous <= INTERVAL 10 MINUTE
), evidence AS (
    SELECT DISTINCT r.transactionid, r.customerid, f.verdict, coalesce(a.transactionamount, 0) AS amount,
        coalesce(s.suspiciousflag, 0) AS suspicious,
        r.transactionid IN (SELECT transactionid FROM anomaly_scores
            WHERE anomalyscore > 0.75 AND NOT isnan(anomalyscore)) AS score,
        r.transactionid IN (SELECT transactionid FROM fast) AS speed,
        coalesce(s.suspiciousflag = 1, false) AS profile
    FROM transaction_records r
    LEFT JOIN (SELECT transactionid, max(fraudindicator) AS verdict FROM fraud_indicators GROUP BY 1) f
        USING (transactionid)
    LEFT JOIN amount_data a USING (transactionid)
    LEFT JOIN suspicious_activity s USING (customerid)
)
"""

RULE_BACKTEST_SQL = _EVIDENCE + """, flagged AS (
    SELECT *, score::INT + speed::INT + profile::INT AS rules FROM evidence
)
SELECT rule AS regla, count(*) FILTER (WHERE hit) AS alertas,
    count(*) FILTER (WHERE hit AND verdict = 1) AS fraudes,
    coalesce(sum(amount) FILTER (WHERE hit AND verdict = 1), 0) AS perdida,
    count(*) FILTER (WHERE hit AND verdict = 1 AND rules = 1) AS fraudes_exclusivos,
    fraudes / nullif(alertas, 0) AS precision,
    fraudes / nullif(count(*) FILTER (WHERE verdict = 1), 0) AS cobertura
FROM (SELECT *, 'puntaje' AS rule, score AS hit FROM flagged
      UNION ALL SELECT *, 'velocidad', speed FROM flagged
      UNION ALL SELECT *, 'perfil', profile FROM flagged
      UNION ALL SELECT *, 'cualquiera', rules > 0 FROM flagged)
GROUP BY rule
"""

PENDING_CASES_SQL = _EVIDENCE + """
SELECT customerid AS customer_id, count(*) FILTER (WHERE verdict IS NULL) AS pendientes,
    sum(amount) FILTER (WHERE verdict IS NULL) AS monto_pendiente,
    count(*) FILTER (WHERE verdict IS NULL AND score) AS con_puntaje,
    count(*) FILTER (WHERE verdict IS NULL AND speed) AS con_velocidad,
    count(*) FILTER (WHERE verdict = 1) AS fraudes, max(suspicious) AS es_sospechoso
FROM evidence
WHERE customerid IS NOT NULL
GROUP BY customerid
HAVING pendientes > 0
"""
