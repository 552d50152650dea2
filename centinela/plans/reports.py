"""Reports over a published warehouse version.

Reports that group by a dimension attribute first aggregate the fact by the
surrogate key (combined map-side, so a hot merchant or customer becomes one
partial row per task), then join that aggregate to the dimension and regroup.
The large fact is never joined row by row to a skewed dimension key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centinela.functions import expressions as X
from centinela.operators import ordering as O
from centinela.operators import sequences as S
from centinela.operators.dimensions import calendar_parts
from centinela.session import written
from centinela.sources.warehouse_store import Warehouse

LOSS = T.DecimalType(22, 2)


def _fraud_measures(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows, fraud rows and fraud loss (NULL when there is no fraud row)."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.count_if(F.col("es_fraude") == 1).alias("fraudes"),
        F.sum(X.fraud_loss("monto", "es_fraude")).alias("perdida"),
    )


def _regroup(measures: DataFrame, keys: list[str | Column]) -> DataFrame:
    return measures.groupBy(*keys).agg(
        F.sum("transacciones").cast("long").alias("transacciones"),
        F.sum("fraudes").cast("long").alias("fraudes"),
        F.sum("perdida").cast(LOSS).alias("perdida"),
    )


def _zero_loss(c: str = "perdida") -> Column:
    return F.coalesce(F.col(c), F.lit(Decimal("0.00"))).cast(LOSS).alias(c)


def _rate_report(grouped: DataFrame, keys: list[str], with_loss: bool = True) -> DataFrame:
    cols = [*keys, "transacciones", "fraudes"]
    if with_loss:
        cols.append(_zero_loss())
    return grouped.select(*cols, X.exact_percentage("fraudes", "transacciones").alias(
        "porcentaje"))


# ----------------------------------------------------------------------------- views


def wide_transaction_view(wh: Warehouse, few: int = 500_000) -> DataFrame:
    """Every fact row with its merchant's name and location and its timestamp.

    Up to ``few`` merchants are broadcast, and no fact row moves. More are looked up in one hash table
    per partition: the fact moves once, the copies of a transaction together, and is never sorted.
    """
    merchants = wh.dim_comercios.select("comercio_key", "nombre_comercio", "ubicacion")
    lookup = "broadcast" if merchants.count() <= few else "shuffle_hash"
    return (timed(wh.fact_transacciones)
            .join(merchants.hint(lookup), "comercio_key")
            .select("transaction_id", "monto", "anomaly_score", "categoria", "es_fraude",
                    "tarjeta_simulada_hash", "nombre_comercio", "ubicacion", "fecha_completa"))


def timed(fact: DataFrame) -> DataFrame:
    """Fact rows with the timestamp that their time key stands for."""
    return fact.withColumn("fecha_completa", X.key_time("tiempo_key"))


def with_customer(rows: DataFrame, wh: Warehouse) -> DataFrame:
    """Adds the customer id. Sequences run on keys; only the rows they return get their names."""
    return rows.join(wh.dim_clientes.select("cliente_key", "customer_id"), "cliente_key")


def select_categories(df: DataFrame, categories: list[str | None] | None) -> DataFrame:
    """The slicer: ``None`` keeps every row, a list keeps exact matches (a ``None``
    member keeps NULL categories) and an empty list keeps nothing."""
    if categories is None:
        return df
    values = [c for c in categories if c is not None]
    keep = F.col("categoria").isin(*values) if values else F.lit(False)
    if any(c is None for c in categories):
        keep = keep | F.col("categoria").isNull()
    return df.where(keep)


# ----------------------------------------------------------------------------- SQL reports


def purchase_gaps(wh: Warehouse) -> DataFrame:
    """Every purchase with the customer's previous purchase time and the minutes since it."""
    gaps = _with_gap(timed(wh.fact_transacciones).select(
        "transaction_id", "cliente_key", "comercio_key", "fecha_completa", "monto"),
        wh.dim_clientes.select("cliente_key", "customer_id"))
    return gaps.join(
        wh.dim_comercios.select("comercio_key", "nombre_comercio"), "comercio_key").select(
        *GAP_COLUMNS)


def _with_gap(rows: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    prev = S.previous_rows(rows, "cliente_key", "fecha_completa", "transaction_id", [], known=customers)
    return (prev.withColumnRenamed("prev_fecha_completa", "fecha_transaccion_anterior")
            .withColumn("minutos_desde_ultima_compra",
                        X.minutes_between("fecha_completa", "fecha_transaccion_anterior")))


GAP_COLUMNS = ("transaction_id", "customer_id", "nombre_comercio", "fecha_completa", "monto",
               "fecha_transaccion_anterior", "minutos_desde_ultima_compra")


def purchase_velocity(wh: Warehouse, limit: int = 100) -> DataFrame:
    """The first ``limit`` purchases by customer id (as text), time and transaction id.

    Every earlier purchase of the same customer sorts before a purchase, so the
    previous purchase of any of the first ``limit`` rows is itself among them:
    the cut is taken first (a distributed top-k) and the gaps are computed on
    those rows only, yet equal the gaps over each customer's whole history. Every
    customer counted has a purchase, so the first ``limit`` customers hold the cut.
    """
    buyers = with_customer(wh.fact_transacciones.groupBy("cliente_key").count(), wh)
    first_buyers = buyers.select("cliente_key", "customer_id").orderBy("customer_id").limit(limit)
    order = [F.col("customer_id").asc(), F.col("fecha_completa").asc(),
             F.col("transaction_id").asc()]
    rows = timed(wh.fact_transacciones).join(F.broadcast(first_buyers), "cliente_key").select(
        "transaction_id", "cliente_key", "customer_id", "comercio_key", "fecha_completa", "monto")
    first = written(rows.orderBy(*order).limit(limit).join(
        wh.dim_comercios.select("comercio_key", "nombre_comercio"), "comercio_key"),
        "first-purchases")
    # Identical purchases tie on the order; the earlier of them has the earlier previous time.
    return _with_gap(first).select(*GAP_COLUMNS).orderBy(
        *order, F.col("fecha_transaccion_anterior").asc_nulls_first())


def merchant_groups(wh: Warehouse) -> DataFrame:
    """Per (merchant name, location): fraud loss and all rows, groups with fraud only."""
    per_key = _fraud_measures(wh.fact_transacciones, ["comercio_key"])
    named = per_key.join(wh.dim_comercios.select("comercio_key", "nombre_comercio", "ubicacion"),
                         "comercio_key")
    grouped = _regroup(named, ["nombre_comercio", "ubicacion"])
    return grouped.where(F.col("perdida").isNotNull()).select(
        "nombre_comercio", "ubicacion",
        F.col("perdida").alias("total_perdido_fraude"),
        F.col("transacciones").alias("transacciones_totales"))


def merchant_risk_ranking(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` merchant name and location groups with the largest fraud loss.

    ``rank <= k`` lets the planner keep only each partition's top rows before
    the final single-partition window; at most ``k`` rows are returned even
    when ties cross the cut.
    """
    w = Window.orderBy(F.col("total_perdido_fraude").desc())
    ranked = merchant_groups(wh).withColumn("ranking_riesgo", F.rank().over(w))
    return (ranked.where(F.col("ranking_riesgo") <= k)
            .orderBy("ranking_riesgo", F.col("nombre_comercio").asc_nulls_last(),
                     F.col("ubicacion").asc_nulls_last())
            .limit(k))


def merchant_fraud_loss(wh: Warehouse) -> DataFrame:
    """Every merchant name and location group with fraud, with its global loss rank."""
    return O.global_rank(merchant_groups(wh), "total_perdido_fraude", "ranking_riesgo")


def category_fraud_rate(wh: Warehouse) -> DataFrame:
    """Fraud rate per exact category text (NULL is a group), highest rate first."""
    grouped = wh.fact_transacciones.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("transacciones_totales"),
        F.count_if(F.col("es_fraude") == 1).alias("fraudes_detectados"))
    return grouped.select(
        "categoria", "transacciones_totales", "fraudes_detectados",
        X.exact_percentage("fraudes_detectados", "transacciones_totales")
        .alias("porcentaje_efectivo_fraude"),
    ).orderBy(F.col("porcentaje_efectivo_fraude").desc(), "categoria")


# ----------------------------------------------------------------------------- dashboard


def sliced_kpis(wh: Warehouse, categories: list[str | None] | None = None) -> DataFrame:
    """Audited amount, operations, confirmed incidents and mean score of the selection.

    Every fact row has exactly one merchant and one time row, so the wide view
    has the fact's rows; the KPIs read the fact alone and skip both joins.
    """
    rows = select_categories(wh.fact_transacciones, categories)
    return rows.agg(
        F.coalesce(F.sum("monto"), F.lit(Decimal("0.00"))).cast(LOSS).alias("capital_auditado"),
        F.count(F.lit(1)).alias("volumen_operaciones"),
        F.coalesce(F.sum("es_fraude"), F.lit(0)).cast("long").alias("incidentes_confirmados"),
        F.avg(F.col("anomaly_score").cast("double")).alias("riesgo_promedio"),
    )


def formatted_kpis(wh: Warehouse, categories: list[str | None] | None = None) -> DataFrame:
    """The four KPIs as display text ('$1,234,567.80', '15,000', '0.4923' or 'nan')."""
    k = sliced_kpis(wh, categories)
    return k.select(
        X.format_money("capital_auditado").alias("capital_auditado"),
        X.format_count("volumen_operaciones").alias("volumen_operaciones"),
        X.format_count("incidentes_confirmados").alias("incidentes_confirmados"),
        X.format_score("riesgo_promedio").alias("riesgo_promedio"),
    )


def sliced_top_merchants(wh: Warehouse, categories: list[str | None] | None = None,
                         k: int = 5) -> DataFrame:
    """The ``k`` merchant names (all locations together) with the largest fraud amount."""
    fraud = select_categories(wh.fact_transacciones, categories).where(F.col("es_fraude") == 1)
    per_key = fraud.groupBy("comercio_key").agg(F.sum("monto").alias("monto"))
    named = per_key.join(wh.dim_comercios.select("comercio_key", "nombre_comercio"),
                         "comercio_key").where(F.col("nombre_comercio").isNotNull())
    grouped = named.groupBy("nombre_comercio").agg(F.sum("monto").cast(LOSS).alias("monto"))
    return grouped.orderBy(F.col("monto").desc(), F.col("nombre_comercio").asc()).limit(k)


def sliced_category_rates(wh: Warehouse, categories: list[str | None] | None = None
                          ) -> DataFrame:
    """Per non-null selected category: rows, frauds and the unrounded fraud percentage."""
    rows = select_categories(wh.fact_transacciones, categories).where(
        F.col("categoria").isNotNull())
    grouped = rows.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("total"),
        F.coalesce(F.sum("es_fraude"), F.lit(0)).cast("long").alias("fraudes"))
    return grouped.withColumn("pct_fraude", X.float_percentage("fraudes", "total"))


def category_rate_share(wh: Warehouse, categories: list[str | None] | None = None
                        ) -> DataFrame:
    """Each category's fraud rate as a share of the sum of all returned rates.

    The window covers the per-category result, one row per category label.
    """
    rates = sliced_category_rates(wh, categories)
    total = F.sum("pct_fraude").over(Window.partitionBy())
    return rates.withColumn("pct_share", F.when(total != 0, F.col("pct_fraude") * 100.0 / total))


def category_options(wh: Warehouse) -> DataFrame:
    """Every distinct category label of the fact, NULL included."""
    return wh.fact_transacciones.select("categoria").distinct()


def incident_share(wh: Warehouse) -> DataFrame:
    """Each category's share of all confirmed fraud rows."""
    grouped = wh.fact_transacciones.groupBy("categoria").agg(
        F.count_if(F.col("es_fraude") == 1).alias("fraudes"))
    total = F.sum("fraudes").over(Window.partitionBy())
    return grouped.withColumn(
        "pct_incidentes", F.when(total > 0, F.col("fraudes") * 100.0 / total))


# ----------------------------------------------------------------------------- risk reports


def _time_grouped(wh: Warehouse, keys: list[str | Column]) -> DataFrame:
    return _regroup(_fraud_measures(calendar_parts(timed(wh.fact_transacciones).select(
        "fecha_completa", "monto", "es_fraude")), keys), keys)


def fraud_by_time(wh: Warehouse) -> DataFrame:
    """Fraud counts, losses and exact rates per hour of day and weekend flag."""
    return _rate_report(_time_grouped(wh, ["hora", "es_fin_de_semana"]),
                        ["hora", "es_fin_de_semana"])


def daily_fraud_trend(wh: Warehouse) -> DataFrame:
    """Per calendar day: transactions, amount, frauds, fraud loss and exact fraud rate."""
    grouped = timed(wh.fact_transacciones).groupBy(F.to_date("fecha_completa").alias("fecha")).agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.sum("monto").cast(LOSS).alias("monto_total"),
        F.count_if(F.col("es_fraude") == 1).alias("fraudes"),
        F.sum(X.fraud_loss("monto", "es_fraude")).cast(LOSS).alias("perdida"))
    return grouped.select("fecha", "transacciones", "monto_total", "fraudes", _zero_loss(),
                          X.exact_percentage("fraudes", "transacciones").alias("porcentaje"))


def weekday_hour_fraud_matrix(wh: Warehouse) -> DataFrame:
    """Fraud rate per ISO weekday and hour of day: the weekly heat map."""
    grouped = _time_grouped(wh, ["dia_semana", "hora"])
    return grouped.select("dia_semana", "hora", "transacciones", "fraudes",
                          X.float_percentage("fraudes", "transacciones").alias("pct_fraude"))


def _customer_grouped(wh: Warehouse, keys: list[str | Column]) -> DataFrame:
    per_key = _fraud_measures(wh.fact_transacciones, ["cliente_key"])
    return _regroup(per_key.join(wh.dim_clientes, "cliente_key"), keys)


def fraud_by_profile(wh: Warehouse) -> DataFrame:
    """Fraud counts, losses and exact rates for suspicious-flagged customers and the rest."""
    return _rate_report(_customer_grouped(wh, ["es_sospechoso"]), ["es_sospechoso"])


def fraud_by_age_band(wh: Warehouse) -> DataFrame:
    """Fraud counts, losses and exact rates per customer age decade (NULL age is a group)."""
    banda = (F.floor(F.col("edad") / 10) * 10).cast("int").alias("banda")
    grouped = _customer_grouped(wh, [banda])
    return _rate_report(grouped, ["banda"]).select(
        "banda", "transacciones", "fraudes", "perdida", "porcentaje")


def customer_risk_profile(wh: Warehouse) -> DataFrame:
    """Per customer: purchases, spend, frauds, fraud loss, active period, tokens, flag.

    A first aggregate per (customer, token) makes the distinct-token count a
    plain count in the second, so no row is expanded for a distinct aggregate.
    """
    per_token = timed(wh.fact_transacciones).groupBy("cliente_key", "tarjeta_simulada_hash").agg(
        F.count(F.lit(1)).alias("compras"),
        F.sum("monto").alias("monto_total"),
        F.count_if(F.col("es_fraude") == 1).alias("fraudes"),
        F.sum(X.fraud_loss("monto", "es_fraude")).alias("perdida"),
        F.min("fecha_completa").alias("primera"),
        F.max("fecha_completa").alias("ultima"))
    per_key = per_token.groupBy("cliente_key").agg(
        F.sum("compras").cast("long").alias("compras"),
        F.sum("monto_total").cast(LOSS).alias("monto_total"),
        F.sum("fraudes").cast("long").alias("fraudes"),
        F.sum("perdida").cast(LOSS).alias("perdida"),
        F.min("primera").alias("primera"),
        F.max("ultima").alias("ultima"),
        F.count("tarjeta_simulada_hash").alias("tokens"))
    return per_key.join(wh.dim_clientes.select("cliente_key", "customer_id", "es_sospechoso"),
                        "cliente_key").select(
        "customer_id", "compras", "monto_total", "fraudes", _zero_loss(), "primera", "ultima",
        "tokens", "es_sospechoso")


def merchant_fraud_rate(wh: Warehouse) -> DataFrame:
    """Per merchant id: transactions, frauds, fraud loss and exact rate, no-fraud merchants too."""
    per_key = _fraud_measures(wh.fact_transacciones, ["comercio_key"])
    named = per_key.join(wh.dim_comercios, "comercio_key")
    return named.select("merchant_id", "nombre_comercio", "ubicacion", "transacciones",
                        "fraudes", _zero_loss(),
                        X.exact_percentage("fraudes", "transacciones").alias("porcentaje"))


def location_fraud_loss(wh: Warehouse) -> DataFrame:
    """Per merchant location: merchants, transactions, frauds and fraud loss."""
    per_key = _fraud_measures(wh.fact_transacciones, ["comercio_key"])
    named = per_key.join(wh.dim_comercios.select("comercio_key", "merchant_id", "ubicacion"),
                         "comercio_key")
    grouped = named.groupBy("ubicacion").agg(
        F.count_distinct("merchant_id").alias("comercios"),
        F.sum("transacciones").cast("long").alias("transacciones"),
        F.sum("fraudes").cast("long").alias("fraudes"),
        F.sum("perdida").cast(LOSS).alias("perdida"))
    return grouped.select("ubicacion", "comercios", "transacciones", "fraudes", _zero_loss())


def card_token_summary(wh: Warehouse) -> DataFrame:
    """Per customer with fraud-attempt tokens: rows, attempts, and fraud with and without."""
    per_token = wh.fact_transacciones.groupBy("cliente_key", "tarjeta_simulada_hash").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("es_fraude") == 1).alias("_fraud"))
    named = per_token.join(wh.dim_clientes.select("cliente_key", "customer_id"), "cliente_key")
    attempt = ~F.col("tarjeta_simulada_hash").eqNullSafe(X.plain_card_token("customer_id"))
    grouped = named.groupBy("customer_id").agg(
        F.sum("_rows").cast("long").alias("filas"),
        F.sum(F.when(attempt, F.col("_rows")).otherwise(0)).cast("long").alias("intentos"),
        F.sum(F.when(attempt, F.col("_fraud")).otherwise(0)).cast("long")
        .alias("intentos_fraude"),
        F.sum(F.when(attempt, 0).otherwise(F.col("_fraud"))).cast("long")
        .alias("fraudes_sin_intento"))
    return grouped.where(F.col("intentos") > 0)


def score_band_fraud_rate(wh: Warehouse) -> DataFrame:
    """Observed fraud rate per tenth of the loaded anomaly score (1.0 in band 9).

    Rows without a score form a group of their own, with a null band.
    """
    score = F.col("anomaly_score")
    banda = F.when(score.isNotNull(), F.least(F.floor(score * 10), F.lit(9))).cast("int")
    grouped = wh.fact_transacciones.groupBy(banda.alias("banda")).agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.count_if(F.col("es_fraude") == 1).alias("fraudes"))
    return _rate_report(grouped, ["banda"], with_loss=False)


def score_threshold_confusion(wh: Warehouse, threshold: float = X.CARD_SCORE_THRESHOLD
                              ) -> DataFrame:
    """Confusion counts, precision and recall of ``anomaly_score > threshold`` against fraud."""
    rows = wh.fact_transacciones.where(F.col("anomaly_score").isNotNull())
    pred = F.col("anomaly_score") > F.lit(Decimal(str(threshold)))
    actual = F.col("es_fraude") == 1
    counts = rows.agg(
        F.count_if(pred & actual).alias("vp"), F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & actual).alias("fn"), F.count_if(~pred & ~actual).alias("vn"))
    return counts.select(
        "vp", "fp", "fn", "vn",
        F.try_divide(F.col("vp").cast("double"), (F.col("vp") + F.col("fp")).cast("double"))
        .alias("precision"),
        F.try_divide(F.col("vp").cast("double"), (F.col("vp") + F.col("fn")).cast("double"))
        .alias("recall"))


def fraud_loss_concentration(wh: Warehouse) -> DataFrame:
    """Each merchant's fraud loss with its order and cumulative share, largest first."""
    fraud = wh.fact_transacciones.where(F.col("es_fraude") == 1)
    per_key = fraud.groupBy("comercio_key").agg(F.sum("monto").cast(LOSS).alias("perdida"))
    named = per_key.join(wh.dim_comercios.select("comercio_key", "merchant_id"),
                         "comercio_key").select("merchant_id", "perdida")
    total = named.agg(F.sum("perdida").alias("t")).first()["t"]
    ordered = O.running_total(named, [F.col("perdida").desc(), F.col("merchant_id").asc()],
                              "perdida", "orden", "_acum")
    share = (F.lit(None).cast("double") if not total
             else F.col("_acum").cast("double") * 100.0 / F.lit(float(total)))
    return ordered.select("merchant_id", "perdida", "orden", share.alias("pct_acumulado"))


# ----------------------------------------------------------------------------- sequences


SPANS = (10, 60, 720)  # minutes that divide a day


def _at_another_merchant(wh: Warehouse, max_minutes: float) -> DataFrame:
    """Purchases whose customer's previous purchase was at a different merchant, in keys.

    Holds all of those at most ``max_minutes`` after it. Most purchases have no other one so near, and
    are left out before any row moves.
    """
    rows = timed(wh.fact_transacciones).select(
        "transaction_id", "cliente_key", "fecha_completa", "comercio_key")
    span = next((m for m in SPANS if m >= max_minutes), None)
    if span:
        rows = S.close_rows(rows, "cliente_key", "fecha_completa", span * X.MICROS_PER_MINUTE)
    prev = S.previous_rows(rows, "cliente_key", "fecha_completa", "transaction_id",
                           ["comercio_key"])
    return prev.where(F.col("comercio_key") != F.col("prev_comercio_key"))


def velocity_alerts(wh: Warehouse, max_minutes: float = 10.0) -> DataFrame:
    """Purchases at a different merchant within ``max_minutes`` of the customer's previous one."""
    gap = X.minutes_between("fecha_completa", "prev_fecha_completa")
    alerts = _at_another_merchant(wh, max_minutes).where(gap <= F.lit(max_minutes))
    merchants = wh.dim_comercios.select("comercio_key", "merchant_id")
    before = merchants.toDF("prev_comercio_key", "comercio_anterior")
    return (with_customer(alerts, wh).join(merchants, "comercio_key").join(before, "prev_comercio_key")
            .select("transaction_id", "customer_id", "fecha_completa", "merchant_id",
                    "comercio_anterior", gap.alias("minutos")))


def impossible_travel(wh: Warehouse, max_minutes: float = 60.0) -> DataFrame:
    """Consecutive purchases of one customer in different locations under ``max_minutes`` apart.

    The previous purchase is chosen by time and transaction id alone; its
    location is carried along, not used to order.
    """
    gap = X.minutes_between("fecha_completa", "prev_fecha_completa")
    places = wh.dim_comercios.select("comercio_key", "ubicacion")
    before = places.toDF("prev_comercio_key", "ubicacion_anterior")
    moved = (_at_another_merchant(wh, max_minutes).where(gap < F.lit(max_minutes))
             .join(places, "comercio_key").join(before, "prev_comercio_key")
             .where(F.col("ubicacion") != F.col("ubicacion_anterior")))
    return with_customer(moved, wh).select(
        "transaction_id", "customer_id", "fecha_completa", "ubicacion", "ubicacion_anterior",
        gap.alias("minutos"))


def dormant_reactivation(wh: Warehouse, days: int = 30) -> DataFrame:
    """Purchases that follow more than ``days`` days without a purchase by the same customer."""
    rows = S.dormant_rows(timed(wh.fact_transacciones).select(
        "transaction_id", "cliente_key", "fecha_completa", "monto", "es_fraude"),
        "cliente_key", "fecha_completa", days)
    late = _with_gap(rows).where(F.col("_woke") & (F.col("minutos_desde_ultima_compra") > F.lit(days * 1440.0)))
    return with_customer(late, wh).select(
        "transaction_id", "customer_id", "fecha_completa", "monto", "es_fraude",
        (F.col("minutos_desde_ultima_compra") / 1440.0).alias("dias_inactivo"))


def customer_rolling_spend(wh: Warehouse, hours: int = 24) -> DataFrame:
    """Per purchase: the customer's purchases and spend in the ``hours`` up to and including it."""
    rows = timed(wh.fact_transacciones).select(
        "transaction_id", "cliente_key", "fecha_completa", "monto")
    out = S.trailing_window(rows, "cliente_key", "fecha_completa", "monto",
                            hours * X.MICROS_PER_HOUR, "compras_24h", "gasto_24h")
    return with_customer(out.withColumn("gasto_24h", F.col("gasto_24h").cast(LOSS)), wh).select("transaction_id", "customer_id", "fecha_completa", "monto",
                      "compras_24h", "gasto_24h")


def purchase_bursts(wh: Warehouse, minutes: int = 10, min_count: int = 5) -> DataFrame:
    """Customers with at least ``min_count`` purchases in some closed ``minutes`` span."""
    rows = timed(wh.fact_transacciones).select("cliente_key", "fecha_completa")
    span = next((m for m in SPANS if m >= minutes), None)
    if span and min_count > 1:  # a customer without two purchases so near has no burst
        rows = S.close_rows(rows, "cliente_key", "fecha_completa", span * X.MICROS_PER_MINUTE)
    best = S.densest_span(rows, "cliente_key", "fecha_completa", minutes * X.MICROS_PER_MINUTE,
                          X.MICROS_PER_HOUR, "max_compras_10min", "inicio", min_count)
    return with_customer(best, wh).select("customer_id", "max_compras_10min", "inicio")


def dashboard_slice_summary(wh: Warehouse) -> DataFrame:
    """Totals per category and merchant name, from which any dashboard selection follows.

    The fact is summed by merchant key first, so only small groups meet the merchant names.
    """
    fraud = F.col("es_fraude") == 1
    by_key = wh.fact_transacciones.groupBy("categoria", "comercio_key").agg(
        F.count(F.lit(1)).alias("total"), F.sum("monto").alias("monto"),
        F.sum("es_fraude").alias("fraudes"), F.sum(F.when(fraud, F.col("monto"))).alias(
            "monto_fraude"),
        F.count("anomaly_score").alias("con_score"), F.sum("anomaly_score").alias("suma_score"))
    named = by_key.join(wh.dim_comercios.select("comercio_key", "nombre_comercio"), "comercio_key")
    return named.groupBy("categoria", "nombre_comercio").agg(
        F.sum("total").alias("total"), F.sum("monto").cast(LOSS).alias("monto"),
        F.sum("fraudes").alias("fraudes"), F.sum("monto_fraude").cast(LOSS).alias("monto_fraude"),
        F.sum("con_score").alias("con_score"),
        F.coalesce(F.sum("suma_score"), F.lit(0)).cast("decimal(16,4)").alias("suma_score"))


def common_point_of_compromise(src: dict[str, DataFrame]) -> DataFrame:
    """Merchants by how many of the customers who bought there before any fraud met one later.

    A customer is exposed at a merchant by a purchase strictly before their first fraud, or by any
    purchase if they never had one. Repeated rows change nothing.
    """
    bought = (src["records"].where("customerid IS NOT NULL").select("transactionid", "customerid")
              .join(src["metadata"].select("transactionid", "timestamp", "merchantid"),
                    "transactionid"))
    frauds = src["fraud_indicators"].where("fraudindicator = 1").select("transactionid")
    first_fraud = (bought.join(frauds, "transactionid", "left_semi").groupBy("customerid")
                   .agg(F.min("timestamp").alias("first_fraud"), F.lit(True).alias("victim")))
    visits = bought.where("merchantid IS NOT NULL").groupBy("merchantid", "customerid").agg(
        F.min("timestamp").alias("first_visit"))
    exposed = visits.join(first_fraud, "customerid", "left").where(
        "victim IS NULL OR first_visit < first_fraud")
    return exposed.groupBy(F.col("merchantid").alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("clientes"), F.count("victim").alias("victimas")).withColumn(
        "pct_victimas", F.lit(100.0) * F.col("victimas") / F.col("clientes"))
