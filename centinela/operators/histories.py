"""What was known about an entity just before each event, and runs of events without a long pause.

One merchant or customer may hold a large share of all events, so no window covers an entity's whole
history. Windows run inside (entity, hour) partitions; a summary with one row per entity and hour,
bounded by the time span and not by the number of events, carries the state from hour to hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centinela.functions import expressions as X
from centinela.operators.sequences import previous_rows
from centinela.session import written


def known_purchases(src: dict[str, DataFrame]) -> DataFrame:
    """Every transaction with its time: transaction_id, customer_id, merchant_id, fecha_completa
    and es_fraude.

    Repeated rows of the extracts count once; a missing fraud indicator is no fraud. The joins share
    one partitioning by transaction id.
    """
    records, metadata, frauds = (src[name].dropDuplicates(["transactionid"]) for name in (
        "records", "metadata", "fraud_indicators"))
    return (records.select("transactionid", "customerid")
            .join(metadata.select("transactionid", "merchantid", "timestamp"), "transactionid")
            .join(frauds.select("transactionid", "fraudindicator"), "transactionid", "left")
            .select(F.col("transactionid").alias("transaction_id"),
                    F.col("customerid").alias("customer_id"),
                    F.col("merchantid").alias("merchant_id"),
                    F.col("timestamp").alias("fecha_completa"),
                    F.coalesce(F.col("fraudindicator") == 1, F.lit(False)).cast("int")
                    .alias("es_fraude")))


def categorised_purchases(src: dict[str, DataFrame]) -> DataFrame:
    """customer_id, categoria and es_fraude for each distinct pair of transaction and category.

    A transaction without a category row has a null category; repeated rows count once.
    """
    records, frauds = (src[name].dropDuplicates(["transactionid"])
                       for name in ("records", "fraud_indicators"))
    categories = src["category"].select("transactionid", "category").distinct()
    return (records.select("transactionid", "customerid").join(categories, "transactionid", "left")
            .join(frauds.select("transactionid", "fraudindicator"), "transactionid", "left")
            .select(F.col("customerid").alias("customer_id"), F.col("category").alias("categoria"),
                    F.coalesce(F.col("fraudindicator") == 1, F.lit(False)).cast("int")
                    .alias("es_fraude")))


def earlier_events(events: DataFrame, entity: str, ts: str, marked: Column, count_name: str,
                   marked_name: str, last_name: str) -> DataFrame:
    """Adds how many events of the same entity are strictly earlier, how many of these are marked
    and when the last marked one was.

    Events at the same instant don't see each other. Events without entity or time have no history
    and are in none: their counts are 0. ``marked`` may be null, which is not marked.
    """
    valid = F.col(entity).isNotNull() & F.col(ts).isNotNull()
    rows = written(events.withColumns({
        "_t": F.when(valid, X.epoch_micros(ts)), "_marked": F.when(valid & marked, F.col(ts)),
        "_hour": F.floor(X.epoch_micros(ts) / X.MICROS_PER_HOUR).cast("long")}), "events")

    def state(over, n: Column, n_marked: Column, last: Column, suffix: str) -> list[Column]:
        return [F.coalesce(F.sum(n).over(over), F.lit(0)).alias(f"_n{suffix}"),
                F.coalesce(F.sum(n_marked).over(over), F.lit(0)).alias(f"_m{suffix}"),
                F.max(last).over(over).alias(f"_last{suffix}")]

    within = Window.partitionBy(entity, "_hour").orderBy("_t").rangeBetween(
        Window.unboundedPreceding, -1)
    one, is_marked = F.when(valid, 1), F.when(F.col("_marked").isNotNull(), 1)
    own = rows.select("*", *state(within, one, is_marked, F.col("_marked"), ""))
    hours = rows.where(valid).groupBy(entity, "_hour").agg(
        F.count("_t").alias("n"), F.count("_marked").alias("m"), F.max("_marked").alias("last"))
    before = Window.partitionBy(entity).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(F.col(entity).alias("_entity"), F.col("_hour").alias("_at"), *state(
        before, F.col("n"), F.col("m"), F.col("last"), "0"))
    joined = own.join(carried, (F.col(entity) == F.col("_entity"))
                      & (F.col("_hour") == F.col("_at")), "left")

    def total(name: str) -> Column:
        return F.when(valid, F.col(name) + F.col(f"{name}0")).otherwise(0).cast("long")

    return joined.select(*events.columns, total("_n").alias(count_name),
                         total("_m").alias(marked_name),
                         F.when(valid, F.coalesce("_last", "_last0")).alias(last_name))


def merchant_state_at_purchase(purchases: DataFrame) -> DataFrame:
    """Every purchase at a known merchant with that merchant's fraud history just before it.

    compras_previas, fraudes_previos and ultimo_fraude describe the merchant's purchases at strictly
    earlier times, so rules and models that use them never look ahead.
    """
    found = earlier_events(purchases.where("merchant_id IS NOT NULL"), "merchant_id",
                           "fecha_completa", F.col("es_fraude") == 1, "compras_previas",
                           "fraudes_previos", "ultimo_fraude")
    return found.select("transaction_id", "merchant_id", "fecha_completa", "compras_previas",
                        "fraudes_previos", "ultimo_fraude")


def _runs(rows: DataFrame, pause_minutes: int) -> DataFrame:
    """customer_id, fecha_completa, hour and inicio: where the run of each instant in ``rows`` begins.

    A run ends with a pause above ``pause_minutes``. Whether an instant begins a run follows from the one
    before it, and each later instant belongs to the last beginning; both are looked up hour by hour.
    """
    instants = written(rows.select("customer_id", "fecha_completa").distinct().withColumn(
        "_none", F.lit(0)), "instants")
    gap = X.minutes_between("fecha_completa", "prev_fecha_completa")
    begun = written(previous_rows(instants, "customer_id", "fecha_completa", "_none", []).select(
        "customer_id", "fecha_completa", F.floor(X.epoch_micros("fecha_completa") / X.MICROS_PER_HOUR)
        .alias("hour"), F.when(F.coalesce(gap > pause_minutes, F.lit(True)), F.col("fecha_completa"))
        .alias("begin")), "begun")
    within = Window.partitionBy("customer_id", "hour").orderBy("fecha_completa")
    before = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, -1)
    carried = begun.groupBy("customer_id", "hour").agg(F.max("begin").alias("last")).select(
        "customer_id", "hour", F.max("last").over(before).alias("carried"))
    return begun.withColumn("own", F.max("begin").over(within)).join(
        carried, ["customer_id", "hour"]).select(
        "customer_id", "fecha_completa", "hour", F.coalesce("own", "carried").alias("inicio"))


def sessions(purchases: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Each customer's purchases in runs without a pause above ``pause_minutes``.

    ``purchases`` has customer_id, merchant_id, fecha_completa and monto. One row per run: inicio and
    fin, the number of purchases, the different known merchants and the spend, in which reversals are
    negative and missing amounts count as 0. Purchases without customer or time are in no session.
    """
    known = purchases.where("customer_id IS NOT NULL AND fecha_completa IS NOT NULL")
    rows = written(known.groupBy("customer_id", "fecha_completa", "merchant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto").alias("monto")), "purchases")
    placed = _runs(rows, pause_minutes).drop("hour")
    per_merchant = rows.join(placed, ["customer_id", "fecha_completa"]).groupBy(
        "customer_id", "inicio", "merchant_id").agg(
        F.max("fecha_completa").alias("fin"), F.sum("n").alias("n"), F.sum("monto").alias("monto"))
    return per_merchant.groupBy("customer_id", "inicio").agg(
        F.max("fin").alias("fin"), F.sum("n").alias("compras"),
        F.count("merchant_id").alias("comercios"),
        F.coalesce(F.sum("monto"), F.lit(0.0)).cast("double").alias("gasto"))


def high_purchases(purchases: DataFrame, times: float = 5.0, at_least: int = 5,
                   pause_days: int = 30) -> DataFrame:
    """Purchases above ``times`` the mean of what the same customer spent before.

    ``purchases`` has transaction_id (unique), customer_id, fecha_completa and monto; those without
    customer or time, or with an amount that isn't positive, take no part. The mean covers the purchases
    at strictly earlier times since the customer's last pause of more than ``pause_days``, of which there
    must be ``at_least`` so many. compras_previas and media_previa are their number and mean.
    """
    known = written(purchases.where(
        "customer_id IS NOT NULL AND fecha_completa IS NOT NULL AND monto > 0 AND NOT isnan(monto)")
        .select("transaction_id", "customer_id", "fecha_completa", "monto"), "purchases")
    instants = known.groupBy("customer_id", "fecha_completa").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto").alias("total"))
    placed = written(instants.join(_runs(known, pause_days * 24 * 60),
                                   ["customer_id", "fecha_completa"]), "placed")
    run = ["customer_id", "inicio"]

    def earlier(window, suffix: str) -> list[Column]:
        over = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(over), F.lit(0)).alias(c + suffix) for c in ("n", "total")]

    within = placed.select(*run, "hour", "fecha_completa", *earlier(
        Window.partitionBy(*run, "hour").orderBy("fecha_completa"), "_own"))
    carried = placed.groupBy(*run, "hour").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        *run, "hour", *earlier(Window.partitionBy(*run).orderBy("hour"), "_before"))
    count = F.col("n_own") + F.col("n_before")
    usual = within.join(carried, [*run, "hour"]).where(count >= at_least).select(
        "customer_id", "fecha_completa", count.alias("compras_previas"),
        F.try_divide(F.col("total_own") + F.col("total_before"), count).alias("media_previa"))
    return known.join(usual, ["customer_id", "fecha_completa"]).where(
        F.col("monto") > times * F.col("media_previa")).select(
        "transaction_id", "customer_id", "fecha_completa", "monto", "compras_previas", "media_previa")
