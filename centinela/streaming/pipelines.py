"""Streaming jobs: transaction records arrive as files; side extracts are static.

Records are enriched with stream-static left joins into base staged rows, the
same rows the batch staging produces for copy 0. Enriched rows go to a file
sink (exactly once through its commit log). Running aggregates keep their state
in the checkpointed state store and emit changed groups each micro-batch; the
sink writes only these, in a folder of the batch's own, so a batch replayed
after a restart rewrites its folder instead of adding to it. Readers take each
group's newest committed row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from centinela.functions import expressions as X
from centinela.operators.staging import BASE_ONLY, stage_fact
from centinela.schemas import SOURCES

_COMMITS = "_commits"
_COMMIT_SCHEMA = T.StructType([T.StructField("batch", T.LongType(), False),
                               T.StructField("committed_at", T.StringType(), False)])
_EPOCH = _dt.datetime(1970, 1, 1)


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  source: str = "records") -> DataFrame:
    """Transaction records, or another extract, arriving as Parquet files in the folder ``path``.

    ``path`` may also be a pattern that matches single files or whole folders.
    """
    reader = spark.readStream.schema(SOURCES[source][1])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def enrich(records: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """Base staged rows (copy 0) of streaming records joined to the static side extracts."""
    return stage_fact({**sides, "records": records}, BASE_ONLY)


def run_to_end(query_writer, checkpoint: str) -> None:
    """Runs a stream over everything available now, then stops (restartable)."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def enrich_to_table(records: DataFrame, sides: dict[str, DataFrame], output: str,
                    checkpoint: str) -> None:
    """Appends enriched rows to a Parquet table; the file sink commits each batch once."""
    run_to_end(enrich(records, sides).writeStream.format("parquet").option("path", output)
               .outputMode("append"), checkpoint)


# ----------------------------------------------------------------------------- upsert sink


def upsert_sink(root: str):
    """A ``foreachBatch`` function that adds each batch's changed groups to the table ``root``.

    Batch ``b`` is written to ``v=<b>`` with overwrite, then committed by appending ``b`` to the
    commit log, so replaying it is safe. No earlier row is read or rewritten.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/v={batch_id}")
        batch.sparkSession.createDataFrame(
            [(batch_id, _dt.datetime.now(_dt.timezone.utc).isoformat())],
            _COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/{_COMMITS}")
    return merge


def read_upserted(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The newest committed row of every group (``keys``) that a stream has written to ``root``."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(f"{root}/{_COMMITS}")
        rows = spark.read.schema(f"{schema}, v long").parquet(root)
    except AnalysisException:  # no batch has been written yet
        return spark.createDataFrame([], schema)
    committed = rows.join(F.broadcast(log.select(F.col("batch").alias("v")).distinct()), "v")
    columns = [c for c in rows.columns if c != "v"]
    return committed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.max_by(F.struct(*columns), "v").alias("newest")).select("newest.*")


# ----------------------------------------------------------------------------- aggregates


def category_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.count_if(F.col("es_fraude") == 1).alias("fraudes"))


def merchant_counts(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.count_if(F.col("es_fraude") == 1).alias("fraudes"),
        F.sum(X.fraud_loss("monto", "es_fraude")).alias("perdida"))


def hourly_counts(enriched: DataFrame, lateness: str = "72 hours") -> DataFrame:
    """Transactions and frauds per clock hour, keeping windows open for ``lateness``.

    The zoneless time is turned into the instant with the same UTC wall clock,
    so hour windows and the watermark never depend on the session time zone.
    """
    instant = F.timestamp_micros(X.epoch_micros("fecha_completa"))
    timed = enriched.where(F.col("fecha_completa").isNotNull()).withColumn("_t", instant)
    counts = (timed.withWatermark("_t", lateness)
              .groupBy(F.window("_t", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("transacciones"),
                   F.count_if(F.col("es_fraude") == 1).alias("fraudes")))
    start_micros = F.unix_micros(F.col("w.start"))
    inicio = F.lit(_EPOCH).cast(T.TimestampNTZType()) + F.make_dt_interval(
        secs=(start_micros / F.lit(1_000_000)).cast(T.DecimalType(18, 6)))
    return counts.select(inicio.alias("inicio"), "transacciones", "fraudes")


def velocity_groups(metadata: DataFrame, records: DataFrame, max_minutes: int = 10,
                    lateness: str = "72 hours") -> DataFrame:
    """Alerts per customer and hour: a purchase soon after the previous one, at another merchant.

    A group holds one hour of a customer's purchases and the ``max_minutes`` before it, which is all
    that an alert in this hour depends on; so no customer's history has to sit in one group, and a
    group's state goes once the watermark has passed it. A late purchase changes its group's alerts,
    and the group is then given again as a whole. Repeated rows count once.
    """
    instant = F.timestamp_micros(X.epoch_micros("timestamp"))
    hours = F.window("_t", f"{60 + max_minutes} minutes", "60 minutes", f"{60 - max_minutes} minutes")
    purchase = F.struct(F.col("timestamp").alias("at"), F.col("transactionid").alias("id"),
                        F.col("merchantid").alias("merchant"))
    known = records.where("customerid IS NOT NULL").select("transactionid", "customerid").distinct()
    groups = (metadata.where("timestamp IS NOT NULL AND merchantid IS NOT NULL")
              .withColumn("_t", instant).withWatermark("_t", lateness)
              .join(known, "transactionid")
              .groupBy(F.col("customerid").alias("customer_id"), hours.alias("w"))
              .agg(F.array_sort(F.collect_set(purchase)).alias("purchases")))
    hour_start = F.unix_micros("w.start") + F.lit(max_minutes * X.MICROS_PER_MINUTE)

    def alert(own: Column, place: Column) -> Column:
        before = F.get("purchases", place - 1)
        minutes = X.minutes_between(own["at"], before["at"])
        return F.when(
            (before["merchant"] != own["merchant"]) & (minutes <= max_minutes)
            & (X.epoch_micros(own["at"]) >= hour_start),
            F.struct(own["id"].alias("transaction_id"), own["at"].alias("fecha_completa"),
                     own["merchant"].alias("merchant_id"),
                     before["merchant"].alias("comercio_anterior"), minutes.alias("minutos")))

    return groups.where(F.size("purchases") > 1).select(
        "customer_id", F.unix_micros("w.start").alias("hora"),
        F.array_compact(F.transform("purchases", alert)).alias("alertas"))


_VELOCITY_SCHEMA = (
    "customer_id long, hora long, alertas array<struct<transaction_id: long, fecha_completa: "
    "timestamp_ntz, merchant_id: long, comercio_anterior: long, minutos: double>>")


def velocity_alerts(groups: DataFrame) -> DataFrame:
    """One row per alert of the groups."""
    return groups.select("customer_id", F.explode("alertas").alias("a")).select(
        "a.transaction_id", "customer_id", "a.fecha_completa", "a.merchant_id",
        "a.comercio_anterior", "a.minutos")


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that the stream writing to ``root`` has raised and not withdrawn."""
    return velocity_alerts(read_upserted(spark, root, ["customer_id", "hora"], _VELOCITY_SCHEMA))


def purchase_groups(metadata: DataFrame, purchases: DataFrame, lateness: str = "72 hours"
                    ) -> DataFrame:
    """Each customer's purchases by hour, as their metadata arrives.

    ``purchases`` has transactionid, customerid and transactionamount. A late purchase changes its
    hour, which is then given again as a whole; an hour's state goes once the watermark has passed it.
    Repeated rows count once.
    """
    instant = F.timestamp_micros(X.epoch_micros("timestamp"))
    purchase = F.struct("transactionid", "timestamp", "merchantid", "transactionamount")
    return (metadata.where("timestamp IS NOT NULL").withColumn("_t", instant)
            .withWatermark("_t", lateness)
            .join(purchases.where("customerid IS NOT NULL"), "transactionid")
            .groupBy(F.col("customerid").alias("customer_id"), F.window("_t", "1 hour").alias("w"))
            .agg(F.collect_set(purchase).alias("compras"))
            .select("customer_id", F.unix_micros("w.start").alias("hora"), "compras"))


def arrived_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The purchases written to ``root``: transaction_id, customer_id, merchant_id, fecha_completa and
    monto."""
    groups = read_upserted(
        spark, root, ["customer_id", "hora"],
        "customer_id long, hora long, compras array<struct<transactionid: long, "
        "timestamp: timestamp_ntz, merchantid: long, transactionamount: double>>")
    return groups.select("customer_id", F.explode("compras").alias("c")).select(
        F.col("c.transactionid").alias("transaction_id"), "customer_id",
        F.col("c.merchantid").alias("merchant_id"),
        F.col("c.timestamp").alias("fecha_completa"), F.col("c.transactionamount").alias("monto"))


def run_aggregate(aggregated: DataFrame, root: str, checkpoint: str) -> None:
    run_to_end(aggregated.writeStream.outputMode("update")
               .foreachBatch(upsert_sink(root)), checkpoint)


def category_rates(spark: SparkSession, root: str) -> DataFrame:
    counts = read_upserted(spark, root, ["categoria"],
                           "categoria string, transacciones long, fraudes long")
    return counts.select("categoria", "transacciones", "fraudes",
                         X.exact_percentage("fraudes", "transacciones").alias("porcentaje"))


def merchant_losses(spark: SparkSession, root: str) -> DataFrame:
    counts = read_upserted(spark, root, ["merchant_id"],
                           "merchant_id long, transacciones long, fraudes long, perdida double")
    return counts.select("merchant_id", "transacciones", "fraudes",
                         F.coalesce(F.col("perdida"), F.lit(0.0)).alias("perdida"))


def hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    return read_upserted(spark, root, ["inicio"],
                         "inicio timestamp_ntz, transacciones long, fraudes long")
