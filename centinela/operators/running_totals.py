"""Totals of the category report, kept up to date from each arriving batch alone.

A folder holds published versions of two tables: the transactions counted so far, one part per batch,
and the totals over them, one row per category. Merging a batch looks up its ids among those counted,
adds the sums of the new ones to the last totals and publishes both together, so a merge that stops
midway changes nothing and can simply be repeated. No earlier batch is summed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centinela.sources import warehouse_store as store

COUNTED, TOTALS = "contadas", "totales"
_COUNTED_SCHEMA = "transaction_id long, categoria string, es_fraude int, monto double"
_TOTALS_SCHEMA = "categoria string, transacciones long, fraudes long, monto double"


def countable_purchases(src: dict[str, DataFrame]) -> DataFrame:
    """transaction_id, categoria, es_fraude and monto for each distinct transaction and category.

    A transaction without a category row has a null category, a missing fraud indicator is no fraud
    and a missing amount is 0.
    """
    frauds, amounts = (src[name].dropDuplicates(["transactionid"])
                       for name in ("fraud_indicators", "amount"))
    return (src["records"].select("transactionid").distinct()
            .join(src["category"].select("transactionid", "category").distinct(), "transactionid",
                  "left")
            .join(frauds, "transactionid", "left").join(amounts, "transactionid", "left")
            .select(F.col("transactionid").alias("transaction_id"),
                    F.col("category").alias("categoria"),
                    F.coalesce(F.col("fraudindicator") == 1, F.lit(False)).cast("int")
                    .alias("es_fraude"),
                    F.coalesce("transactionamount", F.lit(0.0)).alias("monto")))


def _parts(spark: SparkSession, root: str, paths: list[str], schema: str) -> DataFrame:
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root.rstrip('/')}/{p}" for p in paths])


def category_totals(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """categoria, transacciones, fraudes and monto after ``version``, or after the newest batch."""
    version = version or store.current_version(spark, root)
    paths = store.version_parts(spark, root, version)[TOTALS] if version else []
    return _parts(spark, root, paths, _TOTALS_SCHEMA)


def merge_category_totals(batch: DataFrame, root: str) -> str:
    """Adds the transactions of ``batch`` that no earlier batch brought; returns the new version.

    ``batch`` has the columns of countable_purchases. A transaction counts once in each of the
    categories it has when it first arrives; rows brought again, in this batch or a later one, change
    nothing. The lookup reads just those earlier ids that lie in the batch's own range, which are few
    when ids rise with time.
    """
    spark = batch.sparkSession
    parent = store.current_version(spark, root)
    parts = store.version_parts(spark, root, parent) if parent else {COUNTED: [], TOTALS: []}
    version = store.new_version_id()

    ends = batch.agg(F.min("transaction_id").alias("low"), F.max("transaction_id").alias("high")).first()
    earlier = _parts(spark, root, parts[COUNTED], _COUNTED_SCHEMA).select("transaction_id").where(
        F.col("transaction_id").between(F.lit(ends["low"]), F.lit(ends["high"])))
    fresh = (batch.dropDuplicates(["transaction_id", "categoria"])
             .join(earlier, "transaction_id", "left_anti").select(
        "transaction_id", "categoria", "es_fraude", "monto"))
    store.write_table(fresh.repartitionByRange("transaction_id").sortWithinPartitions(
        "transaction_id"), root, version, COUNTED)

    own = f"v={version}/{COUNTED}"
    added = _parts(spark, root, [own], _COUNTED_SCHEMA).groupBy("categoria").agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("es_fraude").alias("fraudes"),
        F.sum("monto").alias("monto"))
    totals = _parts(spark, root, parts[TOTALS], _TOTALS_SCHEMA).unionByName(added).groupBy(
        "categoria").agg(*[F.sum(c).alias(c) for c in ("transacciones", "fraudes", "monto")])
    store.write_table(totals.coalesce(1), root, version, TOTALS)
    store.publish(spark, root, version, parent,
                  {COUNTED: [*parts[COUNTED], own], TOTALS: [f"v={version}/{TOTALS}"]})
    return version
