"""Fraud confirmations and corrections that arrive after a warehouse was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centinela.operators.staging import Augmentation
from centinela.session import written
from centinela.sources import warehouse_store as store

FACT = "fact_transacciones"
MOST_BROADCAST = 1_000_000  # changed transactions; the fact stays in place up to here


def merge_fraud_labels(spark: SparkSession, labels: DataFrame, root: str,
                       aug: Augmentation = Augmentation()) -> DataFrame:
    """Sets es_fraude in the written fact to the given labels and publishes the fact as one version.

    ``labels`` has transactionid and fraudindicator; null means no fraud, and of several rows for one
    transaction a confirmation wins. A label applies to all copies of its transaction. Other columns,
    keys, dimensions and rejected rows stay, the last three as the same files. Returns transaction_id,
    the new es_fraude and filas, the fact rows changed; if there are none, nothing is published.
    """
    current = store.read_version(spark, root)
    fact, own = current.fact_transacciones, F.col("transaction_id").cast("long")
    lowest = fact.agg(F.min(own)).first()[0]
    if lowest is None:
        return spark.createDataFrame([], "transaction_id string, es_fraude int, filas long")
    # All original ids lie within one stride of the lowest, and copy i adds i strides.
    original = own - F.floor((own - F.lit(lowest)) / F.lit(aug.stride)).cast("long") * F.lit(aug.stride)
    verdicts = labels.groupBy(F.col("transactionid").alias("_id")).agg(
        (F.max("fraudindicator") == 1).cast("int").alias("_verdict")).fillna(0, ["_verdict"])
    # The copies of a transaction lie together, so its present labels are found without moving each copy.
    present = fact.select(original.alias("_id"), "es_fraude").distinct()
    new = written(present.join(verdicts, "_id").where(~F.col("_verdict").eqNullSafe(F.col("es_fraude")))
                  .select("_id", "_verdict").distinct(), "new-labels")
    labelled = fact.withColumn("_id", original).join(
        F.broadcast(new) if new.count() <= MOST_BROADCAST else new, "_id", "left")
    changed = written(
        labelled.where(F.col("_verdict") != F.col("es_fraude"))
        .groupBy("transaction_id", F.col("_verdict").alias("es_fraude"))
        .agg(F.count(F.lit(1)).alias("filas")), "changed-labels")
    if changed.isEmpty():
        return changed

    version = store.new_version_id()
    store.write_table(labelled.withColumn("es_fraude", F.coalesce("_verdict", "es_fraude"))
                      .select(*fact.columns), root, version, FACT)
    store.publish(spark, root, version, current.version,
                  {**current.parts, FACT: [f"v={version}/{FACT}"]})
    return changed
