"""Approximate aggregates with stated error bounds.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` are
Spark's own mergeable sketches. The most frequent values need none: exact counts
combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centinela.session import shuffle_partitions, written


def distinct_customers_per_merchant(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per merchant (relative standard deviation ``rsd``).

    A sketch takes 13 kilobytes, and rows as they come would need one for nearly every merchant in every
    task. So rows are first moved to their merchant, about 10,000 merchants to a task.
    """
    kept = written(rows.where(F.col("merchant_id").isNotNull() & F.col("customer_id").isNotNull())
                   .select("merchant_id", "customer_id"), "visits")
    merchants = kept.agg(F.approx_count_distinct("merchant_id")).first()[0]
    kept = kept.repartition(
        max(shuffle_partitions(rows.sparkSession), merchants // 10_000), "merchant_id")
    return kept.groupBy("merchant_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("clientes"))


def score_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of the anomaly score per exact category text.

    ``accuracy`` bounds the rank error by ``1 / accuracy`` of each group's rows.
    """
    kept = rows.where(F.col("anomaly_score").isNotNull())
    q = F.percentile_approx("anomaly_score", [0.5, 0.9, 0.99], accuracy)
    return kept.groupBy("categoria").agg(q.alias("_q")).select(
        "categoria", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))


def most_frequent(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of ``key`` and their counts, ties to smaller values.

    Counts are combined before the shuffle, so a very frequent value costs one row per task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).cast("double").alias("compras"))
    return counts.orderBy(F.col("compras").desc(), F.col(key).asc()).limit(k)
