"""How long customers stay free of fraud, and how certain fraud rates are.

Both first reduce customers to the few different facts that matter, a duration or a number of purchases
with a number of frauds, and count how many customers share them. What follows works on these counts,
whatever the number of customers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centinela.functions import expressions as X

DRAWS = 4000  # imagined repetitions behind an interval
TAIL = 0.025  # share of the repetitions on either side of a 95% interval


def time_to_first_fraud(purchases: DataFrame, flags: DataFrame) -> DataFrame:
    """The share of customers still free of fraud after n days, by es_sospechoso.

    ``purchases`` has customer_id, fecha_completa and es_fraude, ``flags`` customerid and
    suspiciousflag (null or missing: 0). A customer is observed from the first purchase to the first
    fraud or, without one, to the last purchase of all customers, in full days. en_riesgo counts those
    observed for at least ``dia`` days, fraudes those whose first fraud came on it, and pct_libres is
    the product-limit estimate, which uses customers without fraud for as long as they were observed.
    """
    known = purchases.where("customer_id IS NOT NULL AND fecha_completa IS NOT NULL")
    last = known.agg(F.max("fecha_completa")).first()[0]
    fraud = F.when(F.col("es_fraude") == 1, F.col("fecha_completa"))
    customers = known.groupBy("customer_id").agg(
        F.min("fecha_completa").alias("first"), F.min(fraud).alias("fraud")).withColumn(
        "end", F.coalesce("fraud", F.lit(last).cast("timestamp_ntz")))
    days = F.floor((X.epoch_micros("end") - X.epoch_micros("first")) / X.MICROS_PER_DAY).cast("int")
    flagged = flags.groupBy("customerid").agg(F.max("suspiciousflag").alias("flag"))
    ended = customers.join(flagged, F.col("customer_id") == F.col("customerid"), "left").groupBy(
        F.coalesce("flag", F.lit(0)).cast("int").alias("es_sospechoso"), days.alias("dia")).agg(
        F.count(F.lit(1)).alias("n"), F.count("fraud").alias("fraudes"))
    # One row per day from here on. Days on which nobody's time ended are filled in.
    every_day = ended.groupBy("es_sospechoso").agg(F.max("dia").alias("last")).select(
        "es_sospechoso", F.explode(F.sequence(F.lit(0), "last")).alias("dia"))
    by_day = Window.partitionBy("es_sospechoso").orderBy("dia")
    later = by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (every_day.join(ended, ["es_sospechoso", "dia"], "left").fillna(0, ["n", "fraudes"])
            .withColumn("en_riesgo", F.sum("n").over(later))
            .select("es_sospechoso", "dia", "en_riesgo", "fraudes", (100 * F.product(
                1 - F.col("fraudes") / F.col("en_riesgo")).over(by_day)).alias("pct_libres")))


def _drawn_sums(alike: DataFrame) -> DataFrame:
    """categoria, draw, n and frauds: the sums of every repetition, added up within tasks first.

    Customers are drawn with replacement, so each comes up a Poisson number of times, and
    ``customers`` alike ones together come up a Poisson number of times too. The numbers depend on the
    row alone, not on where it lies.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for categoria, n, frauds, customers, seed in zip(*(c.to_pylist() for c in batch.columns)):
                times = np.random.default_rng(seed % 2 ** 64).poisson(customers, DRAWS)
                own = sums.setdefault(categoria, np.zeros((2, DRAWS), dtype=np.int64))
                own += np.outer([n, frauds], times)
        for categoria, own in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([categoria] * DRAWS, pa.string()), pa.array(np.arange(DRAWS)),
                 *map(pa.array, own)], names=["categoria", "draw", "n", "frauds"])

    return alike.select("categoria", "n", "frauds", "customers",
                        F.xxhash64("categoria", "n", "frauds").alias("seed")).mapInArrow(
        run, "categoria string, draw long, n long, frauds long").groupBy("categoria", "draw").agg(
        F.sum("n").alias("n"), F.sum("frauds").alias("frauds"))


def fraud_rate_intervals(purchases: DataFrame) -> DataFrame:
    """Each category's fraud rate with a 95% interval that allows for customers who buy repeatedly.

    ``purchases`` has customer_id, categoria and es_fraude; a null categoria is a category, rows
    without customer take no part. The interval (bajo, alto) spans what the rate would be if other
    customers of the same kind had come: whole customers are drawn anew, with all their purchases.
    Rerunning gives the same interval.
    """
    fraud = F.count_if(F.col("es_fraude") == 1)
    alike = purchases.where("customer_id IS NOT NULL").groupBy("categoria", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), fraud.alias("frauds")).groupBy("categoria", "n", "frauds").agg(
        F.count(F.lit(1)).alias("customers"))
    rate = F.lit(100.0) * F.col("frauds") / F.col("n")
    ends = _drawn_sums(alike).where("n > 0").withColumn("rate", rate).groupBy("categoria").agg(*[
        F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY rate)").alias(name)
        for name, share in (("bajo", TAIL), ("alto", 1 - TAIL))]).withColumnRenamed("categoria", "c")
    totals = alike.groupBy("categoria").agg(
        F.sum(F.col("n") * F.col("customers")).alias("transacciones"),
        F.sum(F.col("frauds") * F.col("customers")).alias("fraudes"))
    return totals.join(ends, F.col("categoria").eqNullSafe(F.col("c"))).select(
        "categoria", "transacciones", "fraudes",
        (F.lit(100.0) * F.col("fraudes") / F.col("transacciones")).alias("porcentaje"), "bajo", "alto")
