"""Fraud models: a calibrated score, a transaction classifier and customer segments.

Model fitting runs as distributed aggregates or Spark ML estimators over the
partitioned rows; only coefficients (a handful of numbers) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from centinela.operators.profiling import canonical_category


def fit_score_logistic(rows: DataFrame, max_iter: int = 50, tol: float = 1e-12) -> DataFrame:
    """Unpenalised maximum-likelihood logistic fit of fraud on the anomaly score.

    Newton-Raphson: each step is one aggregate of the gradient and the 2x2
    Hessian over the partitioned rows. Returns ``intercepto, pendiente, filas``;
    fails if the steps have not settled after ``max_iter`` of them.
    """
    data = rows.where(F.col("anomaly_score").isNotNull()).select(
        F.col("anomaly_score").cast("double").alias("x"),
        F.col("es_fraude").cast("double").alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = data.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy")).first()
        n, sy = int(stats["n"]), float(stats["sy"] or 0.0)
        if n == 0 or sy in (0.0, float(n)):
            raise ValueError("the logistic fit needs both fraud and non-fraud rows")
        b0, b1 = math.log(sy / (n - sy)), 0.0
        for _ in range(max_iter):
            z = F.lit(b0) + F.lit(b1) * F.col("x")
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
            w = p * (F.lit(1.0) - p)
            r = data.agg(
                F.sum(F.col("y") - p).alias("g0"), F.sum((F.col("y") - p) * F.col("x")).alias("g1"),
                F.sum(w).alias("h00"), F.sum(w * F.col("x")).alias("h01"),
                F.sum(w * F.col("x") * F.col("x")).alias("h11")).first()
            det = r["h00"] * r["h11"] - r["h01"] ** 2
            d0 = (r["h11"] * r["g0"] - r["h01"] * r["g1"]) / det
            d1 = (r["h00"] * r["g1"] - r["h01"] * r["g0"]) / det
            b0, b1 = b0 + d0, b1 + d1
            if abs(d0) + abs(d1) < tol * (1.0 + abs(b0) + abs(b1)):
                break
        else:
            raise RuntimeError(f"the logistic fit did not converge in {max_iter} steps")
    finally:
        data.unpersist()
    spark = rows.sparkSession
    return spark.createDataFrame([(b0, b1, n)], "intercepto double, pendiente double, filas long")


def _rate_encoding(train: DataFrame, key: str, name: str) -> DataFrame:
    """Training rows and frauds per ``key``, for a smoothed fraud-rate feature."""
    stats = train.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(f"_{name}_n"), F.sum("label").alias(f"_{name}_f"))
    return stats.select(key, f"_{name}_n", f"_{name}_f")


def _encoded(rows: DataFrame, stats: DataFrame, key: str, name: str, prior: float,
             weight: float, leave_one_out: bool) -> DataFrame:
    joined = rows.join(stats, key, "left")
    n = F.coalesce(F.col(f"_{name}_n"), F.lit(0)).cast("double")
    f = F.coalesce(F.col(f"_{name}_f"), F.lit(0)).cast("double")
    if leave_one_out:
        counted = F.col(f"_{name}_n").isNotNull()  # rows without the key are in no count
        n = n - F.when(counted, 1.0).otherwise(0.0)
        f = f - F.when(counted, F.col("label")).otherwise(0.0)
    # Smoothed towards the training prior: (frauds + w * prior) / (rows + w).
    rate = (f + F.lit(weight * prior)) / (n + F.lit(weight))
    return joined.withColumn(name, rate).drop(f"_{name}_n", f"_{name}_f")


def classifier_features(rows: DataFrame) -> DataFrame:
    """Per-row features from the transaction itself (never its fraud flag)."""
    score = F.col("anomaly_score")
    amount = F.col("monto")
    return rows.select(
        "*",
        F.coalesce(score, F.lit(0.0)).alias("f_score"),
        score.isNull().cast("double").alias("f_score_missing"),
        F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))).alias("f_log_amount"),
        (F.coalesce(amount, F.lit(0.0)) <= 0).cast("double").alias("f_reversal"),
        F.coalesce(F.hour("fecha_completa"), F.lit(12)).cast("double").alias("f_hour"),
        F.coalesce(canonical_category(F.col("categoria")), F.lit("unknown")).alias("f_category"),
        F.coalesce(F.col("es_sospechoso"), F.lit(0)).cast("double").alias("f_suspicious"),
        F.coalesce(F.col("edad"), F.lit(0)).cast("double").alias("f_age"),
        F.log1p(F.abs(F.coalesce(F.col("saldo"), F.lit(0.0)))).alias("f_balance"),
    )


def _fitted_probability(model: PipelineModel, numeric: list[str]) -> F.Column:
    """The fitted regression as a plain expression over the feature columns.

    Scoring then needs none of the pipeline's own functions, only its coefficients.
    """
    indexer, *_, scaler, regression = model.stages
    weights = [c / s if s else 0.0
               for c, s in zip(regression.coefficients.toArray().tolist(), scaler.std.toArray())]
    z, at = F.lit(float(regression.intercept)), len(numeric)
    for name, weight in zip(numeric, weights):
        z = z + F.lit(float(weight)) * F.col(name)
    for name, labels in zip(("f_category", "f_hour_bucket"), indexer.labelsArray):
        own = F.lit(float(weights[at + len(labels)]))  # of labels that training never met
        for label, weight in zip(labels, weights[at:]):
            own = F.when(F.col(name) == label, float(weight)).otherwise(own)
        z, at = z + own, at + len(labels) + 1
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fraud_classifier(rows: DataFrame, is_training: F.Column, seed: int = 7) -> DataFrame:
    """Trains on the rows where ``is_training`` holds and scores the others.

    ``rows`` are base staged rows with customer attributes (``es_sospechoso``,
    ``edad``, ``saldo``). Merchant and customer fraud rates are target-encoded
    from training rows only, leave-one-out on the training rows themselves.
    The model is an L2-regularised logistic regression: deterministic and
    trained by distributed L-BFGS. Returns ``transaction_id, probabilidad``.
    """
    base = classifier_features(rows.withColumn("label", F.col("es_fraude").cast("double"))) \
        .withColumn("_train", is_training)
    train = base.where("_train")
    prior_row = train.agg(F.avg("label").alias("p")).first()
    prior = float(prior_row["p"] or 0.0)
    merchant_stats = _rate_encoding(train, "merchant_id", "f_merchant_rate")
    customer_stats = _rate_encoding(train, "customer_id", "f_customer_rate")

    def encode(df: DataFrame, loo: bool) -> DataFrame:
        df = _encoded(df, merchant_stats, "merchant_id", "f_merchant_rate", prior, 50.0, loo)
        return _encoded(df, customer_stats, "customer_id", "f_customer_rate", prior, 20.0, loo)

    train_enc = encode(train, True).persist(StorageLevel.MEMORY_AND_DISK)
    test_enc = encode(base.where(~F.col("_train")), False)
    numeric = ["f_score", "f_score_missing", "f_log_amount", "f_reversal", "f_suspicious",
               "f_age", "f_balance", "f_merchant_rate", "f_customer_rate"]
    hour_bucket = (F.floor(F.col("f_hour") / 3)).cast("string")
    train_enc = train_enc.withColumn("f_hour_bucket", hour_bucket)
    test_enc = test_enc.withColumn("f_hour_bucket", hour_bucket)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["f_category", "f_hour_bucket"],
                      outputCols=["i_category", "i_hour"], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["i_category", "i_hour"], outputCols=["o_category", "o_hour"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[*numeric, "o_category", "o_hour"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4,
                           elasticNetParam=0.0, maxIter=200, tol=1e-10),
    ])
    try:
        model = pipeline.fit(train_enc)
    finally:
        train_enc.unpersist()
    return test_enc.select(
        "transaction_id", F.round(_fitted_probability(model, numeric), 9).alias("probabilidad"))


def customer_features(rows: DataFrame) -> DataFrame:
    """Per customer: spending, timing and fraud behaviour from base rows."""
    hour = F.hour("fecha_completa")
    return rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("compras"),
        F.coalesce(F.sum("monto"), F.lit(0.0)).alias("gasto"),
        F.coalesce(F.avg("monto"), F.lit(0.0)).alias("ticket_medio"),
        F.avg(F.when((hour < 6) | (hour >= 22), 1.0).otherwise(0.0)).alias("nocturnas"),
        F.avg(F.coalesce(F.col("anomaly_score"), F.lit(0.0))).alias("riesgo_medio"),
        F.avg(F.col("es_fraude").cast("double")).alias("tasa_fraude"),
    )


def customer_segments(rows: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """K-means segments of customers on standardised behaviour features."""
    feats = customer_features(rows).select(
        "*", F.log1p("compras").alias("_c"), F.log1p(F.abs("gasto")).alias("_g"),
        F.log1p(F.abs("ticket_medio")).alias("_t"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_c", "_g", "_t", "nocturnas", "riesgo_medio", "tasa_fraude"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segmento", k=k, seed=seed, maxIter=50),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segmento").cast("int").alias("segmento"), "compras", "gasto",
        "ticket_medio", "nocturnas", "riesgo_medio", "tasa_fraude")
