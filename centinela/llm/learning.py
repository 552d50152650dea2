"""What the trained text operators share: bounded labelled samples and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def class_sample(labelled: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, or all of a smaller one, with their ``weight``.

    ``labelled`` has doc_id and the label column; rows with a null label are left out. Rows are
    picked by a hash of doc_id, so the sample is the same in every run. Its expected size is at
    most ``per_class`` times the number of classes, however large the table is. ``weight`` is how
    many rows of its class one sampled row stands for.
    """
    rows = labelled.select("doc_id", label).where(F.col(label).isNotNull())
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_class / n)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_STEPS)) / _STEPS
    return rows.withColumn("share", share).where(place < F.col("share")).select(
        "doc_id", label, F.try_divide(F.lit(1.0), "share").alias("weight"))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray,
                 ridge: float = 1e-3) -> np.ndarray:
    """Coefficients, intercept first, of a weighted logistic regression with a small ridge.

    Newton steps with halving until the gain is negligible; the ridge makes the optimum finite
    even if a feature separates the classes or one class is missing.
    """
    x = np.column_stack([np.ones(len(features)), features])
    weights = weights / max(weights.mean(), 1e-300) if len(weights) else weights
    penalty = np.full(x.shape[1], ridge * max(1, len(x)))
    penalty[0] = 1e-6

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float(weights @ (np.logaddexp(0, z) - labels * z) + penalty @ beta ** 2 / 2)

    beta = np.zeros(x.shape[1])
    value = loss(beta)
    while True:
        p = sigmoid(x @ beta)
        gradient = x.T @ (weights * (p - labels)) + penalty * beta
        curvature = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        while loss(beta - step) > value and np.abs(step).max() > 1e-12:
            step /= 2
        new = loss(beta - step)
        if value - new <= 1e-9 * max(1.0, abs(value)):
            return beta
        beta, value = beta - step, new


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))
