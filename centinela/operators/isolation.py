"""How unusual a purchase is, found without any fraud labels by an isolation forest.

Every tree splits a small random part of the purchases at random values until each stands alone. What
few splits set apart is unusual. The trees are grown from a sample of fixed size, because larger ones
hide unusual rows among usual ones; every purchase is then scored against all trees.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES = 100
ROWS_PER_TREE = 256
_DEPTH = 8  # splits that set apart one of 256 rows on average
_PARTS = 10 ** 6  # logarithms are added as whole millionths, so that sums don't depend on their order


def _expected_splits(rows: np.ndarray) -> np.ndarray:
    """Splits that a random tree needs on average to set apart one of ``rows`` rows."""
    n = np.maximum(rows, 2).astype(float)
    return np.where(rows < 2, 0.0, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n)


def grow_tree(rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, ...]:
    """A complete binary tree: each inner node's feature and value, and each leaf's path length.

    Node i has the children 2i + 1 (below the value) and 2i + 2. A node that can't be split sends
    everything to its first child.
    """
    inner = (1 << _DEPTH) - 1
    feature, value = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
    depth, size = np.zeros(2 * inner + 1), np.zeros(2 * inner + 1, dtype=np.int64)
    members = {0: rows}
    for node in range(inner):
        own = members.pop(node, rows[:0])
        low, high = (own.min(axis=0), own.max(axis=0)) if len(own) else (np.zeros(1), np.zeros(1))
        varied = np.flatnonzero(high > low)
        first, second = 2 * node + 1, 2 * node + 2
        depth[[first, second]] = depth[node]
        if len(varied):
            feature[node] = random.choice(varied)
            value[node] = random.uniform(low[feature[node]], high[feature[node]])
            below = own[:, feature[node]] <= value[node]
            members[first], members[second] = own[below], own[~below]
            depth[[first, second]] += 1
        else:
            members[first] = own
    for node, own in members.items():
        size[node] = len(own)
    return feature, value, (depth + _expected_splits(size))[inner:]


def isolation_score(sample: np.ndarray, features: list[str], seed: int = 5) -> Column:
    """A score from 0 to 1 over the columns ``features``, from trees grown on the rows of ``sample``."""
    random = np.random.default_rng(seed)
    per_tree = min(ROWS_PER_TREE, len(sample))
    trees = [grow_tree(sample[random.choice(len(sample), per_tree, replace=False)], random)
             for _ in range(TREES)]
    usual = max(float(_expected_splits(np.array(per_tree))), 1.0)

    @F.pandas_udf("double")
    def score(columns: pd.DataFrame) -> pd.Series:
        rows = columns.to_numpy(dtype=float)
        at, splits = np.arange(len(rows)), np.zeros(len(rows))
        for feature, value, length in trees:
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(_DEPTH):
                node = 2 * node + 1 + (rows[at, feature[node]] > value[node])
            splits += length[node - len(value)]
        return pd.Series(2.0 ** (-splits / len(trees) / usual))

    return score(F.struct(*features))


def purchase_features(purchases: DataFrame) -> DataFrame:
    """transaction_id with what is compared: the amount's size and sign, how much it exceeds what the
    customer usually pays, and how rare purchases are at that hour of the day.
    """
    size = F.log1p(F.abs("monto"))
    rows = purchases.select("transaction_id", "customer_id", F.hour("fecha_completa").alias("hora"),
                            size.alias("tam"), (F.signum("monto") * size).alias("importe"))
    customers = rows.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        (F.sum((F.col("tam") * _PARTS).cast("long")) / F.count(F.lit(1)) / _PARTS).alias("habitual"))
    hours = rows.groupBy("hora").agg(F.log(F.count(F.lit(1))).alias("frecuencia"))  # 24 rows
    return (rows.join(F.broadcast(hours), "hora").join(customers, "customer_id", "left")
            .select("transaction_id", "importe", "frecuencia",
                    (F.col("tam") - F.coalesce("habitual", "tam")).alias("exceso")))


def unusual_purchases(purchases: DataFrame) -> DataFrame:
    """transaction_id and rareza, from 0 to 1 and higher for more unusual purchases.

    ``purchases`` has transaction_id (unique), customer_id, fecha_completa and monto; rows without time
    or amount are left out. The trees grow from the TREES * ROWS_PER_TREE purchases with the smallest
    hashed ids, so the same data always give the same scores.
    """
    known = purchases.where("fecha_completa IS NOT NULL AND monto IS NOT NULL AND NOT isnan(monto)")
    rows = purchase_features(known)
    names = ["importe", "frecuencia", "exceso"]
    sample = rows.orderBy(F.xxhash64("transaction_id"), "transaction_id").limit(
        TREES * ROWS_PER_TREE).select(*names).toPandas().to_numpy(dtype=float)
    if not len(sample):
        return known.select("transaction_id", F.lit(0.0).alias("rareza"))
    return rows.select("transaction_id", isolation_score(sample, names).alias("rareza"))
