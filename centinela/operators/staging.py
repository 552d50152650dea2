"""Staging the transaction fact from the six transaction extracts.

The six extracts all join on ``transactionid``. Chained sort-merge joins on
the same key reuse one hash partitioning, so each extract is shuffled once;
the joins run before the copies are made, on one fifteenth of the final rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centinela.functions import expressions as X


@dataclass(frozen=True)
class Augmentation:
    """How transactions are scaled up: copies, id stride, day step and amount step.

    Copy ``i`` gets ``id + i * stride``, ``timestamp + i * day_step`` days and
    ``amount * (1 + amount_step * i)`` (linear, not compounded). The stride must
    be even, so an id's parity and therefore its card token is the same in
    every copy, and must exceed the id span so copies never collide.
    """

    copies: int = 15
    stride: int = 10**13
    day_step: int = 1
    amount_step: float = 0.005

    def validate(self) -> None:
        if self.copies < 1:
            raise ValueError(f"copies must be at least 1, got {self.copies}")
        if self.stride % 2 != 0:
            raise ValueError(f"the id stride must be even, got {self.stride}")


BASE_ONLY = Augmentation(copies=1)


def check_stride(records: DataFrame, aug: Augmentation) -> None:
    """Fails when the stride does not exceed the span of transaction ids (one small action)."""
    aug.validate()
    if aug.copies == 1:
        return
    row = records.agg(F.min("transactionid").alias("lo"), F.max("transactionid").alias("hi")).first()
    if row is None or row["lo"] is None:
        return
    span = int(row["hi"]) - int(row["lo"])
    if aug.stride <= span:
        raise ValueError(
            f"id stride {aug.stride} does not exceed the transaction id span {span}; "
            "copies would collide")


ASSEMBLED_COLUMNS = ("transactionid", "customerid", "merchantid", "timestamp",
                     "transactionamount", "anomalyscore", "category", "fraudindicator")


def assemble_transactions(src: dict[str, DataFrame]) -> DataFrame:
    """Every record row, repeats kept, left-joined to the five side extracts.

    Each match makes its own row (fan-out); NULL ids never match; side rows
    with no record are ignored. The records' own ``amount`` is dropped: the
    real amount is ``transactionamount``.
    """
    out = src["records"].select("transactionid", "customerid")
    sides = (
        src["metadata"].select("transactionid", "timestamp", "merchantid"),
        src["amount"].select("transactionid", "transactionamount"),
        src["anomaly"].select("transactionid", "anomalyscore"),
        src["fraud_indicators"].select("transactionid", "fraudindicator"),
        src["category"].select("transactionid", "category"),
    )
    for side in sides:
        out = out.join(side, on="transactionid", how="left")
    return out.select(*ASSEMBLED_COLUMNS)


def augment_transactions(assembled: DataFrame, aug: Augmentation = Augmentation()) -> DataFrame:
    """``copies`` shifted copies of each row, with ``copia`` = 0..copies-1.

    Shifts ``transactionid``, ``timestamp`` and ``transactionamount``; every
    other column is carried through unchanged. Copy 0 equals its input row.
    """
    aug.validate()
    i = F.col("copia")
    shifted = {
        "transactionid": F.col("transactionid") + i.cast(T.LongType()) * F.lit(aug.stride),
        "timestamp": X.shift_days("timestamp", i * F.lit(aug.day_step)),
        "transactionamount": F.col("transactionamount")
        * (F.lit(1.0) + F.lit(aug.amount_step) * i),
    }
    copies = assembled.withColumn("copia", F.explode(F.sequence(F.lit(0), F.lit(aug.copies - 1))))
    return copies.select(
        *[shifted[c].alias(c) if c in shifted else F.col(c) for c in assembled.columns],
        i.cast(T.IntegerType()).alias("copia"))


STAGED_COLUMNS = ("transaction_id", "customer_id", "merchant_id", "fecha_completa", "monto",
                  "anomaly_score", "categoria", "es_fraude", "tarjeta_simulada_hash")


def stage_fact(src: dict[str, DataFrame], aug: Augmentation = Augmentation(),
               threshold: float = X.CARD_SCORE_THRESHOLD, keep_copy: bool = False,
               assembled: DataFrame | None = None) -> DataFrame:
    """The staged fact with natural keys: assembled rows, shifted copies and card tokens.

    The token is computed once per assembled row, before the copies: the stride
    is even, so every copy has the base id's parity. ``aug=BASE_ONLY`` gives the
    base rows (copy 0) without generating the other copies. ``assembled`` may hold rows that are
    assembled already; its further columns are carried along.
    """
    rows = assemble_transactions(src) if assembled is None else assembled
    further = [c for c in rows.columns if c not in ASSEMBLED_COLUMNS]
    base = rows.withColumn(
        "tarjeta_simulada_hash",
        X.card_token("customerid", "anomalyscore", "transactionid", threshold))
    if aug.copies > 1:
        copies = augment_transactions(base, aug)
    else:
        copies = base.withColumn("copia", F.lit(0))
    cols = [
        F.col("transactionid").alias("transaction_id"),
        F.col("customerid").alias("customer_id"),
        F.col("merchantid").alias("merchant_id"),
        F.col("timestamp").alias("fecha_completa"),
        F.col("transactionamount").alias("monto"),
        X.nan_to_null("anomalyscore").alias("anomaly_score"),
        F.col("category").alias("categoria"),
        F.coalesce(F.col("fraudindicator"), F.lit(0)).cast(T.IntegerType()).alias("es_fraude"),
        F.col("tarjeta_simulada_hash"),
    ]
    if keep_copy:
        cols.append(F.col("copia"))
    return copies.select(*cols, *further)


def card_fingerprints(src: dict[str, DataFrame],
                      threshold: float = X.CARD_SCORE_THRESHOLD) -> DataFrame:
    """Each assembled row's transaction id, customer and simulated card token."""
    return assemble_transactions(src).select(
        "transactionid", "customerid",
        X.card_token("customerid", "anomalyscore", "transactionid", threshold)
        .alias("tarjeta_simulada_hash"))


def conform_warehouse_types(staged: DataFrame) -> DataFrame:
    """Ids to decimal text, money to ``decimal(12,2)``, scores to ``decimal(6,4)``.

    Rounding is half away from zero; a value whose rounded magnitude overflows
    the declared precision fails the job instead of becoming NULL.
    """
    return staged.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("merchant_id").cast("string").alias("merchant_id"),
        "fecha_completa",
        X.round_money("monto").alias("monto"),
        X.round_score("anomaly_score").alias("anomaly_score"),
        "categoria",
        "es_fraude",
        "tarjeta_simulada_hash",
    )
