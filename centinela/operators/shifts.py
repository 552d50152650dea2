"""Days on which the rate of an event changed for good.

Days are first counted per entity, so an entity's history is one short row per day however many events
it has. Each entity's days are then cut into periods with a steady rate by dynamic programming: the
best cut of every tail of the history is found from the best cuts of shorter tails.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUT_COST = 10.0  # what a further period has to save in misfit
SAME_COST = 1e-6  # total costs this close count as equal


def misfit(frauds: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Twice the negative log-likelihood of periods with ``frauds`` among ``n``, at their own rate."""
    def part(k: np.ndarray) -> np.ndarray:
        return k * np.log(np.where(k > 0, n / np.maximum(k, 1), 1))

    return 2 * (part(frauds) + part(n - frauds))


def best_cuts(frauds: np.ndarray, n: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """The places where new periods begin in the partition with the lowest total cost.

    Among equal totals fewer cuts win, then the earlier first differing place.
    """
    days = len(n)
    frauds, n = (np.concatenate([[0], np.cumsum(values)]) for values in (frauds, n))
    cost, cuts = np.zeros(days + 1), np.zeros(days + 1, dtype=np.int64)
    next_cut = np.full(days + 1, days)
    for first in range(days - 1, -1, -1):
        ends = np.arange(first + 1, days + 1)
        more = (ends < days).astype(np.int64)
        total = misfit(frauds[ends] - frauds[first], n[ends] - n[first]) + more * cut_cost + cost[ends]
        equal = np.flatnonzero(total <= total.min() + SAME_COST)
        best = equal[np.argmin((more + cuts[ends])[equal])]  # the first of several is the earliest
        cost[first], next_cut[first] = total[best], ends[best]
        cuts[first] = more[best] + cuts[ends[best]]
    places, at = [], next_cut[0] if days else 0
    while at < days:
        places.append(int(at))
        at = next_cut[at]
    return places


def fraud_rate_shifts(purchases: DataFrame, cut_cost: float = CUT_COST) -> DataFrame:
    """merchant_id, dia, pct_antes and pct_despues for every lasting change of a merchant's fraud rate.

    ``purchases`` has merchant_id, fecha_completa and es_fraude. dia is the first day of the new
    period; the percentages are the fraud rates of the periods just before and after it. Purchases
    without merchant or time take no part.
    """
    daily = purchases.where("merchant_id IS NOT NULL AND fecha_completa IS NOT NULL").groupBy(
        "merchant_id", F.to_date("fecha_completa").alias("dia")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("es_fraude") == 1).alias("frauds"))
    histories = daily.groupBy("merchant_id").agg(
        F.sort_array(F.collect_list(F.struct("dia", "n", "frauds"))).alias("days"),
        F.sum("frauds").alias("frauds")).where("frauds > 0")  # a rate of 0 never changes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merchants, days, before, after = [], [], [], []
            for merchant, history in zip(batch.column(0).to_pylist(), batch.column(1)):
                dates, n, frauds = (history.values.field(c) for c in ("dia", "n", "frauds"))
                n, frauds = n.to_numpy(), frauds.to_numpy()
                places = best_cuts(frauds, n, cut_cost)
                if places:
                    starts = [0, *places]
                    rates = (100 * np.add.reduceat(frauds, starts) / np.add.reduceat(n, starts))
                    merchants += [merchant] * len(places)
                    days += dates.take(pa.array(places)).to_pylist()
                    before += rates[:-1].tolist()
                    after += rates[1:].tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(merchants, batch.column(0).type), pa.array(days, pa.date32()),
                 pa.array(before, pa.float64()), pa.array(after, pa.float64())],
                names=["merchant_id", "dia", "pct_antes", "pct_despues"])

    kind = purchases.schema["merchant_id"].dataType.simpleString()
    return histories.select("merchant_id", "days").mapInArrow(
        run, f"merchant_id {kind}, dia date, pct_antes double, pct_despues double")
