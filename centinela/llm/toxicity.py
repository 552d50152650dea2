"""Finds toxic passages and scores documents by them.

Every word stem gets its log-odds of standing in a toxic rather than a clean text, with a Dirichlet
prior from the pooled texts so that rare stems stay near zero. Stems with clear evidence score in
favour of a passage and all others slightly against it; a linear scan finds every maximal-scoring
passage. How high a passage scores by chance grows with the log of the text's length, so the best
score is judged by its extreme-value tail and then calibrated against the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centinela.llm.learning import class_sample, fit_logistic, sigmoid
from centinela.llm.text_hashing import ALPHANUMERIC, text_slices, word_hashes
from centinela.session import written

STEM_LETTERS = 6
SAMPLE_PER_CLASS = 10_000  # labelled documents of each class that the model is fitted on
PRIOR_SHARE = 0.01  # strength of the Dirichlet prior, as a share of all words
EVIDENCE = 16.0  # likelihood-ratio statistic from which a stem counts as toxic (four sigmas)
REJECT_FROM = 0.3


@dataclass
class ToxicityModel:
    """Stems (sorted hashes) with their log-odds, the score of other words, and the calibration."""
    stems: np.ndarray
    log_odds: np.ndarray
    other: float
    calibration: np.ndarray

    def passages(self, words: np.ndarray) -> list[tuple[int, int, float]]:
        """(first word, last word, score) of all maximal-scoring passages, in order.

        A passage can't be extended or cut to score higher, and passages don't overlap. Each start
        remembers the nearest earlier one with a lower running total, which keeps the scan linear.
        """
        if not len(self.stems) or not len(words):
            return []
        at = np.minimum(np.searchsorted(self.stems, words), len(self.stems) - 1)
        places = np.flatnonzero(self.stems[at] == words)
        gains = self.log_odds[at[places]]
        after = np.cumsum(gains) + self.other * (places - np.arange(len(places)))
        found: list[tuple[int, int, float, float, int]] = []
        for place, total, gain in zip(places.tolist(), after.tolist(), gains.tolist()):
            first, low = place, total - gain
            while True:
                earlier = len(found) - 1
                while earlier >= 0 and found[earlier][2] >= low:
                    earlier = found[earlier][4]
                if earlier < 0 or found[earlier][3] >= total:
                    break
                first, low = found[earlier][0], found[earlier][2]
                del found[earlier:]
            found.append((first, place, low, total, earlier))
        return [(first, last, high - low) for first, last, low, high, _ in found]

    def evidence(self, words: np.ndarray) -> tuple[float, float]:
        """The best passage's score and its surprise, -log of its chance in a text this long."""
        best = max((score for *_, score in self.passages(words)), default=0.0)
        expected = len(words) * np.exp(-min(best, 500.0))
        return best, float(-np.log(max(-np.expm1(-expected), 1e-300))) if len(words) else 0.0

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return sigmoid(self.calibration[0] + evidence @ self.calibration[1:])


def _stems(texts: pa.Array) -> Iterator[np.ndarray]:
    for first, last in text_slices(texts):
        words, ends = word_hashes(texts[first:last], ALPHANUMERIC, STEM_LETTERS)
        for a, b in zip(ends, ends[1:]):
            yield words[a:b]


def _stem_counts(sample: DataFrame) -> DataFrame:
    """How many words of toxic and of clean texts, and how many texts of each, have a stem.

    Words are weighed by the rows that theirs stands for. The null stem holds the numbers of all texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy() == 1
            weights = batch.column("weight").to_numpy()
            words = [np.unique(w, return_counts=True) for w in _stems(batch.column("text"))]
            sizes = [len(w) for w, _ in words]
            stems, inverse = np.unique(np.concatenate([w for w, _ in words]), return_inverse=True)
            uses = np.concatenate([n for _, n in words]) * np.repeat(weights, sizes)
            inside = np.repeat(toxic, sizes)
            sums = [np.bincount(inverse, values, len(stems))
                    for values in (uses * inside, uses * ~inside, inside, ~inside)]
            texts = [0.0, 0.0, toxic.sum(), (~toxic).sum()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *stems.view(np.int64)], type=pa.int64()),
                 *(pa.array(np.concatenate([[t], s])) for t, s in zip(texts, sums))],
                names=["stem", "toxic", "clean", "toxic_texts", "clean_texts"])

    sums = [F.sum(c).alias(c) for c in ("toxic", "clean", "toxic_texts", "clean_texts")]
    return (sample.select("text", "toxic", "weight").mapInArrow(
        run, "stem long, toxic double, clean double, toxic_texts double, clean_texts double")
        .groupBy("stem").agg(*sums))


def _strong_stems(counts: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Sorted stems that clearly more toxic texts have, their log-odds, and any other word's score.

    There are at most as many as the bounded sample has words.
    """
    totals = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), *[
        F.sum(F.when(F.col("stem").isNull(), F.col(c))).alias(c)
        for c in ("toxic_texts", "clean_texts")]).first()
    if not totals["toxic"] or not totals["clean"]:
        return np.zeros(0, dtype=np.uint64), np.zeros(0), 0.0
    n_toxic, n_clean = totals["toxic"], totals["clean"]
    prior = PRIOR_SHARE * (F.col("toxic") + F.col("clean"))
    every = PRIOR_SHARE * (n_toxic + n_clean)
    inside, outside = F.col("toxic") + prior, F.col("clean") + prior
    log_odds = (F.log(inside / (n_toxic + every - inside))
                - F.log(outside / (n_clean + every - outside)))
    share = totals["toxic_texts"] / (totals["toxic_texts"] + totals["clean_texts"])
    having = F.col("toxic_texts") + F.col("clean_texts")
    statistic = 2 * sum(
        F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (having * part))).otherwise(0.0)
        for c, part in (("toxic_texts", share), ("clean_texts", 1 - share)))
    strong = (counts.where("stem is not null")
              .select("stem", "toxic", "clean", log_odds.alias("log_odds"),
                      statistic.alias("statistic"))
              .where((F.col("statistic") >= EVIDENCE) & (F.col("log_odds") >= 1))
              .select("stem", "toxic", "clean", "log_odds").collect())
    stems = np.array([r["stem"] for r in strong], dtype=np.int64).view(np.uint64)
    order = np.argsort(stems)
    toxic_share = sum(r["toxic"] for r in strong) / n_toxic
    clean_share = sum(r["clean"] for r in strong) / n_clean
    other = float(np.log1p(-min(toxic_share, 0.99)) - np.log1p(-min(clean_share, 0.98)))
    return stems[order], np.array([r["log_odds"] for r in strong])[order], min(other, -1e-3)


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fits the model on at most about ``per_class`` labelled documents of each class.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null). The sample's ids go
    to all tasks, so no text is shuffled. Without labels of both classes every text scores alike.
    """
    sample = docs.select("doc_id", "text").join(
        F.broadcast(class_sample(labels, "toxic", per_class)), "doc_id").select(
        "text", F.col("toxic").cast("long").alias("toxic"), "weight")
    stems, log_odds, other = _strong_stems(written(_stem_counts(sample), "stems"))
    model = ToxicityModel(stems, log_odds, other, np.zeros(3))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.evidence(w) for w in _stems(batch.column("text"))])
            found = found.reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), batch.column("weight"), pa.array(found[:, 0]),
                 pa.array(found[:, 1])], names=["toxic", "weight", "best", "surprise"])

    rows = np.array(sample.mapInArrow(
        run, "toxic long, weight double, best double, surprise double").collect(), dtype=float)
    rows = rows.reshape(-1, 4)
    model.calibration = fit_logistic(rows[:, 2:], rows[:, 0], rows[:, 1])
    return model


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The chance (0 to 1) that a whole text is toxic. A null text scores like an empty one."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = np.array([model.evidence(w) for w in _stems(texts)]).reshape(-1, 2)
        return pa.array(model.score(found))

    return score(text)


def toxic_passages(model: ToxicityModel, text: Column) -> Column:
    """All toxic passages of a text: first and last word (from 0) and score, in order."""
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()),
                         ("score", pa.float64())])

    @F.arrow_udf("array<struct<first_word: long, last_word: long, score: double>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("first_word", "last_word", "score"), p))
                          for p in model.passages(words)] for words in _stems(texts)],
                        type=pa.list_(passage))

    return find(text)
