"""Rejects low-quality documents by their text and by where they come from.

A logistic classifier on simple text statistics gives the evidence of each document. Sites add
theirs: the expected share of good documents of every host and of every path below it comes from
grouped sums, and a site with few documents is shrunk towards its parent (path to host, host to the
whole corpus) by as much as the differences between sites deserve. A document's own evidence is then
weighed against the odds of its site, with its own part in them taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centinela.llm.learning import class_sample, fit_logistic
from centinela.llm.text_hashing import bytes_and_offsets, text_slices, word_hashes
from centinela.session import written

SAMPLE_PER_CLASS = 10_000  # labelled documents of each class that the classifier is fitted on
KEEP_FROM = 0.3  # the posterior chance of good quality from which a document is kept
_LEAST_PRIOR, _MOST_PRIOR = 5.0, 1e6  # documents' worth of trust in the parent site

_UPPER, _DIGIT, _SIGN = range(1, 4)


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, dtype=np.uint8)
    for byte in range(33, 127):
        sign = chr(byte)
        kinds[byte] = (_DIGIT if sign.isdigit() else _UPPER if sign.isupper()
                       else 0 if sign.isalpha() else _SIGN)
    return kinds


_KINDS = _byte_kinds()


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text: log shares of capitals, digits and signs, log word count and length,
    log share of repeated words, and log share of words equal to the one before.

    Null and empty texts have no words and no share of anything.
    """
    rows = [np.zeros((0, 7))]
    for first, last in text_slices(texts):
        part = texts[first:last]
        data, offsets = bytes_and_offsets(part)
        words, ends = word_hashes(part)
        size, n_words = np.diff(offsets), np.diff(ends)
        kinds = _KINDS[data]
        shares = [np.diff(np.concatenate([[0], np.cumsum(kinds == kind)])[offsets])
                  / np.maximum(size, 1) for kind in (_UPPER, _DIGIT, _SIGN)]
        repeated, echoed = np.zeros(len(part)), np.zeros(len(part))
        for row, (a, b) in enumerate(zip(ends, ends[1:])):
            if b > a:
                own = words[a:b]
                repeated[row] = 1 - len(np.unique(own)) / len(own)
                echoed[row] = (own[1:] == own[:-1]).mean() if len(own) > 1 else 0
        rows.append(np.column_stack([
            *(np.log(share + 0.01) for share in shares), np.log1p(n_words),
            np.log1p(size / np.maximum(n_words, 1)), np.log(repeated + 0.1),
            np.log(echoed + 0.01)]))
    return np.concatenate(rows)


@dataclass
class QualityModel:
    """Standardised statistics and their coefficients, intercept first."""
    centre: np.ndarray
    scale: np.ndarray
    coefficients: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The log-odds of good quality by the text alone."""
        x = (text_statistics(texts) - self.centre) / self.scale
        return self.coefficients[0] + np.column_stack([x, x ** 2]) @ self.coefficients[1:]


def fit_quality(docs: DataFrame, labels: DataFrame,
                per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fits the classifier on about ``per_class`` labelled documents of each class at most.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad or null).
    """
    sample = docs.select("doc_id", "text").join(
        F.broadcast(class_sample(labels, "quality", per_class)), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), batch.column("weight"),
                 pa.array(list(text_statistics(batch.column("text"))),
                          type=pa.list_(pa.float64()))],
                names=["quality", "weight", "x"])

    rows = sample.select(F.col("quality").cast("double").alias("quality"), "weight",
                         "text").mapInArrow(
        run, "quality double, weight double, x array<double>").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, 7)
    centre = x.mean(axis=0) if len(x) else np.zeros(7)
    scale = np.maximum(x.std(axis=0), 1e-6) if len(x) else np.ones(7)
    x = (x - centre) / scale
    return QualityModel(centre, scale, fit_logistic(
        np.column_stack([x, x ** 2]), np.array([r["quality"] for r in rows]),
        np.array([r["weight"] for r in rows])))


def text_evidence(model: QualityModel, text: Column) -> Column:
    """The text's log-odds of good quality, as a column."""
    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(model.evidence(texts))

    return evidence(text)


def _chance(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _prior_strength(sites: DataFrame, parent_rate: Column) -> float:
    """How many documents of its own a site needs to count as much as its parent does.

    By moments: the spread of site rates beyond what chance explains says how much sites differ.
    """
    n, rate = F.col("n"), F.col("good") / F.col("n")
    found = sites.agg(
        F.sum(n * (rate - parent_rate) ** 2).alias("spread"), F.count("n").alias("sites"),
        F.sum(n).alias("n"), (F.sum(n * parent_rate * (1 - parent_rate)) / F.sum(n)).alias("v")
    ).first()
    if not found["n"] or not found["v"]:
        return _MOST_PRIOR
    between = (found["spread"] - found["sites"] * found["v"]) / found["n"]
    return min(max(found["v"] / max(between, 1e-12) - 1, _LEAST_PRIOR), _MOST_PRIOR)


@dataclass
class SiteRates:
    """Grouped sums per path with those of its host, and the strengths of the two priors."""
    paths: DataFrame
    overall: float
    host_prior: float
    path_prior: float


def site_rates(evidence: DataFrame) -> SiteRates:
    """Sums up documents (host, path, evidence) by site; a null host or path is a site too."""
    paths = written(evidence.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_chance(F.col("evidence"))).alias("good")), "sites")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    overall = (total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5
    host_prior = _prior_strength(hosts.select(F.col("host_n").alias("n"),
                                              F.col("host_good").alias("good")), F.lit(overall))
    joined = paths.join(hosts.withColumnRenamed("host", "own_host"),
                        F.col("host").eqNullSafe(F.col("own_host"))).drop("own_host")
    path_prior = _prior_strength(joined, F.col("host_good") / F.col("host_n"))
    return SiteRates(joined, overall, host_prior, path_prior)


def with_posterior(docs: DataFrame, rates: SiteRates) -> DataFrame:
    """Adds ``posterior``, the chance of good quality given text and site, to rows that have
    host, path and evidence. A document's own part is taken out of its site's sums first."""
    own = _chance(F.col("evidence"))
    sites = rates.paths.select(F.col("host").alias("site_host"), F.col("path").alias("site_path"),
                               "n", "good", "host_n", "host_good")
    host_rate = ((F.greatest(F.col("host_good") - own, F.lit(0.0))
                  + rates.host_prior * F.lit(rates.overall))
                 / (F.col("host_n") - 1 + rates.host_prior))
    path_rate = ((F.greatest(F.col("good") - own, F.lit(0.0)) + rates.path_prior * host_rate)
                 / (F.col("n") - 1 + rates.path_prior))
    rate = F.least(F.greatest(path_rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    overall = float(np.log(rates.overall / (1 - rates.overall)))
    return (docs.join(sites, F.col("host").eqNullSafe(F.col("site_host"))
                      & F.col("path").eqNullSafe(F.col("site_path")), "left")
            .withColumn("site_rate", rate)
            .withColumn("posterior", _chance(F.col("evidence") - overall
                                             + F.log(rate / (1 - rate))))
            .drop("site_host", "site_path", "n", "good", "host_n", "host_good"))


def with_site(docs: DataFrame, source: Column) -> DataFrame:
    """Adds host and path of ``source``, a URL or site name: all up to the first single slash is
    the host, the first folder after it the path."""
    bare = F.regexp_replace(F.lower(source), r"^[a-z][a-z0-9+.-]*://", "")
    return docs.withColumn("host", F.regexp_extract(bare, r"^[^/?#]*", 0)).withColumn(
        "path", F.regexp_extract(bare, r"^[^/?#]*/([^/?#]*)", 1))


def judge_documents(docs: DataFrame, labels: DataFrame,
                    keep_from: float = KEEP_FROM) -> DataFrame:
    """doc_id, evidence, site_rate, posterior and kept for every row of ``docs``.

    ``docs`` has doc_id, text and source, ``labels`` doc_id and quality. Texts are read once for
    fitting and once for scoring; null and empty texts are judged as texts without words.
    """
    model = fit_quality(docs, labels)
    scored = written(with_site(docs, F.col("source")).select(
        "doc_id", "host", "path", text_evidence(model, F.col("text")).alias("evidence")),
        "quality")
    judged = with_posterior(scored, site_rates(scored))
    return judged.select("doc_id", "evidence", "site_rate", "posterior",
                         (F.col("posterior") >= keep_from).alias("kept"))


def without_low_quality(docs: DataFrame, labels: DataFrame,
                        keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that judge_documents keeps, with their own columns only.

    The evidence is computed again beside each row, so that only site sums are joined and no text
    is shuffled for them.
    """
    model = fit_quality(docs, labels)

    def scored(rows: DataFrame, doc: str) -> DataFrame:
        return with_site(rows, F.col(f"{doc}source")).withColumn(
            "evidence", text_evidence(model, F.col(f"{doc}text")))

    rates = site_rates(written(scored(docs.select("source", "text"), "").select(
        "host", "path", "evidence"), "quality"))
    whole = docs.select(F.struct("*").alias("doc"))
    return with_posterior(scored(whole, "doc."), rates).where(
        F.col("posterior") >= keep_from).select("doc.*")
