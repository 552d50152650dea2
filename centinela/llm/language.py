"""Names the language of a text by its nearest centroid.

A text is a vector of TF-IDF weights over its letter trigrams, hashed to a fixed number of
dimensions. Each language has several centroids, found by spherical k-means, because its texts
differ by kind. The centroid with the largest cosine names the language, and a text that lies
farther from it than nearly all the centroid's own training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centinela.llm.learning import class_sample
from centinela.llm.text_hashing import bytes_and_offsets, text_slices

DIMENSIONS = 4096
CENTROIDS = 4  # per language
SAMPLE_PER_LANGUAGE = 800  # documents that the centroids are fitted on
REJECTED_SHARE = 0.001  # of a centroid's own training texts that lie beyond its reach
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Byte codes with A-Z lower-cased and every ASCII byte that is no letter as a blank."""
    codes = np.arange(256, dtype=np.uint32)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[[b for b in range(128) if not chr(b).isalpha()]] = ord(" ")
    return codes


_LETTERS = _letters()


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram of letters occurs in each text (rows: texts)."""
    data, offsets = bytes_and_offsets(texts)
    counts = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    if len(data) < 3:
        return counts
    codes = _LETTERS[data]
    grams = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    places = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(20)).astype(np.int64)
    places[grams & np.uint32(0xFFFF) == 0x2020] = -1  # runs of blanks say nothing
    for row, (a, b) in enumerate(zip(offsets, offsets[1:])):
        own = places[a:max(a, b - 2)]
        counts[row] = np.bincount(own[own >= 0], minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows ** 2).sum(axis=1, keepdims=True)), 1e-30)


@dataclass
class LanguageModel:
    """One row per centroid: its direction, language and the least cosine of its own texts."""
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reach: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each text, and its cosine."""
        cosines = _unit(np.log1p(trigram_counts(texts)) * self.idf) @ self.centroids.T
        return cosines.argmax(axis=1), cosines.max(axis=1).clip(0, 1)


def spherical_kmeans(rows: np.ndarray, k: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit rows by cosine, and each row's own; runs until no row changes.

    Each next start is the row that lies farthest from those chosen so far.
    """
    start = [int(np.random.default_rng(seed).integers(len(rows)))]
    while len(start) < min(k, len(rows)):
        start.append(int((rows @ rows[start].T).max(axis=1).argmin()))
    centroids, own = rows[start], np.full(len(rows), -1)
    held = -np.inf
    while True:
        cosines = rows @ centroids.T
        nearest, total = cosines.argmax(axis=1), cosines.max(axis=1).sum()
        if (nearest == own).all() or total <= held * (1 + 1e-7):
            return centroids, nearest
        own, held = nearest, total
        sums = np.stack([rows[own == c].sum(axis=0) if (own == c).any() else centroids[c]
                         for c in range(len(centroids))])
        centroids = _unit(sums)


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each dimension occurs, over all of ``docs``, and the number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(DIMENSIONS, dtype=np.int64), 0
        for batch in batches:
            for first, last in text_slices(batch.column(0)):
                seen += (trigram_counts(batch.column(0)[first:last]) > 0).sum(axis=0)
            n += len(batch)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, DIMENSIONS)), pa.array(np.concatenate([[n], seen]))],
            names=["place", "n"])

    sums = (docs.select("text").mapInArrow(run, "place long, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).collect())
    found = np.zeros(DIMENSIONS + 1, dtype=np.int64)
    for row in sums:
        found[row["place"] + 1] = row["n"]
    return found[1:], int(found[0])


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learns from doc_id, text and lang. Rows without a text or language are left out.

    Document frequencies cover all rows; the centroids are fitted on about ``per_language``
    documents of each language, which bounds what reaches the driver.
    """
    known = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    seen, n = _document_frequencies(known)
    idf = np.log((n + 1) / (seen + 1)).astype(np.float32) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, last in text_slices(texts):
                rows = _unit(np.log1p(trigram_counts(texts[first:last])) * idf)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang")[first:last],
                     pa.array([r.tobytes() for r in rows.astype(np.float16)])],
                    names=["lang", "vector"])

    sample = F.broadcast(class_sample(known, "lang", per_language).select("doc_id"))
    vectors: dict[str, list[np.ndarray]] = {}
    for row in known.join(sample, "doc_id").select("lang", "text").mapInArrow(
            run, "lang string, vector binary").toLocalIterator():
        vectors.setdefault(row["lang"], []).append(np.frombuffer(row["vector"], np.float16))
    centroids, languages, reach = [np.zeros((0, DIMENSIONS), dtype=np.float32)], [], []
    for language in sorted(vectors):
        rows = _unit(np.stack(vectors.pop(language)).astype(np.float32))
        found, own = spherical_kmeans(rows, CENTROIDS)
        cosines = (rows * found[own]).sum(axis=1)
        centroids.append(found)
        languages += [language] * len(found)
        reach += [float(np.quantile(cosines[own == c], REJECTED_SHARE)) if (own == c).any()
                  else 1.0 for c in range(len(found))]
    return LanguageModel(idf, np.concatenate(centroids), languages, np.array(reach))


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct of the nearest language, its cosine (0 to 1) and whether the text is rejected.

    Null texts, texts without a letter and an untrained model give 'und', 0 and rejected.
    """
    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        languages = np.array([*model.languages, UNDETERMINED], dtype=object)
        places, cosines = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
        for first, last in text_slices(texts) if model.languages else ():
            place, cosine = model.nearest(texts[first:last])
            places.append(place)
            cosines.append(cosine)
        place, cosine = np.concatenate(places), np.concatenate(cosines).astype(np.float64)
        if not model.languages:
            place, cosine = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        reach = np.array([*model.reach, 2.0])
        return pa.StructArray.from_arrays(
            [pa.array(languages[place], type=pa.string()), pa.array(cosine),
             pa.array(cosine < reach[place])], names=["lang", "score", "rejected"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"),
                    F.lit(True).alias("rejected"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(none)
