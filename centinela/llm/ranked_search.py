"""Finds the documents that match search texts best, with the best position algorithm.

The corpus is split by documents, as Spark splits it anyway. Each task turns a block of documents into
impact lists: for every search term, the documents that hold it, the largest contribution to a score
first. A search reads all lists of its terms in step. Every document that turns up is looked up in the
other lists at once, which gives its whole score and marks its places there as seen. In each list, the
end of the unbroken run of seen places bounds what an unseen document can still get from it. That bound
falls faster than the last place read, because look-ups fill the gaps ahead. A search ends when the sum
of these bounds is below the k-th best score, which carries over from one block of a task to the next.

Only the best k documents of each search leave a task. Counts over the corpus come from a pass of
their own, added up per term before they are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centinela.llm.text_hashing import ALPHANUMERIC, text_slices, word_hashes
from centinela.session import written

_BLOCK_POSTINGS = 1 << 20  # entries of the impact lists that a task builds at once
_FIRST_STEP = 16  # places read from each list before the first look at the bounds
_SEARCH_CHARACTERS = 1 << 24  # of the search texts that are answered in one pass
_DOCUMENTS, _ALL_TERMS = -1, -2  # numbers of the two corpus totals, beside those of the terms


class Searches:
    """Search texts as terms: ``vocabulary`` holds all terms' hashes in order, and
    ``terms[i]`` the numbers of those that the i-th id asks for."""

    def __init__(self, rows: pa.Table) -> None:
        asked: dict = {}
        hashes, ends = word_hashes(rows.column(1).combine_chunks(), ALPHANUMERIC)
        for query_id, first, last in zip(rows.column(0).to_pylist(), ends, ends[1:]):
            asked.setdefault(query_id, []).append(hashes[first:last])
        self.ids = list(asked)
        self.vocabulary = np.unique(hashes)
        self.terms = [np.searchsorted(self.vocabulary, np.unique(np.concatenate(own)))
                      for own in asked.values()]


def _postings(texts: pa.Array, vocabulary: np.ndarray
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts its first row, the terms of every text, and (text, term, count) of
    those in the vocabulary, in the order of texts and terms."""
    for first, last in text_slices(texts):
        hashes, ends = word_hashes(texts[first:last], ALPHANUMERIC)
        places = np.searchsorted(vocabulary, hashes)
        places[places == len(vocabulary)] = 0
        asked = vocabulary[places] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        owner = np.repeat(np.arange(last - first), np.diff(ends))
        keys, counts = np.unique(owner[asked] * len(vocabulary) + places[asked],
                                 return_counts=True)
        texts_of, terms = np.divmod(keys, max(len(vocabulary), 1))
        yield first, np.diff(ends), texts_of, terms, counts


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """How many documents hold each term, and how many terms and documents with terms there are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, terms = np.zeros(len(vocabulary), dtype=np.int64), 0, 0
        for batch in batches:
            for _, lengths, _, own, _ in _postings(batch.column(0), vocabulary):
                held += np.bincount(own, minlength=len(held))
                documents += int((lengths > 0).sum())
                terms += int(lengths.sum())
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([_DOCUMENTS, _ALL_TERMS, *found.tolist()], type=pa.int64()),
             pa.array([documents, terms, *held[found].tolist()], type=pa.int64())],
            names=["term", "n"])

    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(
        F.sum("n").alias("n"))
    return {_DOCUMENTS: 0, _ALL_TERMS: 0} | {r["term"]: r["n"] for r in sums.collect()}


def term_weights(counts: dict[int, int], n_terms: int) -> np.ndarray:
    """Thousandths of the logarithm of how rare each term is."""
    n = counts[_DOCUMENTS]
    return np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1)))
                     for t in range(n_terms)], dtype=np.int64)


class ImpactLists:
    """The impact lists of a block of documents, with direct access by document."""

    def __init__(self, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray,
                 doc_ids: np.ndarray, n_terms: int) -> None:
        self.doc_ids = doc_ids
        by_impact = np.lexsort((doc_ids[docs], -impacts, terms))
        self.docs, self.impacts = docs[by_impact], impacts[by_impact]
        self.starts = np.searchsorted(terms[by_impact], np.arange(n_terms + 1))
        # Direct access: the place of every (term, document) in its list.
        keys = terms[by_impact] * len(doc_ids) + self.docs
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents in the terms' lists, a row per term, and which exist."""
        keys = terms[:, None] * len(self.doc_ids) + docs
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._order[at], self._keys[at] == keys


def search(lists: ImpactLists, terms: np.ndarray, k: int, best: np.ndarray) -> np.ndarray:
    """``best``, rows of (-score, doc_id) in order, updated with the documents of ``lists``.

    At most ``k`` rows with scores above 0; equal scores go to the smaller id.
    """
    terms = terms[lists.starts[terms + 1] > lists.starts[terms]]
    starts, ends = lists.starts[terms], lists.starts[terms + 1]
    if not len(terms):
        return best
    scored = np.zeros(len(lists.doc_ids), dtype=bool)
    seen = [np.zeros(n + 1, dtype=bool) for n in ends - starts]  # the last place stays unseen
    run, read, step = np.zeros(len(terms), dtype=np.int64), 0, _FIRST_STEP
    while True:
        new = np.zeros(len(scored), dtype=bool)
        for start, end in zip(starts, ends):
            new[lists.docs[start + read:min(start + read + step, end)]] = True
        new = np.flatnonzero(new & ~scored)
        scored[new] = True
        places, exists = lists.look_up(terms, new)
        scores = np.where(exists, lists.impacts[places], 0).sum(axis=0)
        for row, own in enumerate(seen):
            own[places[row, exists[row]] - starts[row]] = True
            run[row] += int(np.argmin(own[run[row]:]))
        found = np.column_stack([-scores, lists.doc_ids[new]])[scores > 0]
        if len(best) == k:
            found = found[found[:, 0] <= best[-1, 0]]
        if len(found):
            best = np.concatenate([best, found])
            best = best[np.lexsort((best[:, 1], best[:, 0]))][:k]
        read, step = read + step, step * 2
        # A list seen to its end has nothing more to give.
        bound = np.where(run < ends - starts, lists.impacts[starts + np.maximum(run, 1) - 1], 0)
        if (run == ends - starts).all() or len(best) == k and bound.sum() < -best[-1, 0]:
            return best


def _best_of_tasks(docs: DataFrame, searches: Searches, k: int) -> DataFrame:
    """place (of the search id), doc_id and score: the best ``k`` of each search in each task."""
    vocabulary, terms = searches.vocabulary, searches.terms
    counts = corpus_counts(docs, vocabulary)
    weights = term_weights(counts, len(vocabulary))
    n_docs, n_terms = counts[_DOCUMENTS], max(counts[_ALL_TERMS], 1)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ImpactLists]:
        held, size, rows = [], 0, 0

        def lists() -> ImpactLists:
            docs, own_terms, impacts, ids = (np.concatenate(c) for c in zip(*held))
            return ImpactLists(docs, own_terms, impacts, ids, len(vocabulary))

        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, lengths, docs, own_terms, times in _postings(batch.column(1), vocabulary):
                longer = 10 + 90 * lengths[docs] * n_docs // n_terms
                impacts = weights[own_terms] * (10 ** 9 * times // (1000 * times + 8 * longer))
                held.append((docs + rows, own_terms, impacts, ids[first:first + len(lengths)]))
                size, rows = size + len(docs), rows + len(lengths)
                if size >= _BLOCK_POSTINGS:
                    yield lists()
                    held, size, rows = [], 0, 0
        if size:
            yield lists()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), dtype=np.int64) for _ in terms]
        for lists in blocks(batches):
            best = [search(lists, own, k, found) for own, found in zip(terms, best)]
        for place, found in enumerate(best):
            if len(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), place)), pa.array(found[:, 1]),
                     pa.array(-found[:, 0])], names=["place", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "place long, doc_id long, score long")


def rank_documents(docs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each search.

    ``docs`` has doc_id and text, ``searches`` item_id and text. Terms are runs of letters, digits and
    characters beyond ASCII, with A-Z lower-cased. A document gets points for each different term of
    the search: more for rare terms and frequent use, fewer if it is long. Only documents with points
    are returned; equal scores are ranked by doc_id. Searches with the same item_id (null is an id too)
    are one search for all their terms. Null and empty texts have no terms. Repeated documents are
    ranked each by itself; those without doc_id count in the corpus but are not returned.

    The search texts pass through the driver in blocks of about 16 million characters, each answered
    by two passes over the documents.
    """
    searches = searches.select("item_id", "text")
    size = searches.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // _SEARCH_CHARACTERS + 1
    found = docs.sparkSession.createDataFrame([], searches.select("item_id").schema.add(
        "doc_id", "long").add("score", "long"))
    for block in range(blocks):
        own = Searches(searches.where(
            F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow())
        ids = docs.sparkSession.createDataFrame(
            list(enumerate(own.ids)), f"place long, item_id {searches.schema[0].dataType.simpleString()}")
        found = found.union(written(_best_of_tasks(docs, own, k), "ranked").join(
            F.broadcast(ids), "place").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
