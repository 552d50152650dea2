"""Finds benchmark items that occur inside training documents.

An item is short and a document may be long, so their word shingles have next to nothing in
common as sets. Items are therefore split into classes of similar size, and for each class a
document is read as overlapping windows of about that size. Window and item then are sets of like
size: an item that lies in a window shares each of its MinHash values with good odds, and one
shared value makes a candidate. Candidates are settled by the exact share of the item's shingles
that the whole document holds. Most documents hold none of the benchmark's shingles, which a bitmap
shows, and need no windows at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centinela.llm.text_hashing import mix, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
LEAST_WORDS = 3  # of an item; one word or two are ordinary text
CONTAINMENT = 0.8
MINHASHES = 32
ITEM_BYTES_AT_ONCE = 8 << 20  # of benchmark text sent to all tasks; more takes more passes
_SALTS = mix(np.arange(1, MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

_MATCHES = "doc_id long, item_id long, containment double, n_shared long, n_item_shingles long"


def _minima(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each stretch from one start to the next, its smallest value under every hash."""
    low = shingles.astype(np.uint32)
    return np.stack([np.minimum.reduceat(low * salt, starts) for salt in _SALTS])


class BenchmarkIndex:
    """MinHash values of the items of one benchmark block, by size class.

    A class covers item sizes from a power of two up to the next.
    """

    def __init__(self, item_ids: list[int], texts: list[str], shingle_words: int):
        self.item_ids, self.shingle_words = item_ids, shingle_words
        words, ends = word_hashes(pa.array(texts, type=pa.string()))
        self.shingles = [np.unique(shingle_hashes(words[a:b], shingle_words))
                         if b - a >= shingle_words else np.zeros(0, dtype=np.uint64)
                         for a, b in zip(ends, ends[1:])]
        classes: dict[int, list[int]] = {}
        for item, own in enumerate(self.shingles):
            if len(own):
                classes.setdefault(1 << (len(own) - 1).bit_length(), []).append(item)
        self.short: dict[int, dict[int, list[int]]] = {}
        for item, (a, b) in enumerate(zip(ends, ends[1:])):
            if LEAST_WORDS <= b - a < shingle_words:
                whole = int(shingle_hashes(words[a:b], b - a)[0])
                self.short.setdefault(int(b - a), {}).setdefault(whole, []).append(item)
        self.classes = {}
        for size, items in classes.items():
            values = np.concatenate([_minima(self.shingles[i], np.zeros(1, dtype=np.int64))
                                     for i in items], axis=1)
            keys = (np.arange(MINHASHES, dtype=np.uint64)[:, None] << np.uint64(32)) | values
            order = np.argsort(keys, axis=None, kind="stable")
            self.classes[size] = (keys.ravel()[order],
                                  np.tile(np.array(items), MINHASHES)[order])

        self.all_shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))
        bits = max(10, min(27, (16 * len(self.all_shingles)).bit_length()))
        self._shift = np.uint64(64 - bits)
        self._bitmap = np.zeros(1 << bits, dtype=bool)
        self._bitmap[self.all_shingles >> self._shift] = True

    def _places(self, shingles: np.ndarray) -> np.ndarray:
        """Where shingles stand that some item has."""
        places = np.flatnonzero(self._bitmap[shingles >> self._shift])
        at = np.searchsorted(self.all_shingles, shingles[places])
        return places[self.all_shingles[np.minimum(at, len(self.all_shingles) - 1)]
                      == shingles[places]]

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that share a MinHash value with some window of a document's shingles."""
        found: set[int] = set()
        for size, (keys, items) in self.classes.items():
            step = max(1, size // 2)
            least = _minima(shingles, np.arange(0, len(shingles), step))
            if least.shape[1] > 1:  # any item of the class lies within three steps
                least = np.concatenate([least, least[:, -1:], least[:, -1:]], axis=1)
                least = np.minimum(np.minimum(least[:, :-2], least[:, 1:-1]), least[:, 2:])
            asked = (np.arange(MINHASHES, dtype=np.uint64)[:, None] << np.uint64(32)) | least
            asked = asked.ravel()
            first = np.searchsorted(keys, asked, side="left")
            hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == asked)
            for at, last in zip(first[hits], np.searchsorted(keys, asked[hits], side="right")):
                found.update(items[at:last].tolist())
        return found

    def _short_matches(self, words: np.ndarray, ends: np.ndarray) -> dict[int, set[int]]:
        """By text, the items of fewer words than a shingle that stand in it word for word."""
        found: dict[int, set[int]] = {}
        for size, items in self.short.items():
            runs = shingle_hashes(words, size) if len(words) >= size else words[:0]
            for place in np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64))):
                text = int(np.searchsorted(ends, place, side="right")) - 1
                if place + size <= ends[text + 1]:
                    found.setdefault(text, set()).update(items[int(runs[place])])
        return found

    def matches(self, texts: pa.Array, containment: float) -> Iterator[list[tuple[int, int, int]]]:
        """For each text, the (item number, shared shingles, item's shingles) that it contains."""
        for first, last in text_slices(texts):
            words, ends = word_hashes(texts[first:last])
            known = np.zeros(0, dtype=np.int64)
            if len(words) >= self.shingle_words:
                known = self._places(shingle_hashes(words, self.shingle_words))
            held = np.diff(np.searchsorted(known, ends))
            short = self._short_matches(words, ends)
            for text, (a, b, n_known) in enumerate(zip(ends, ends[1:], held)):
                found = [(item, 1, 1) for item in sorted(short.get(text, ()))]
                if n_known and b - a >= self.shingle_words:
                    shingles = shingle_hashes(words[a:b], self.shingle_words)
                    for item in sorted(self.candidates(shingles)):
                        own = self.shingles[item]
                        shared = int(np.isin(own, shingles).sum())
                        if shared >= containment * len(own):
                            found.append((item, shared, len(own)))
                yield found


def _benchmark_indexes(benchmark: DataFrame, shingle_words: int) -> Iterator[BenchmarkIndex]:
    """Indexes over blocks of bounded size that together hold all usable items in lower case."""
    items = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text")).where(
        F.col("text").isNotNull() & F.col("item_id").isNotNull())
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // ITEM_BYTES_AT_ONCE)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct()
        rows = own.orderBy("item_id", "text").collect()
        index = BenchmarkIndex([r["item_id"] for r in rows], [r["text"] for r in rows],
                               shingle_words)
        if index.classes or index.short:
            yield index


def contaminated_documents(docs: DataFrame, benchmark: DataFrame,
                           containment: float = CONTAINMENT,
                           shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. A pair is returned if at least
    ``containment`` of the item's distinct word shingles occur anywhere in the document, whatever
    the case of their letters. An item of three or more words that is shorter than a shingle has to stand
    there word for word. Items of one or two words can't be told from ordinary text and match nothing,
    and neither do null or empty texts. Documents are read whole and never leave
    their task.
    """
    def search(index: BenchmarkIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, items, shared, sizes = [], [], [], []
                for row, found in enumerate(index.matches(batch.column(1), containment)):
                    for item, n_shared, size in found:
                        rows.append(row)
                        items.append(index.item_ids[item])
                        shared.append(n_shared)
                        sizes.append(size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, type=pa.int64())),
                     pa.array(items, type=pa.int64()),
                     pa.array(np.array(shared, dtype=float) / np.array(sizes, dtype=float)),
                     pa.array(shared, type=pa.int64()), pa.array(sizes, type=pa.int64())],
                    names=["doc_id", "item_id", "containment", "n_shared", "n_item_shingles"])
        return run

    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    passes = [texts.mapInArrow(search(index), _MATCHES)
              for index in _benchmark_indexes(benchmark, shingle_words)]
    return (reduce(DataFrame.union, passes) if passes
            else docs.sparkSession.createDataFrame([], _MATCHES))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT,
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, by the rules above."""
    def clean(index: BenchmarkIndex):
        @F.arrow_udf("boolean")
        def holds_none(texts: pa.Array) -> pa.Array:
            return pa.array([not found for found in index.matches(texts, containment)],
                            type=pa.bool_())
        return holds_none

    for index in _benchmark_indexes(benchmark, shingle_words):
        docs = docs.where(clean(index)(F.lower("text")))
    return docs
