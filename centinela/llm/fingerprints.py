"""Groups documents whose SimHash fingerprints differ in at most two bits.

Every bit of a fingerprint is the majority vote of the hashes of a text's word shingles. Two
fingerprints that differ in two bits still agree in six of their eight bytes, each at its place. That
is the count an inverted index over (place, byte) pairs has to reach. Single bytes would each list a
256th of the corpus, so the index lists six places with their bytes at once: two fingerprints share
one of its 28 kinds of lists exactly if they reach the count. What a list leaves open are two bytes,
so even a family of a billion near copies has at most 65,536 different fingerprints in a list. There
the exact distance is checked, and every group of a list comes out as a star of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centinela.operators.graph import connected_components
from centinela.session import written

SHINGLE_WORDS = 3
SEED = 42
_SLICE_BYTES = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
# The two places that a list leaves open, as shifts of their bytes.
_OPEN = np.array(list(combinations(range(0, 64, 8), 2)), dtype=np.uint64)
# All changes of at most two bits to two bytes.
_CHANGES = np.array(sorted({(1 << a) | (1 << b) for a in range(16) for b in range(16)}))


def _word_slices(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, A-Z lower-cased, in slices of bounded size."""
    begin = 0
    while begin < len(text):
        cut = _BLANK.search(text, begin + _SLICE_BYTES)
        end = cut.start() if cut else len(text)
        yield text[begin:end].lower().split()
        begin = end


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """The eight bytes of a text's fingerprint, highest bit first; zeros without words."""
    votes, n, held = np.zeros(64, dtype=np.int64), 0, []
    for words in _word_slices(text):
        held += words
        if len(held) >= shingle_words:
            runs = zip(*(held[place:] for place in range(shingle_words)))
            hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in runs])
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
            votes += bits.sum(axis=0, dtype=np.int64)
            n += len(bits)
            held = held[len(held) - shingle_words + 1:]
    if not n and held:
        return xxhash.xxh64_digest(b" ".join(held), SEED)
    return np.packbits(2 * votes > n).tobytes()


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = b"".join(fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"",
                                         shingle_words)
                             for text in batch.column(1).cast(pa.large_binary()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.frombuffer(found, ">i8").astype(np.int64))],
                names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def _list_groups(rest: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The smallest of the two-byte values that steps of at most two bits reach from each one.

    ``least`` is a table over all such values that holds 65,536 everywhere, before and after.
    """
    least[rest] = rest
    near = rest[:, None] ^ _CHANGES
    while True:
        found = np.minimum(least[near].min(axis=1), least[rest])
        if (found == least[rest]).all():
            least[rest] = 1 << 16
            return found
        least[rest] = found


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between ids that connect all fingerprints at most two bits apart.

    ``prints`` has distinct fingerprints with one id each. Not every pair is listed: within a list,
    each fingerprint is linked with the first one of its group.
    """
    kept = ~np.bitwise_or.reduce(np.uint64(0xFF) << _OPEN, axis=1)
    lists = prints.select("fingerprint", "id", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in kept.view(np.int64).tolist()])).alias("kind", "bytes"))

    def groups(rows: np.ndarray, ends: np.ndarray, least: np.ndarray) -> Iterator[np.ndarray]:
        for first, last in zip(ends, ends[1:]):
            if last - first > 1:
                kind, _, values, ids = rows[first:last].T
                rest = values.view(np.uint64)[:, None] >> _OPEN[kind[0]] & np.uint64(0xFF)
                rest = (rest[:, 0] << np.uint64(8) | rest[:, 1]).astype(np.int64)
                heads = _list_groups(rest, least)
                order = np.argsort(rest)
                head_ids = ids[order][np.searchsorted(rest, heads, sorter=order)]
                yield np.column_stack([ids, head_ids])[ids != head_ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.full(1 << 16, 1 << 16, dtype=np.int64)
        held = np.zeros((0, 4), dtype=np.int64)

        def links(rows: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
            found = np.concatenate([np.zeros((0, 2), dtype=np.int64), *groups(rows, ends, least)])
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=["a", "b"])

        for batch in batches:
            held = np.concatenate([held, np.column_stack(
                [batch.column(c).to_numpy().astype(np.int64)
                 for c in ("kind", "bytes", "fingerprint", "id")])])
            changes = np.flatnonzero((held[1:, :2] != held[:-1, :2]).any(axis=1)) + 1
            if len(changes):  # the last list may go on in the next batch
                yield links(held, np.concatenate([[0], changes]))
                held = held[changes[-1]:]
        yield links(held, np.array([0, len(held)]))

    return (lists.repartition("kind", "bytes").sortWithinPartitions("kind", "bytes")
            .mapInArrow(run, "a long, b long").distinct())


def fingerprint_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id for every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most two bits; component_id is the
    smallest doc_id that links reach. Shingles count as often as they occur; a text with fewer words
    than a shingle is one shingle, and one without words, or null, has the fingerprint zero. Rows may
    repeat. A row without doc_id links with nothing and has no component. Other columns are ignored.
    """
    prints = written(fingerprint_documents(docs, shingle_words), "fingerprints")
    distinct = written(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(
        F.min("doc_id").alias("id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct))
    groups = distinct.join(components, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
