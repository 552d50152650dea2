"""Aligns two tokenizers: which tokens of one stand where tokens of the other stand, and how often.

Each text is encoded by both. Where tokens of both end at the same byte, the text is cut into groups,
and within a group every token of one side is linked with every one of the other. The links of a
document leave its task as compressed records of token pairs. Spark's shuffle then does the external
counting: it deals the records out by pair, spills and merges sorted runs, and adds up how many
documents hold each pair. Ordered by the first side's token, the counts give each token's strongest
partner in one pass. Finally every document gets the counts of its own links back.

A pair of frequent words is linked in nearly every document. At most 2^18 pairs can hold more than a
2^18th of all records, so these are sent to every task, and the documents' records of them never move.
Only records of rarer pairs are shuffled to their counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centinela.llm.packing import load_encoding
from centinela.llm.text_hashing import text_slices
from centinela.session import scratch_path, written

_MOST_FREQUENT = 1 << 18  # token pairs whose counts every task holds
_MOST_LINKS = 1 << 21  # distinct links of different tokens that a task lists at once
_ID_BITS = 20

_DOCUMENT = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, " \
            "groups_sha256 string"


class PieceEncoding:
    """A sentencepiece BPE model that remembers the ids of words it has met.

    No piece of such a model goes on after a blank that follows a letter, or holds a line break, so
    the ids of a text are those of its words, each with the blanks before it.
    """
    _WORDS = re.compile(r"\n| *[^ \n]+| +")
    _MOST_WORDS, _LONGEST_WORD = 1 << 19, 64  # remembered

    def __init__(self, model_path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self._break = self._model.encode("\n")[-1]
        self._known: dict[str, list[int]] = {}
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        if any(re.search("[^▁]▁|.\n|\n.", piece) for piece in pieces):
            raise ValueError(f"{model_path} has pieces that cross words")
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                      else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]

    def _joined(self, ids: list[int]) -> bytes:
        return b"".join([self.bytes[i] for i in ids])

    def encode(self, text: str) -> list[int] | None:
        """The ids of ``text`` as it stands, without a blank put before it.

        None if they don't spell it, as when it holds the sign that stands for a blank in pieces.
        """
        known = self._known
        known["\n"] = [self._break]
        words = self._WORDS.findall(text)
        new = list(set(words).difference(known))
        if new:
            # All at once, with a line break before each word. The model puts a blank before all.
            lines = "".join(["\n" + word for word in new])
            found = self._model.encode(lines)
            spelt = self._joined(found) == f" {lines}".encode()
            breaks = [i for i, piece in enumerate(found) if piece == self._break]
            for word, first, last in zip(new, breaks, [*breaks[1:], len(found)]):
                ids = found[first + 1:last]
                known[word] = ids if spelt or self._joined(ids) == word.encode() else [-1]
        ids = list(chain.from_iterable(map(known.__getitem__, words)))
        if len(known) > self._MOST_WORDS:
            known.clear()
        elif new:
            for word in new:
                if len(word) > self._LONGEST_WORD:
                    del known[word]
        return None if -1 in ids else ids


@lru_cache(maxsize=2)
def load_pieces(model_path: str) -> PieceEncoding:
    return PieceEncoding(model_path)


@lru_cache(maxsize=2)
def _token_lengths(ranks_path: str) -> np.ndarray:
    encoding = load_encoding(ranks_path)
    return np.array([len(encoding.decode_single_token_bytes(i))
                     for i in range(encoding.max_token_value)])


def _numbered(n_ids: int) -> np.ndarray:
    """Every id as text, followed by a comma, then all again with a bar, then with a semicolon."""
    return np.array([f"{i}{end}" for end in ",|;" for i in range(n_ids)], dtype=object)


def _group_texts(groups: list[np.ndarray], ids: list[np.ndarray], owners: np.ndarray,
                 names: np.ndarray) -> list[str]:
    """Each text's groups as text: ids of both sides with a bar between, groups with semicolons."""
    order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
    sides = np.concatenate([groups[0] * 2, groups[1] * 2 + 1])[order]
    last = np.append(sides[1:] != sides[:-1], True)
    names_at = np.concatenate(ids)[order] + last * (1 + sides % 2) * (len(names) // 3)
    parts, ends = names[names_at].tolist(), np.searchsorted(owners[sides // 2],
                                                            np.arange(owners[-1] + 2))
    return ["".join(parts[a:b])[:-1] for a, b in zip(ends, ends[1:])]


def _links(groups: list[np.ndarray], ids: list[np.ndarray], owners: np.ndarray
           ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(owner, a, b, times) of all linked token pairs, in order, a token's links in one part."""
    low = (1 << _ID_BITS) - 1
    times = [np.ones(len(own), dtype=np.int64) for own in ids]
    cuts = np.array([0, len(ids[0])])
    if (np.bincount(groups[0]) * np.bincount(groups[1])).sum() > _MOST_LINKS:
        # Equal tokens of a group count as one, so that a long group of junk stays small.
        keys, times = zip(*(np.unique(g << _ID_BITS | i, return_counts=True)
                            for g, i in zip(groups, ids)))
        groups, ids = [k >> _ID_BITS for k in keys], [k & low for k in keys]
        order = np.lexsort((ids[0], owners[groups[0]]))
        groups[0], ids[0], times = groups[0][order], ids[0][order], (times[0][order], times[1])
        # Parts end where another token begins, soon after the links have reached their number.
        tokens = owners[groups[0]] << _ID_BITS | ids[0]
        begins = np.flatnonzero(np.diff(tokens)) + 1
        before = np.cumsum(np.bincount(groups[1])[groups[0]])[begins - 1]
        part = before // _MOST_LINKS
        cuts = np.concatenate([[0], begins[np.diff(part, prepend=0) > 0], [len(tokens)]])
    partners = np.bincount(groups[1])
    firsts = np.cumsum(partners) - partners
    for first, last in zip(cuts, cuts[1:]):
        own = groups[0][first:last]
        n = partners[own]
        at = np.repeat(np.arange(first, last), n)
        b_at = np.repeat(firsts[own] - np.cumsum(n) + n, n) + np.arange(len(at))
        keys = (owners[groups[0][at]] << _ID_BITS | ids[0][at]) << _ID_BITS | ids[1][b_at]
        found, place = np.unique(keys, return_inverse=True)
        linked = np.bincount(place, times[0][at] * times[1][b_at]).astype(np.int64)
        yield found >> 2 * _ID_BITS, found >> _ID_BITS & low, found & low, linked


def align_documents(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """A row for each document, with its links as records (a, b, times).

    A document with very many links has further rows that hold only its row number and links.
    """
    record = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])
    names = [c.split()[0] for c in _DOCUMENT.split(", ")] + ["links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = load_encoding(ranks_path), _token_lengths(ranks_path)
        pieces = load_pieces(model_path)
        piece_lengths = np.array([len(b) for b in pieces.bytes])
        numbered = _numbered(max(len(lengths), len(piece_lengths)))

        def aligned(rows: pa.Array, doc_ids: pa.Array, texts: pa.Array
                    ) -> Iterator[pa.RecordBatch]:
            ids, kept, sizes = ([], []), [], ([], [])
            for place, text in enumerate(texts.to_pylist()):
                whole = " " + (text or "")
                own = pieces.encode(whole) if text else None
                if own:
                    # Byte-level tokens always join to the text itself.
                    for side, found in enumerate((encoding.encode_ordinary(whole), own)):
                        ids[side].extend(found)
                        sizes[side].append(len(found))
                    kept.append(place)
            n = len(rows)
            counts = np.zeros((4, n), dtype=np.int64)
            hashes, nothing = [""] * n, np.zeros(0, dtype=np.int64)
            parts = iter([(nothing,) * 4])
            if kept:
                ids = [np.array(i, dtype=np.int64) for i in ids]
                ends = [np.cumsum(table[i]) for table, i in zip((lengths, piece_lengths), ids)]
                marks = np.zeros(ends[0][-1] + 1, dtype=np.int8)
                for own in ends:
                    marks[own] += 1
                shared = [marks[own] == 2 for own in ends]
                groups = [np.cumsum(own) - own for own in shared]
                last_group = groups[0][np.cumsum(sizes[0]) - 1]
                n_groups = np.diff(last_group, prepend=-1)
                owners = np.repeat(np.arange(len(kept)), n_groups)
                counts[:3, kept] = *sizes, n_groups
                linked = np.bincount(groups[0]) * np.bincount(groups[1])
                counts[3, kept] = np.add.reduceat(linked, last_group - n_groups + 1)
                for place, text in zip(kept, _group_texts(groups, ids, owners, numbered)):
                    hashes[place] = hashlib.sha256(text.encode()).hexdigest()
                parts = ((np.array(kept)[own], *rest)
                         for own, *rest in _links(groups, ids, owners))
            yield from batches_of(rows, doc_ids, counts, hashes, parts)

        def batches_of(rows: pa.Array, doc_ids: pa.Array, counts: np.ndarray, hashes: list[str],
                       parts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            for number, (owner, a, b, times) in enumerate(parts):
                ends = np.searchsorted(owner, np.arange(len(rows) + 1)).astype(np.int32)
                links = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(
                    [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times)],
                    fields=list(record)))
                columns = [doc_ids, *map(pa.array, counts), pa.array(hashes)]
                if number:  # the document's own columns came with the first part
                    columns = [pa.nulls(len(rows), c.type) for c in columns]
                yield pa.RecordBatch.from_arrays([rows, *columns, links], names=names)

        for batch in batches:
            for first, last in text_slices(batch.column(2)):
                yield from aligned(*(c[first:last] for c in batch.columns))

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       "text").mapInArrow(
        run, f"{_DOCUMENT}, links array<struct<a: int, b: int, times: long>>")


def pair_counts(links: DataFrame) -> DataFrame:
    """a, b, count (documents that link them) and best (whether no partner of a has a higher one)."""
    counts = links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("count"))
    strongest = F.max("count").over(Window.partitionBy("a"))
    return counts.withColumn("best", F.col("count") == strongest)


def align_tokenizers(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """How the tokens of two tokenizers stand to each other in every row of ``docs`` (doc_id, text).

    Side a is the byte-level vocabulary of a rank file, side b a sentencepiece BPE model; both read
    the text with a blank before it, and strings of special tokens are plain text. n_a, n_b, n_groups
    and n_links count tokens, groups and links; n_best counts the links whose pair is the most common
    one of its a token in the corpus, ties included; count_sum adds up the pairs' document counts over
    all links; groups_sha256 is the digest of the groups' ids, as in ``a1,a2|b1;a3|b2,b3``. A null or
    empty text, or one that the pieces don't spell, has no tokens: zeros and an empty digest. Repeated
    rows count as documents of their own.
    """
    path = scratch_path(docs.sparkSession, "aligned")
    found = align_documents(docs, ranks_path, model_path)
    found.write.option("compression", "zstd").parquet(path)
    aligned = docs.sparkSession.read.schema(found.schema).parquet(path)
    links = aligned.select("row", F.inline("links"))
    pairs = written(pair_counts(links), "pairs")
    least = (pairs.agg(F.sum("count")).first()[0] or 0) // _MOST_FREQUENT + 1
    frequent = F.broadcast(pairs.where(F.col("count") >= least))
    rare = links.join(frequent, ["a", "b"], "left_anti").join(
        pairs.where(F.col("count") < least), ["a", "b"])
    sums = links.join(frequent, ["a", "b"]).unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return aligned.where("n_a IS NOT NULL").drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")
