"""Packs tokenized documents into as few fixed-length training sequences as possible.

Only the lengths matter for packing, and there are at most ``capacity`` different ones. So
Spark counts the pieces of each length, a bin-completion search over these counts (a few
thousand numbers, whatever the size of the corpus) decides which lengths share a sequence
and how many sequences are filled alike, and every piece then looks up its own place by its
length and its rank among the pieces of that length. No piece passes through the driver, and
a length that a third of all pieces share is no hot key: ranks come from per-task counts.
"""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centinela.session import written

CAPACITY = 2048
END_OF_TEXT = 0  # follows the tokens of every document
END_OF_TEXT_SIGN = "<|endoftext|>"  # one token where it stands in a text

# How this byte-level vocabulary splits text before merging: contractions, then runs of
# letters, digits or other signs with at most one leading blank, then white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, "
           "task int, place long")


@dataclass(frozen=True)
class Filling:
    """``copies`` sequences that each hold ``uses[length]`` pieces of every length."""
    copies: int
    uses: dict[int, int]


@lru_cache(maxsize=2)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file: one base64 token and its id per line.

    The id after the last one is that of ``<|endoftext|>``.
    """
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT_SIGN: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text, in which special tokens are read as such."""
    if END_OF_TEXT_SIGN in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)


def cut(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of the pieces of a document: only the first may be shorter than
    ``capacity``, and a document that fits stays whole."""
    start, length = 0, n_tokens % capacity or min(n_tokens, capacity)
    while start < n_tokens:
        yield start, length
        start, length = start + length, capacity


def tokenize_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY,
                    with_ids: bool = False) -> DataFrame:
    """The pieces of every document (columns doc_id, text), with a checksum of their token ids.

    ``with_ids`` adds the ids themselves as ``token_ids``. A null text counts as empty, and an
    empty one is a single end-of-text token. ``task`` and ``place`` number the pieces of one
    length within a task.
    """
    schema = _PIECES + (", token_ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks_path)
        seen = np.zeros(capacity + 1, dtype=np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows: list[list] = [[] for _ in range(7 + with_ids)]
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), END_OF_TEXT],
                               dtype="<u4")
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = ids[start:start + length]
                    row = [doc_id.as_py(), piece, start, length, zlib.crc32(own.tobytes()),
                           task, int(seen[length])]
                    for column, value in zip(rows, row + [own] * with_ids):
                        column.append(value)
                    seen[length] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                     pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place",
                     "token_ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, type=t) for v, t in zip(rows, types)], names=names[:len(rows)])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _best_completion(free: int, counts: dict[int, int], lengths: list[int],
                     max_nodes: int) -> dict[int, int]:
    """The pieces that leave least of ``free`` unused, larger pieces first among equals.

    Depth-first over lengths in falling order, so a filling is only reached before those that
    it dominates (the same space in smaller pieces). A branch ends when even all smaller
    pieces together could not beat the best filling so far. The first descent is best fit; an
    exact filling ends the search, and so do ``max_nodes`` steps.
    """
    held = [0, *accumulate(length * counts[length] for length in lengths)]
    best: dict[int, int] = {}
    least, nodes = free, 0

    def visit(free: int, longest: int, chosen: dict[int, int]) -> bool:
        nonlocal best, least, nodes
        nodes += 1
        if free < least:
            least, best = free, dict(chosen)
        if not least or nodes > max_nodes:
            return True
        for i in range(bisect_right(lengths, min(free, longest)) - 1, -1, -1):
            if free - held[i + 1] >= least:
                return False
            length = lengths[i]
            for uses in range(min(counts[length], free // length), 0, -1):
                chosen[length] = uses
                if visit(free - uses * length, length - 1, chosen):
                    return True
                del chosen[length]
        return False

    visit(free, free, {})
    return best


def _greedy_fillings(histogram: dict[int, int], capacity: int, max_nodes: int) -> list[Filling]:
    """A packing without second thoughts.

    Always completes the sequence around the largest piece left, and repeats a filling for as
    long as the counts allow. ``max_nodes`` bounds the search for one filling; when it runs
    out, the best filling found so far is used.
    """
    counts = {length: n for length, n in histogram.items() if n > 0}
    lengths = sorted(counts)
    fillings = []
    while lengths:
        largest = lengths[-1]
        counts[largest] -= 1
        uses = _best_completion(capacity - largest, counts, lengths, max_nodes)
        counts[largest] += 1
        uses[largest] = uses.get(largest, 0) + 1
        copies = min(counts[length] // n for length, n in uses.items())
        fillings.append(Filling(copies, uses))
        for length, n in uses.items():
            counts[length] -= n * copies
            if not counts[length]:
                del counts[length], lengths[bisect_right(lengths, length) - 1]
    return fillings


def _undominated(free: int, counts: dict[int, int], budget: list[int]) -> list[dict[int, int]]:
    """Ways to fill ``free`` that no other way dominates, least waste first.

    A filling is dominated if some of its pieces, or none, can make room for a larger or equal
    piece that is left. ``budget`` holds the steps that may still be taken, and is drawn on.
    """
    lengths = sorted(length for length, n in counts.items() if n and length <= free)
    found = []

    def dominated(free: int, uses: dict[int, int]) -> bool:
        sums = 1  # bit s: some pieces shorter than the length at hand have the sum s
        for length in lengths:
            own = uses.get(length, 0)
            if counts[length] > own and (sums & (2 << length) - 1) >> max(0, length - free):
                return True
            for _ in range(own):
                sums |= sums << length
        return False

    def visit(free: int, below: int, uses: dict[int, int]) -> None:
        budget[0] -= 1 + len(lengths)
        if not dominated(free, uses):
            found.append((free, dict(uses)))
        for i in range(min(below, bisect_right(lengths, free)) - 1, -1, -1):
            for n in range(min(counts[lengths[i]], free // lengths[i]), 0, -1):
                if budget[0] <= 0:
                    return
                visit(free - n * lengths[i], i, {**uses, lengths[i]: n})

    visit(free, len(lengths), {})
    return [uses for _, uses in sorted(found, key=lambda f: f[0])]


def complete_bins(histogram: dict[int, int], capacity: int = CAPACITY, max_nodes: int = 400,
                  max_steps: int = 5_000_000) -> list[Filling]:
    """Packs ``histogram[length]`` pieces of each length into as few sequences as it can.

    Starts from the greedy packing. Unless that meets the bound of total length by capacity, it
    branches over the undominated fillings of each largest piece and how often each is repeated,
    and drops branches that can't beat the best packing so far. Packings that depart once from the
    first choice come first, then those that do so twice, and so on. The search ends at the bound,
    when nothing is left to try, or after ``max_steps``, with the best packing found.
    """
    best = _greedy_fillings(histogram, capacity, max_nodes)
    fewest = sum(filling.copies for filling in best)
    counts = {length: n for length, n in histogram.items() if n > 0}
    total = sum(length * n for length, n in counts.items())
    budget, departures, cut_off = [max_steps], 0, True
    while cut_off and fewest > -(-total // capacity):
        departures, cut_off = departures + 1, False
        stack = [(counts, total, 0, (), {}, 0, departures)]
        while stack:
            left, rest, used, chosen, uses, copies, allowed = stack.pop()
            if used - (-rest // capacity) >= fewest:
                continue
            if budget[0] <= 0:
                return best
            left = {length: n - copies * uses.get(length, 0) for length, n in left.items()
                    if n > copies * uses.get(length, 0)}
            budget[0] -= 1 + len(left)
            if copies:
                chosen = (chosen, Filling(copies, uses))
            if not left:
                fewest, best = used, []
                while chosen:
                    chosen, filling = chosen
                    best.insert(0, filling)
                continue
            largest = max(left)
            others = {**left, largest: left[largest] - 1}
            branches = []
            for nth, uses in enumerate(_undominated(capacity - largest, others, budget)):
                uses[largest] = uses.get(largest, 0) + 1
                size = sum(length * n for length, n in uses.items())
                most = copies = min(left[length] // n for length, n in uses.items())
                while copies:
                    after = allowed - (nth > 0) - (copies < most)
                    if after < 0:
                        cut_off = True
                        break
                    branches.append((left, rest - copies * size, used + copies, chosen, uses,
                                     copies, after))
                    copies //= 2
            stack += reversed(branches)
    return best


def _places(fillings: list[Filling]) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, offset), sorted.

    A row holds for the pieces of its length from its first rank up to the next row's.
    """
    rows, next_rank, sequence = [], {}, 0
    for filling in fillings:
        offset = 0
        for length, uses in sorted(filling.uses.items(), reverse=True):
            rank = next_rank.get(length, 0)
            rows.append((length, rank, uses, sequence, offset))
            next_rank[length] = rank + uses * filling.copies
            offset += length * uses
        sequence += filling.copies
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that tokenize_pieces made.

    Every piece gets a place; the pieces of a sequence lie end to end from offset 0. The pieces
    are read twice, so pass a written table rather than a plan that tokenizes again.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = {row["length"]: row["n"]
                 for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = _places(complete_bins(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    before = per_task.select("length", "task",
                             F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn(
        "rank", F.col("before") + F.col("place"))
    kept = [c for c in pieces.columns if c not in ("task", "place")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = 1 << 44  # above any rank
        keys = places[:, 0] * shift + places[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            own = places[np.searchsorted(keys, length * shift + rank, side="right") - 1]
            nth = rank - own[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(own[:, 3] + nth // own[:, 2]),
                 pa.array(own[:, 4] + nth % own[:, 2] * length)],
                names=[*kept, "sequence_id", "offset"])

    types = dict(pieces.dtypes)
    schema = ", ".join(f"{c} {types[c]}" for c in kept) + ", sequence_id long, offset long"
    return ranked.select(*kept, "rank").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY,
                   with_ids: bool = False) -> DataFrame:
    """Tokenizes whole documents once and packs their pieces: one row per piece.

    Null and empty texts, repeated rows and an empty table are all fine: each row of ``docs``
    gives at least one piece, and no rows give none.
    """
    pieces = written(tokenize_pieces(docs, ranks_path, capacity, with_ids), "pieces")
    return pack_sequences(pieces, capacity)
