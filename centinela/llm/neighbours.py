"""Nearest neighbours of many query vectors by several shifted space-filling curves.

Every curve is a Hilbert ordering of a random projection of the vectors. Spark range-partitions
the vectors along each curve, so close vectors mostly lie close together, and every query is
compared with the windows around its own place; the answers of all curves are merged. On vectors
with structure nearly all neighbours are found so, at a cost in proportion to the table.

An exact search goes on from there: the k-th distance found is an upper bound, and in a second pass
along one curve a query visits just the windows that can hold something nearer. On vectors without
any structure those are nearly all, and the answer is still right.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centinela.session import shuffle_partitions, written

CURVES = 4
AXES, BITS = 9, 7  # of a curve's grid: the key has 63 bits
WINDOW = 512  # vectors
QUERIES_AT_ONCE = 4096  # sent to all tasks together; more queries take more passes

_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along the Hilbert curve of grid cells (rows of ``AXES`` coordinates < 2**bits).

    Turns the coordinates into the curve's transposed index by undoing, bit by bit, the
    reflections and swaps of axes, then interleaves the bits.
    """
    axes = cells.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level & 1).astype(bool)
            swapped = np.where(reflect, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(reflect, low, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, dim)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that can be compared.

    Left out: null vectors, zero vectors and those with a null or non-finite component.
    """
    return vectors.select(F.col("vec_id").cast("long"),
                          F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))


def _along_curves(vectors: DataFrame, dim: int, curves: int, seed: int) -> DataFrame:
    """The vectors once per curve, in the order of that curve."""
    spread = vectors.select(F.stddev_pop(F.element_at("embedding", 1)).alias("s"),
                            F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
                            .alias("n")).first()
    scale = max(float(np.sqrt(spread["n"] / dim)), spread["s"], 1e-300) if spread["n"] else 1.0
    random = np.random.default_rng(seed)
    projections = random.standard_normal((curves, dim, AXES))
    shifts = random.uniform(-0.5, 0.5, (curves, AXES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = 1 << BITS
        for batch in batches:
            rows = _matrix(batch.column("embedding"), dim) / scale
            for curve in range(curves):
                at = (rows @ projections[curve] + shifts[curve]) * cells / 8 + cells / 2
                keys = hilbert_keys(np.clip(at, 0, cells - 1).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), curve, dtype=np.int32)), pa.array(keys),
                     *batch.columns], names=["curve", "key", *batch.schema.names])

    keyed = vectors.mapInArrow(run, "curve int, key long, vec_id long, embedding array<double>")
    laid_out = keyed.repartitionByRange(
        shuffle_partitions(vectors.sparkSession), "curve", "key", "vec_id")
    return written(laid_out.sortWithinPartitions("curve", "key", "vec_id"), "curves")


def _nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
             k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query id, vec_id, distance) of each query's k nearest rows other than itself.

    Products rank the rows first; those within their rounding error of the k-th are measured
    again from the differences, so that scores are exact and ties fall to the smaller vec_id.
    """
    size = (rows ** 2).sum(axis=1)
    own = (queries ** 2).sum(axis=1)
    squares = own[:, None] + size[None, :] - 2.0 * queries @ rows.T
    squares[query_ids[:, None] == ids[None, :]] = np.inf
    most = min(k, len(rows)) - 1
    cut = np.partition(squares, most, axis=1)[:, most] + 1e-12 * (own + size.max())
    for query, query_id, near in zip(queries, query_ids, squares <= cut[:, None]):
        near = np.flatnonzero(near & (ids != query_id))
        distance = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        yield np.full(len(best), query_id), ids[near][best], distance[best]


def _found(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)],
                                         names=["query_id", "vec_id", "score"])


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's k nearest of all rows found for it, repeats counted once."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _window_search(curves: DataFrame, dim: int, is_query: Column, k: int) -> DataFrame:
    """For each query and curve, the nearest vectors in its own and the two next windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ids, asks = np.empty((0, dim)), np.empty(0, np.int64), np.empty(0, bool)
        first = 0
        for batch in chain(batches, [None]):  # a window waits for the one after it
            parts = []
            if batch is not None:
                rows = np.concatenate([rows, _matrix(batch.column("embedding"), dim)])
                ids = np.concatenate([ids, batch.column("vec_id").to_numpy()])
                asks = np.concatenate([asks, batch.column("asks").to_numpy(zero_copy_only=False)])
            while first + 2 * WINDOW <= len(rows) or batch is None and first < len(rows):
                own = first + np.flatnonzero(asks[first:first + WINDOW])
                around = slice(max(0, first - WINDOW), first + 2 * WINDOW)
                if len(own):
                    parts += _nearest(rows[own], ids[own], rows[around], ids[around], k)
                first += WINDOW
            passed = max(0, first - WINDOW)
            rows, ids, asks, first = rows[passed:], ids[passed:], asks[passed:], first - passed
            yield from _found(parts)

    return curves.select("vec_id", "embedding", is_query.alias("asks")).mapInArrow(run, _FOUND)


def _bounded_search(curve: DataFrame, dim: int, queries: list, k: int) -> DataFrame:
    """The k nearest per task for each query (id, vector, bound), skipping windows out of reach."""
    query_ids = np.array([q["vec_id"] for q in queries], dtype=np.int64)
    places = np.array([q["embedding"] for q in queries], dtype=np.float64)
    bounds = np.array([q["bound"] for q in queries], dtype=np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = _matrix(batch.column("embedding"), dim), batch.column("vec_id").to_numpy()
            parts = []
            for first in range(0, len(rows), WINDOW):
                part = rows[first:first + WINDOW]
                centre = part.mean(axis=0)
                radius = np.sqrt(((part - centre) ** 2).sum(axis=1).max())
                reach = np.sqrt(((places - centre) ** 2).sum(axis=1)) - radius
                near = np.flatnonzero(reach <= bounds * (1 + 1e-9))
                for ask, found, score in (_nearest(places[near], query_ids[near], part,
                                                   ids[first:first + WINDOW], k)
                                          if len(near) else ()):
                    within = score <= bounds[np.searchsorted(query_ids, ask)] * (1 + 1e-9)
                    parts.append((ask[within], found[within], score[within]))
            yield from _found(parts)

    return curve.select("vec_id", "embedding").mapInArrow(run, _FOUND)


def _exact(along: DataFrame, found: DataFrame, dim: int, is_query: Column, k: int) -> DataFrame:
    """The k nearest of all vectors, with the distances ``found`` as bounds.

    Queries are sent to the tasks in hashed groups, each of which is answered and written before the
    next one, so the driver never holds more than one group.
    """
    curve = along.where("curve = 0")
    bounds = found.where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("bound"))
    queries = written(curve.where(is_query).select("vec_id", "embedding").join(
        bounds, "vec_id", "left").fillna(float("inf"), ["bound"]), "queries")
    groups = -(-queries.count() // (QUERIES_AT_ONCE // 2))  # of half the limit on average
    passes = [along.sparkSession.createDataFrame([], _FOUND)]
    for group in range(groups):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group)
        passes.append(written(
            _bounded_search(curve, dim, own.orderBy("vec_id").collect(), k), "neighbours"))
    return _best(reduce(DataFrame.union, passes), k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = CURVES,
                       seed: int = 7, exact: bool = True) -> DataFrame:
    """query_id, rank (from 1), vec_id and Euclidean distance of each query's k nearest others.

    ``vectors`` has vec_id (unique) and embedding; ``is_query`` picks the queries by vec_id.
    Ties go to the smaller vec_id. A query with fewer than k other vectors gets all of them. Vectors
    are compared with those of the same dimension; see usable_vectors for rows that take no part.

    Without ``exact`` the answer is what the curves' windows hold, which can miss neighbours.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    answers = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for row in usable.select(F.size("embedding").alias("dim")).distinct().orderBy("dim").collect():
        dim = row["dim"]
        along = _along_curves(usable.where(F.size("embedding") == dim), dim, curves, seed)
        found = _best(_window_search(along, dim, is_query, k), k)
        if exact:
            found = _exact(along, found, dim, is_query, k)
        answers = answers.union(found.select("query_id", "rank", "vec_id", "score"))
    return answers
