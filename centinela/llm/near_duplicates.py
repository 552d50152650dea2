"""Groups documents whose sets of word shingles are nearly the same.

Every distinct set gets a SetSketch: registers that hold, on an exponential scale, the smallest of
many hashes of its shingles. Bands of equal registers bring similar sets together, the joint
likelihood of two sketches drops pairs that are surely too different, and the rest is confirmed on
the full sets.

A band's bucket may hold a large family of copies, so pairs within it are never all written out. The
member that shares most buckets with others, usually the text that the rest were copied from, is
compared with the whole bucket first. Members that this leaves outside a bucket's largest group then
meet the rest of the bucket in blocks. There each set is a row of parity bits, whose differences count
the shingles that two sets don't share: sharp enough to tell apart copies of one text that each differ
from the other by a little more than the threshold allows. Only likely pairs come out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centinela.llm.text_hashing import mix, shingle_hashes, text_slices, word_hashes
from centinela.operators.graph import connected_components
from centinela.session import written

REGISTERS = 320
SCALE_BASE = 1.08  # ratio of neighbouring register values
MISSED_SHARE = 1e-5  # the most links at the threshold that banding may fail to bring together
_SLACK = 5.0  # standard errors below the threshold at which a sketch rules a pair out
_BLOCK = 256  # shingles hashed at once, and members of a bucket compared at once
_PARITIES = 4096  # parity bits of a set, a power of two
_SALTS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))
_LOW, _HIGH = (_SALTS.astype(np.uint32) | np.uint32(1)), (_SALTS >> np.uint64(32)).astype(np.uint32)


def band_rows(threshold: float, registers: int = REGISTERS) -> int:
    """The most registers per band for which pairs at the threshold still meet surely enough."""
    rows = 1
    while (1 - threshold ** (rows + 1)) ** (registers // (rows + 1)) <= MISSED_SHARE:
        rows += 1
    return rows


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of distinct shingles: one byte per register.

    A register is the rounded logarithm of the smallest exponentially distributed hash, cut off
    at 0 and 255. Sketches of two sets merge into that of their union by taking larger registers.
    """
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for first in range(0, len(shingles), _BLOCK):
        part = slice(first, first + _BLOCK)
        hashes = np.multiply.outer(low[part], _LOW)
        hashes += high[part, None] ^ _HIGH
        np.minimum(least, hashes.min(axis=0), out=least)
    arrival = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(arrival) / np.log(SCALE_BASE)) + 60, 0, 255).astype(np.uint8)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of distinct shingles fell on each of a row of places, as packed bits.

    The exclusive or of two such rows is the row of the shingles that only one of the sets has.
    """
    places = (shingles % np.uint64(_PARITIES)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=_PARITIES) & 1).astype(np.uint8))


def most_odd_places(n_shingles: np.ndarray, threshold: float) -> np.ndarray:
    """The most places at which two sets as similar as the threshold differ in parity.

    ``n_shingles`` is the sum of their sizes, which bounds the shingles d that they don't share.
    Never more than d places differ; where many shingles meet on one, fewer do, and the bound is
    the expected number and some standard errors.
    """
    apart = np.floor(n_shingles * (1 - threshold) / (1 + threshold) + 1e-6)
    one, two = (1 - 2 / _PARITIES) ** apart, (1 - 4 / _PARITIES) ** apart
    variance = _PARITIES / 4 * (1 - one ** 2 + (_PARITIES - 1) * (two - one ** 2))
    expected = _PARITIES / 2 * (1 - one)
    return np.minimum(apart, expected + _SLACK * np.sqrt(np.maximum(variance, 0)) + 1)


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray,
                        n_right: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of sets of known sizes, from rows of their registers.

    Where registers differ, the larger one comes from a shingle that only its own set has. With u
    and v the shares of the sizes and j the similarity, a register is larger on the left with
    chance p(u - vj) and on the right with p(v - uj), p(x) = -log(1 - x + x/base)/log(base); the
    likelihood of the three counts has one maximum, found by halving the interval.
    """
    share = n_left / (n_left + n_right)
    more, less = (left > right).sum(axis=1), (left < right).sum(axis=1)
    same = left.shape[1] - more - less
    log_base = np.log(SCALE_BASE)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (1 - 1 / SCALE_BASE)) / log_base, 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        above, below = (chance(np.maximum(x, 0))
                        for x in (share - (1 - share) * j, 1 - share - share * j))
        return (more * np.log(above) + less * np.log(below)
                + same * np.log(np.maximum(1 - above - below, 1e-12)))

    low = np.zeros(len(share))
    high = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    for _ in range(40):  # golden section: the interval ends below 1e-8
        a, b = high - 0.618034 * (high - low), low + 0.618034 * (high - low)
        better = likelihood(a) > likelihood(b)
        low, high = np.where(better, low, a), np.where(better, b, high)
    return (low + high) / 2


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for first, last in text_slices(texts):
        words, ends = word_hashes(texts[first:last])
        for a, b in zip(ends, ends[1:]):
            yield np.unique(shingle_hashes(words[a:b], size))


def sketch_documents(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set, its registers, its parities and its bands."""
    rows = band_rows(threshold)
    bands = REGISTERS // rows
    salts = mix(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    numbers = np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, others, registers, odd, buckets = [], [], [], [], [], []
            for own in _shingle_sets(batch.column(1), shingle_words):
                found = sketch(own)
                values = found[:bands * rows].reshape(bands, rows).astype(np.uint64) + np.uint64(1)
                bucket = np.zeros(bands, dtype=np.uint64)
                for place in range(rows):
                    bucket = mix(bucket + values[:, place] * salts[place])
                sizes.append(len(own))
                keys.append(own.sum(dtype=np.uint64))
                others.append(mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64))
                registers.append(found.tobytes())
                odd.append(parities(own).tobytes())
                buckets.append((bucket + numbers).view(np.int64) if len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, type=pa.int64()),
                 *(pa.array(np.array(k, dtype=np.uint64).view(np.int64)) for k in (keys, others)),
                 *(pa.array(b, type=pa.binary()) for b in (registers, odd)),
                 pa.array(buckets, type=pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "key", "other_key", "registers", "parities",
                       "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, key long, other_key long, registers binary, "
             "parities binary, buckets array<long>")


def _least_estimate(threshold: float) -> float:
    """The estimate below which two sets are surely less similar than the threshold."""
    return float(threshold - _SLACK * np.sqrt(threshold * (1 - threshold) / REGISTERS))


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) that their sketches don't rule out."""
    sides = [sketches.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                             F.col("registers").alias(f"registers_{s}")) for s in ("a", "b")]
    least = _least_estimate(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch.column(f"registers_{s}").to_pylist()),
                                             np.uint8).reshape(-1, REGISTERS) for s in ("a", "b"))
                n_left, n_right = (batch.column(f"n_{s}").to_numpy() for s in ("a", "b"))
                found = estimate_similarity(left, right, n_left, n_right) >= least
                yield batch.select(["a", "b"]).filter(pa.array(found))

    # Sets of too different sizes can't be similar enough, whatever they share.
    fits = (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * F.lit(threshold - 1e-9))
    return pairs.join(sides[0], "a").join(sides[1], "b").where(fits).mapInArrow(
        run, "a long, b long")


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full sets have 100 * intersection >= percent * union."""
    asked = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(asked, "doc_id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_slices(batch.column(1)):
                found = [own.view(np.int64)
                         for own in _shingle_sets(batch.column(1)[first:last], shingle_words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(found, type=pa.list_(pa.int64()))],
                    names=["doc_id", "set"])

    full = texts.mapInArrow(sets, "doc_id long, set array<long>")
    for side in ("a", "b"):
        pairs = pairs.join(full.select(F.col("doc_id").alias(side),
                                       F.col("set").alias(f"set_{side}")), side)
    # Compared row by row in Spark itself: a batch of pairs with full sets could have any size.
    shared = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    return pairs.where(100 * shared >= percent * (
        F.size("set_a").cast("long") + F.size("set_b") - shared)).select("a", "b")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """bucket, doc_id and weight for all buckets of two or more distinct sets.

    A member's weight is the number of others it meets over all its buckets.
    """
    placed = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = written(placed.join(sizes, "bucket"), "members")
    weights = members.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    return members.drop("size").join(weights, "doc_id")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (smaller id first) of each bucket's members with its most central one.

    That is the member that meets most others, ties to the smaller id.
    """
    best = F.min(F.struct((-F.col("weight")).alias("w"), "doc_id"))
    pivots = members.groupBy("bucket").agg(best.alias("best")).select(
        "bucket", F.col("best.doc_id").alias("pivot"))
    return (members.join(pivots, "bucket").where(F.col("doc_id") != F.col("pivot"))
            .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b"))
            .distinct())


def _outlying_pairs(members: DataFrame, components: DataFrame, sketches: DataFrame,
                    threshold: float) -> DataFrame:
    """Pairs between different components of a bucket that may be similar.

    One side of each is outside the bucket's largest component. Members travel in blocks of
    bounded size, with only the parities of their sets, and each block of outliers meets every
    block of its bucket once.
    """
    placed = members.select("bucket", "doc_id").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy("bucket").agg(
        F.sum("n").alias("size"), F.count(F.lit(1)).alias("parts"),
        F.min(F.struct((-F.col("n")).alias("n"), "component"))["component"].alias("main")
    ).where("parts > 1")
    rows = placed.join(mixed, "bucket").withColumns({
        "outside": F.col("component") != F.col("main"),
        "block": F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / _BLOCK))})
    columns = ("doc_id", "component", "n_shingles", "parities")
    blocks = written(
        rows.join(sketches.select("doc_id", "n_shingles", "parities"), "doc_id")
        .groupBy("bucket", "outside", "block")
        .agg(F.collect_list(F.struct(*columns)).alias("rows")), "blocks")
    outliers = blocks.where("outside").select("bucket", F.col("block").alias("own_block"),
                                              F.col("rows").alias("own_rows"))

    def unpack(rows: pa.Array) -> list[np.ndarray]:
        values = rows.values
        ids, groups, sizes = (values.field(c).to_numpy() for c in columns[:3])
        return [ids, groups, sizes, np.frombuffer(
            b"".join(values.field("parities").to_pylist()), np.uint64).reshape(len(ids), -1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others in zip(batch.column(0), batch.column(1)):
                ids, groups, sizes, bits = unpack(own)
                other_ids, other_groups, other_sizes, other_bits = unpack(others)
                for row in range(len(ids)):
                    fits = np.flatnonzero(
                        (other_groups != groups[row])
                        & (np.minimum(other_sizes, sizes[row])
                           >= np.maximum(other_sizes, sizes[row]) * (threshold - 1e-9)))
                    odd = np.bitwise_count(other_bits[fits] ^ bits[row]).sum(axis=1)
                    near = other_ids[fits[odd <= most_odd_places(
                        other_sizes[fits] + sizes[row], threshold)]]
                    if len(near):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.minimum(near, ids[row])),
                             pa.array(np.maximum(near, ids[row]))], names=["a", "b"])

    return (outliers.join(blocks, "bucket")
            .where(~F.col("outside") | (F.col("block") >= F.col("own_block")))
            .select("own_rows", "rows").mapInArrow(run, "a long, b long").distinct())


def similar_links(docs: DataFrame, sketches: DataFrame, shingle_words: int,
                  percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar documents of ``sketches``.

    Not every link is listed: two documents that others already connect are not compared again.
    """
    threshold = percent / 100
    members = written(_bucket_members(sketches), "members")
    likely = written(_likely(_central_pairs(members), sketches, threshold), "likely")
    central = written(_confirmed(likely, docs, shingle_words, percent), "links")
    outlying = _outlying_pairs(members, connected_components(central), sketches, threshold)
    rest = written(_likely(outlying.join(likely, ["a", "b"], "left_anti"), sketches, threshold),
                   "likely")
    return central.union(written(_confirmed(rest, docs, shingle_words, percent), "links"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document of ``docs`` (doc_id, text).

    Two documents are linked if the intersection of their sets of word shingles is at least
    ``percent`` of the union; component_id is the smallest doc_id that links reach, and the
    document with that id is the one kept. Equal sets are joined without comparison. A text with
    fewer words than a shingle is one shingle; one without words links with nothing. doc_id must
    be unique; rows with a null id are returned with a null component and are kept.
    """
    sketches = written(sketch_documents(docs, shingle_words, percent / 100), "sketches")
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "key", "other_key"]
    copies = filled.groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    distinct = written(filled.join(copies.select(F.col("first_id").alias("doc_id")), "doc_id",
                                   "left_semi"), "distinct")
    components = connected_components(similar_links(docs, distinct, shingle_words, percent))
    groups = copies.join(components, F.col("first_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", *same).join(groups, same, "left")
            .select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                           F.lit(True))))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5,
                            percent: int = 80) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) with one of every group of near duplicates.

    That is the one with the smallest doc_id, nulls last. Ids may repeat or be null, since rows are
    told apart by numbers of their own. Texts without words are no duplicates of each other, except
    in rows with the same doc_id.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"),
                               F.struct("*").alias("document")), "rows")
    ids = rows.select("row", F.col("document.doc_id").alias("doc_id"))
    groups = near_duplicate_groups(
        rows.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text")),
        shingle_words, percent).withColumnRenamed("doc_id", "row").join(ids, "row")
    repeated = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.groupBy(F.when(~repeated, F.col("component_id")),
                          F.when(repeated, F.col("doc_id"))).agg(first.alias("first")).select(
        F.col("first.row").alias("row"))
    dropped = ids.select("row").join(kept, "row", "left_anti")
    return rows.join(dropped, "row", "left_anti").select("document.*")
