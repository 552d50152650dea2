"""Global order without a single-partition window.

A global ``row_number`` or ``rank`` over an unpartitioned window runs in one
task. Instead, rows are range-partitioned and sorted on the order columns,
each row records its partition and position, and the result is materialised
once with a reliable checkpoint (range boundaries are sampled, so the layout
must not be recomputed). Per-partition counts or sums, at most one row per
partition, give each partition's offset; the offsets are broadcast, which is
safe because their size is bounded by the partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centinela.session import checkpoint_dir, shuffle_partitions

_POS_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33
_POS_MASK = (1 << _POS_BITS) - 1


def _order_columns(df: DataFrame, order: list[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sequence_rows(df: DataFrame, order: list[Column | str], tiebreak_all: bool = True,
                  num_partitions: int | None = None, split_ties: bool = True) -> DataFrame:
    """Adds ``_pid`` (range partition) and ``_idx`` (position inside it) in global order.

    With ``tiebreak_all`` the remaining columns break ties, so the numbering
    depends only on the rows, never on how the input was split or ordered
    (fully identical rows are interchangeable). With ``split_ties`` off, rows equal in ``order``
    stay in one partition, and Spark samples only these columns to find the ranges; use it where
    ties are few. Runs one checkpoint.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    keys = _order_columns(df, order)
    ranges = list(keys)
    if tiebreak_all:
        named = {c for c in order if isinstance(c, str)}
        keys += [F.col(f"`{c}`") for c in df.columns if c not in named]
    laid_out = (df.repartitionByRange(n, *(keys if split_ties else ranges))
                .sortWithinPartitions(*keys)
                .withColumn("_pos", F.monotonically_increasing_id()))
    laid_out = laid_out.checkpoint(eager=True)
    return (laid_out
            .withColumn("_pid", F.shiftright("_pos", _POS_BITS))
            .withColumn("_idx", F.col("_pos").bitwiseAND(F.lit(_POS_MASK)))
            .drop("_pos"))


def _partition_offsets(seq: DataFrame, value: Column | None = None) -> DataFrame:
    """Per partition: the count (or sum of ``value``) of all earlier partitions."""
    agg = F.count(F.lit(1)) if value is None else F.sum(value)
    per_part = seq.groupBy("_pid").agg(agg.alias("_part"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select("_pid", F.coalesce(F.sum("_part").over(before), F.lit(0))
                           .alias("_offset"))


def assign_surrogate_keys(df: DataFrame, natural_key: list[str], key_col: str,
                          num_partitions: int | None = None) -> DataFrame:
    """Dense keys 1..n in natural-key order, the same whatever the data layout.

    Equal natural keys are ordered by the remaining columns; identical rows
    take consecutive keys in either order.
    """
    seq = sequence_rows(df, list(natural_key), True, num_partitions, split_ties=False)
    offsets = _partition_offsets(seq)
    keyed = seq.join(F.broadcast(offsets), "_pid").withColumn(
        key_col, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("long"))
    return keyed.select(key_col, *df.columns)


def row_positions(df: DataFrame, order: list[Column | str], name: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Adds the 1-based global position ``name`` in the given order (``row_number``)."""
    seq = sequence_rows(df, order, True, num_partitions)
    offsets = _partition_offsets(seq)
    return (seq.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("long"))
            .drop("_offset"))


def global_rank(df: DataFrame, value: str, name: str, descending: bool = True,
                num_partitions: int | None = None) -> DataFrame:
    """``rank()`` over the whole frame: 1 + the rows with a strictly better value.

    Ties share a rank and leave gaps. The first position of each distinct value
    is found by an aggregate (combined map-side, so a value shared by many rows
    costs one row per task) and joined back.
    """
    order = [F.col(value).desc() if descending else F.col(value).asc()]
    seq = row_positions(df, order, "_row", num_partitions)
    first = seq.groupBy(F.col(value).alias("_v")).agg(F.min("_row").alias("_first"))
    return (seq.join(first, on=F.col(value).eqNullSafe(F.col("_v")))
            .select(*df.columns, F.col("_first").cast("int").alias(name)))


def running_total(df: DataFrame, order: list[Column | str], value: str, position: str,
                  total: str, num_partitions: int | None = None) -> DataFrame:
    """Adds the 1-based global ``position`` and the running sum ``total`` of ``value``.

    The running sum inside a partition is a window over that partition only;
    the sums of earlier partitions are added as a broadcast offset.
    """
    seq = sequence_rows(df, order, True, num_partitions)
    counts = _partition_offsets(seq)
    sums = _partition_offsets(seq, F.col(value)).withColumnRenamed("_offset", "_sum_offset")
    within = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (seq.join(F.broadcast(counts), "_pid").join(F.broadcast(sums), "_pid")
            .withColumn(position, (F.col("_offset") + F.col("_idx") + F.lit(1)).cast("long"))
            .withColumn(total, F.col("_sum_offset") + F.sum(value).over(within))
            .select(*df.columns, position, total))
