"""Session-level helpers: checkpoint folder, scratch folders and recommended settings."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is designed for. ANSI mode makes overflowing casts fail
# instead of turning into NULL; AQE re-plans joins at run time (broadcast when a
# side proves small, split skewed partitions of hot customers and merchants).
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage is cut with reliable checkpoints written there, so a lost executor
    never forces recomputation of a sampled range partitioning. The setting is
    read from the session; it must point at storage every executor can reach.
    Only a local session, whose driver and executors are one process, may leave
    it unset: it then gets a temporary folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        value = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", value)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the checkpoint folder, for one run."""
    return f"{checkpoint_dir(spark)}/centinela-{label}-{uuid.uuid4().hex[:12]}"


# Parquet that stores numbers and texts as what differs from the row before, then compresses them.
# Rows that resemble their neighbours, such as the copies of one transaction, take a few bytes each.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def written(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once below the checkpoint folder and reads it back.

    Cuts the lineage like a checkpoint, but keeps columns prunable and compressed.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.options(**COMPACT_PARQUET).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
