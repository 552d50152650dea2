"""Appending batches to existing Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class AppendError(RuntimeError):
    """A batch does not fit the table it is appended to; the table is unchanged."""


def append_by_name(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Appends ``batch`` to the Parquet table at ``path``, matching columns by name.

    Column names match with case ignored; a table column the batch lacks is
    filled with NULL. A batch column the table lacks, or a value that does not
    fit the table's column type, fails before anything is written. The write
    itself commits as one job, so a failure leaves the table as it was.
    Returns the table after the append.
    """
    target = spark.read.parquet(path)
    by_lower = {c.lower(): c for c in batch.columns}
    unknown = sorted(set(by_lower) - {c.lower() for c in target.columns})
    if unknown:
        raise AppendError(f"batch columns not in the table: {', '.join(unknown)}")
    typed, misfits = [], []
    for field in target.schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            typed.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(f"`{source}`")
        cast = value.try_cast(field.dataType)
        typed.append(cast.alias(field.name))
        misfits.append(F.count_if(value.isNotNull() & cast.isNull()).alias(field.name))
    if misfits:
        bad = batch.agg(*misfits).first().asDict()
        failing = sorted(k for k, v in bad.items() if v)
        if failing:
            raise AppendError(f"values do not fit the table's types in: {', '.join(failing)}")
    batch.select(*typed).write.mode("append").parquet(path)
    return spark.read.parquet(path)
