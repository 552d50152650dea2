"""Intake quality reports over the raw extracts.

Every count is combined map-side before it is shuffled, so an id or value
shared by many rows costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centinela.schemas import SOURCES

# The five transaction categories the point of sale is meant to send.
KNOWN_CATEGORIES = ("Food", "Online", "Other", "Retail", "Travel")


def source_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Per extract table and column: rows, nulls (NaN is not null) and distinct non-null values.

    Text is compared exactly; all NaN count as one value, as Spark's grouping
    normalises them.
    """
    parts = []
    for name, df in sources.items():
        table = SOURCES[name][0]
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        one = df.agg(*aggs)
        stacked = one.select("_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("columna"), F.col(f"_n{i}").cast("long").alias("nulos"),
                     F.col(f"_d{i}").cast("long").alias("distintos"))
            for i, c in enumerate(cols)])).alias("s"))
        parts.append(stacked.select(F.lit(table).alias("tabla"), "s.columna",
                                    F.col("_rows").cast("long").alias("filas"),
                                    "s.nulos", "s.distintos"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_source_keys(sources: dict[str, DataFrame]) -> DataFrame:
    """Per extract, ids held by more than one row: ``veces`` rows, ``variantes`` distinct rows.

    Exact copies collapse in a first aggregate over the whole row (NULLs and
    NaN compare equal there); the second aggregate per id then counts copies
    and variants.
    """
    parts = []
    for name, df in sources.items():
        table = SOURCES[name][0]
        key = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy(key).agg(
            F.sum("_copies").cast("long").alias("veces"),
            F.count(F.lit(1)).cast("long").alias("variantes"))
        parts.append(per_key.where(F.col("veces") > 1).select(
            F.lit(table).alias("tabla"), F.col(key).cast("long").alias("clave"), "veces",
            "variantes"))
    return reduce(DataFrame.unionByName, parts)


# Referencing source and column -> referenced source and its id column.
REFERENCES = (
    ("records.customerid", "records", "customerid", "customer", "customerid"),
    ("metadata.merchantid", "metadata", "merchantid", "merchant", "merchantid"),
    ("metadata", "metadata", "transactionid", "records", "transactionid"),
    ("amount", "amount", "transactionid", "records", "transactionid"),
    ("anomaly", "anomaly", "transactionid", "records", "transactionid"),
    ("fraud", "fraud_indicators", "transactionid", "records", "transactionid"),
    ("category", "category", "transactionid", "records", "transactionid"),
    ("activity", "activity", "customerid", "customer", "customerid"),
    ("suspicious", "suspicious", "customerid", "customer", "customerid"),
)


def orphan_references(sources: dict[str, DataFrame]) -> DataFrame:
    """Non-null referencing values absent from the referenced extract, with their row counts.

    The ids of a referenced extract and of all that refer to it are counted together, once.
    """
    parts = []
    for target, target_col in dict.fromkeys(reference[3:] for reference in REFERENCES):
        labels = {label: (src, col) for label, src, col, *to in REFERENCES if to == [target, target_col]}
        rows = [sources[src].select(F.lit(label).alias("relacion"), F.col(col).alias("clave"))
                for label, (src, col) in labels.items()]
        known = sources[target].select(F.lit(None).cast("string").alias("relacion"),
                                       F.col(target_col).alias("clave"))
        counts = reduce(DataFrame.unionByName, rows, known).where(F.col("clave").isNotNull()).groupBy(
            "clave").agg(F.count_if(F.col("relacion").isNull()).alias("_known"), *[
                F.count_if(F.col("relacion") == label).alias(f"_{i}") for i, label in enumerate(labels)])
        parts.append(counts.where(F.col("_known") == 0).select("clave", F.inline(F.array(*[
            F.struct(F.lit(label).alias("relacion"), F.col(f"_{i}").alias("filas"))
            for i, label in enumerate(labels)]))).where(F.col("filas") > 0).select(
            "relacion", F.col("clave").cast("long").alias("clave"), "filas"))
    return reduce(DataFrame.unionByName, parts)


def canonical_category(text: F.Column) -> F.Column:
    """The known category a label means after trimming, collapsing spaces and ignoring case."""
    folded = F.lower(F.regexp_replace(F.trim(text), " +", " "))
    out = F.lit(None).cast(T.StringType())
    for known in reversed(KNOWN_CATEGORIES):
        out = F.when(folded == F.lit(known.lower()), F.lit(known)).otherwise(out)
    return out


def category_spelling_variants(category: DataFrame) -> DataFrame:
    """Labels that differ from a known category only by case or spaces, with their rows."""
    labels = (category.where(F.col("category").isNotNull())
              .groupBy("category").agg(F.count(F.lit(1)).alias("filas")))
    canon = canonical_category(F.col("category"))
    return labels.select(F.col("category").alias("variante"), canon.alias("canonica"),
                         F.col("filas").cast("long").alias("filas")).where(
        F.col("canonica").isNotNull() & (F.col("variante") != F.col("canonica")))
