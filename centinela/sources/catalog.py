"""Names for the published warehouse tables, so that users can query them in SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centinela.schemas import REQUIRED_COLUMNS, WAREHOUSE_TABLES
from centinela.sources import warehouse_store as store

SCHEMA = "loss_prevention_dwh"


def register_tables(spark: SparkSession, root: str, schema: str = SCHEMA) -> None:
    """Points the four tables of ``schema`` at the newest version published under ``root``.

    The tables are external: they read the published files where they lie, and naming a newer
    version replaces the names only. A table of the same name that owns its files is left alone
    and fails the call, as does a version made of several parts (load it in full first).
    """
    version = store.current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse version under {root}")
    parts = store.version_parts(spark, root, version)
    names = {table: f"{schema}.{table}" for table in WAREHOUSE_TABLES}
    base = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{base}/{schema}'")
    earlier = [name for name in names.values() if spark.catalog.tableExists(name)]
    for name in earlier:
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} owns its files and is not replaced")
    for table in names:
        if len(parts[table]) != 1:
            raise ValueError(f"{table} of version {version} consists of {len(parts[table])} parts")
    for name in earlier:
        spark.sql(f"DROP TABLE {name}")
    for table, name in names.items():
        spark.catalog.createTable(name, path=f"{base}/{parts[table][0]}", source="parquet",
                                  schema=WAREHOUSE_TABLES[table])


def describe_tables(spark: SparkSession, schema: str = SCHEMA) -> DataFrame:
    """One row per column of the named tables, with its type and how many values it holds."""
    described = []
    for table in WAREHOUSE_TABLES:
        rows = spark.table(f"{schema}.{table}")
        counts = rows.agg(*[F.count(c).alias(c) for c in rows.columns])
        described.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("tabla"), F.lit(place).alias("posicion"),
                     F.lit(field.name).alias("columna"),
                     F.lit(field.dataType.simpleString()).alias("tipo"),
                     F.lit(field.name in REQUIRED_COLUMNS[table]).alias("obligatoria"),
                     F.col(field.name).alias("llenos"))
            for place, field in enumerate(rows.schema.fields, 1)])).alias("c")).select("c.*"))
    return reduce(DataFrame.unionByName, described)
