"""A folder of versioned warehouse loads, published atomically.

Parquet has no multi-table transaction, so each load writes its four tables
(and its rejected rows) under a new version folder, and publishes them by
appending one row to the version log ``_versions`` last. Readers take the
newest logged version, so a load that stops midway is never seen and the
previous version stays readable. Old versions are kept; nothing is deleted.

Layout::

    <root>/v=<version>/dim_clientes/  dim_comercios/  dim_tiempo/
                       fact_transacciones/  rechazos/
    <root>/_versions/   (JSON rows: version, published_at, parent, parts)

A version lists the folders ("parts") that make up each table, relative to the
root. A full load writes one part per table; an incremental merge publishes a
version that reuses the previous parts and adds one new part per table, so an
append never rewrites old rows.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from centinela.schemas import REJECTS, WAREHOUSE_TABLES
from centinela.session import COMPACT_PARQUET

VERSION_LOG = "_versions"
REJECTS_TABLE = "rechazos"
_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("published_at", T.StringType(), False),
    T.StructField("parent", T.StringType(), True),
    T.StructField("parts", T.StringType(), True),
])


class StaleVersionError(RuntimeError):
    """Another version was published since this one was begun."""


@dataclass
class Warehouse:
    """The four published tables of one version (and its rejected staged rows)."""

    dim_clientes: DataFrame
    dim_comercios: DataFrame
    dim_tiempo: DataFrame
    fact_transacciones: DataFrame
    rechazos: DataFrame | None = None
    version: str | None = None
    parts: dict = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_clientes": self.dim_clientes, "dim_comercios": self.dim_comercios,
                "dim_tiempo": self.dim_tiempo, "fact_transacciones": self.fact_transacciones}


def new_version_id() -> str:
    """Sortable by creation time; unique across concurrent writers."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def version_root(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v={version}"


def table_path(root: str, version: str, table: str) -> str:
    return f"{version_root(root, version)}/{table}"


def write_table(df: DataFrame, root: str, version: str, table: str) -> None:
    """Writes one table of an unpublished version; the folder must not exist yet."""
    df.write.mode("errorifexists").options(**COMPACT_PARQUET).parquet(
        table_path(root, version, table))


def own_parts(version: str, tables: list[str]) -> dict[str, list[str]]:
    return {t: [f"v={version}/{t}"] for t in tables}


def publish(spark: SparkSession, root: str, version: str, parent: str | None = None,
            parts: dict[str, list[str]] | None = None) -> None:
    """Makes a fully written version current by appending it to the version log.

    ``parent`` is the version that was current when the load began. If another one has been
    published since, this one would hide its rows, so it is refused.
    """
    current = current_version(spark, root)
    if current != parent:
        raise StaleVersionError(
            f"version {version} was built on {parent}, but {current} is current now; load again")
    parts = parts or own_parts(version, [*WAREHOUSE_TABLES, REJECTS_TABLE])
    now = _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="microseconds")
    row = [(version, now, parent, json.dumps(parts))]
    spark.createDataFrame(row, _LOG_SCHEMA).coalesce(1).write.mode("append").json(
        f"{root.rstrip('/')}/{VERSION_LOG}")


def _log(spark: SparkSession, root: str) -> list:
    try:
        log = spark.read.schema(_LOG_SCHEMA).json(f"{root.rstrip('/')}/{VERSION_LOG}")
        return log.collect()
    except AnalysisException:
        return []


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """All published versions, the current one last."""
    return [r["version"] for r in sorted(_log(spark, root), key=lambda r: r["published_at"])]


def version_parts(spark: SparkSession, root: str, version: str) -> dict[str, list[str]]:
    for r in _log(spark, root):
        if r["version"] == version:
            return json.loads(r["parts"]) if r["parts"] else own_parts(
                version, [*WAREHOUSE_TABLES, REJECTS_TABLE])
    return own_parts(version, [*WAREHOUSE_TABLES, REJECTS_TABLE])


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return versions[-1] if versions else None


def read_table(spark: SparkSession, root: str, version: str, table: str) -> DataFrame:
    return spark.read.schema(WAREHOUSE_TABLES[table]).parquet(table_path(root, version, table))


def read_version(spark: SparkSession, root: str, version: str | None = None) -> Warehouse:
    """The tables of ``version``, or of the newest published version."""
    version = version or current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published warehouse version under {root}")
    return read_parts(spark, root, version_parts(spark, root, version), version)


def read_parts(spark: SparkSession, root: str, parts: dict[str, list[str]],
               version: str | None = None) -> Warehouse:
    """The tables made of the given part folders (relative to ``root``)."""
    base = root.rstrip("/")
    tables = {name: spark.read.schema(schema).parquet(*[f"{base}/{p}" for p in parts[name]])
              for name, schema in WAREHOUSE_TABLES.items()}
    try:
        rejects = spark.read.schema(REJECTS).parquet(
            *[f"{base}/{p}" for p in parts.get(REJECTS_TABLE, [])])
    except AnalysisException:
        rejects = None
    return Warehouse(rechazos=rejects, version=version, parts=parts, **tables)


def empty_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The four warehouse tables with their declared schemas and no rows."""
    return {name: spark.createDataFrame([], schema) for name, schema in WAREHOUSE_TABLES.items()}


def write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                  rejects: DataFrame | None = None, parent: str | None = None) -> str:
    """Writes all given tables as one new version and publishes it."""
    version = new_version_id()
    for name, df in tables.items():
        write_table(df, root, version, name)
    names = list(tables)
    if rejects is not None:
        write_table(rejects, root, version, REJECTS_TABLE)
        names.append(REJECTS_TABLE)
    publish(spark, root, version, parent, own_parts(version, names))
    return version


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Publishes a version whose four tables are empty, with their declared schemas.

    The fact and the dimensions are emptied together, in one published version,
    so no reader ever sees a fact row pointing at a missing dimension row.
    """
    parent = current_version(spark, root)
    version = write_version(spark, root, empty_tables(spark), parent=parent)
    wh = read_version(spark, root, version)
    return table_counts(wh.tables())


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
