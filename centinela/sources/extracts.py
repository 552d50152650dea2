"""Reading the ten raw extracts.

Columns always bind by header name with case ignored, never by position, and
are cast to the explicit source schema. A missing extract or column fails the
whole job and names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from centinela.schemas import SOURCES

# Text tokens that CSV extracts use for a missing value.
NULL_TOKENS = ("", "NA", "NaN", "null")


class MissingExtractError(RuntimeError):
    """An extract file or one of its required columns is absent."""


def bind_by_name(df: DataFrame, schema: T.StructType, source: str) -> DataFrame:
    """Select the schema's columns by case-insensitive name and cast them."""
    by_lower = {c.lower(): c for c in df.columns}
    picked: list[Column] = []
    for field in schema.fields:
        actual = by_lower.get(field.name.lower())
        if actual is None:
            raise MissingExtractError(f"extract '{source}' lacks column '{field.name}'")
        picked.append(F.col(f"`{actual}`").cast(field.dataType).alias(field.name))
    return df.select(*picked)


def source_path(source_dir: str, source: str, fmt: str = "parquet") -> str:
    stem = SOURCES[source][0]
    return f"{source_dir.rstrip('/')}/{stem}.{fmt}"


def read_extract(spark: SparkSession, source_dir: str, source: str,
                 fmt: str = "parquet") -> DataFrame:
    """One extract, typed by its source schema."""
    path = source_path(source_dir, source, fmt)
    schema = SOURCES[source][1]
    try:
        if fmt == "csv":
            return read_csv_by_name(spark, path, schema, source)
        raw = spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingExtractError(f"extract '{source}' is missing: {path}") from exc
        raise
    return bind_by_name(raw, schema, source)


def read_source_extracts(spark: SparkSession, source_dir: str,
                         fmt: str = "parquet") -> dict[str, DataFrame]:
    """All ten extracts under their source names; fails on the first missing one."""
    return {name: read_extract(spark, source_dir, name, fmt) for name in SOURCES}


def files_fingerprint(spark: SparkSession, source_dir: str) -> int:
    """A number that changes when any file of the ten extracts does (by name, size or time)."""
    try:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load([source_path(source_dir, name) for name in SOURCES]))
    except AnalysisException as exc:
        raise MissingExtractError(f"an extract is missing in {source_dir}: {exc}") from exc
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


def extract_row_counts(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per source: ``fuente`` and ``filas`` (rows read, repeats counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(
        F.lit(name).alias("fuente"), "filas") for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType,
                     source: str = "extract") -> DataFrame:
    """A header CSV read as text, bound by header name (any case), then typed.

    Empty fields and the tokens 'NA', 'NaN' and 'null' become NULL. A field
    that does not parse as its column's type fails the read naming the column.
    """
    raw = (spark.read
           .option("header", True)
           .option("inferSchema", False)
           .option("mode", "FAILFAST")
           .option("multiLine", True)  # quoted text may hold line breaks
           .option("quote", '"')
           .option("escape", '"')
           .csv(path))
    by_lower = {c.strip().lower(): c for c in raw.columns}
    cols: list[Column] = []
    for field in schema.fields:
        actual = by_lower.get(field.name.lower())
        if actual is None:
            raise MissingExtractError(f"extract '{source}' lacks column '{field.name}'")
        text = F.col(f"`{actual}`")
        text = F.when(text.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(text)
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
            continue
        parsed = text.try_cast(field.dataType)
        cols.append(
            F.when(text.isNotNull() & parsed.isNull(),
                   F.raise_error(F.concat(
                       F.lit(f"column '{field.name}' of '{source}' cannot parse value: "), text)))
            .otherwise(parsed).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


# Source header -> warehouse column name, matched with case ignored.
WAREHOUSE_NAMES = {
    "TransactionID": "transaction_id",
    "CustomerID": "customer_id",
    "MerchantID": "merchant_id",
    "Timestamp": "fecha_completa",
    "TransactionAmount": "monto",
    "AnomalyScore": "anomaly_score",
    "Category": "categoria",
    "FraudIndicator": "es_fraude",
    "Name": "nombre",
    "Age": "edad",
    "Address": "direccion",
    "AccountBalance": "saldo_cuenta",
    "LastLogin": "ultimo_login",
    "SuspiciousFlag": "es_sospechoso",
    "MerchantName": "nombre_comercio",
    "Location": "ubicacion",
}


def conform_source_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename source columns to warehouse names, case ignored; absent names are skipped.

    Values, rows and column order are unchanged; other columns keep their names.
    """
    lookup = {k.lower(): v for k, v in (mapping or WAREHOUSE_NAMES).items()}
    return df.select(*[
        F.col(f"`{c}`").alias(lookup.get(c.lower(), c)) for c in df.columns])
