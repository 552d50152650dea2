"""Integrity checks run on a load before it is published.

Each check returns its violations as a DataFrame; an empty result means the
rule holds. Aggregates are combined map-side before any shuffle, so a key held
by a large share of rows costs one partial row per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centinela.functions import expressions as X
from centinela.schemas import (FOREIGN_KEYS, NUMERIC_LIMITS, REQUIRED_COLUMNS, TEXT_LIMITS,
                               UNIQUE_COLUMNS)


class ValidationError(RuntimeError):
    """A load broke at least one integrity rule and was not published."""


def _union(parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        raise ValueError(f"nothing to check for {schema}")
    return reduce(DataFrame.unionByName, parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required column: ``tabla, columna, nulos`` (zero counts included)."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        df = tables[table]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("columna"), F.col(c).cast("long").alias("nulos"))
            for c in cols])).alias("s"))
        parts.append(stacked.select(F.lit(table).alias("tabla"), "s.columna", "s.nulos"))
    return _union(parts, "not_null")


def _in_blocks(rows: DataFrame, value: Column, step: int) -> DataFrame:
    """Adds ``_block`` and ``_rest``, which name a block of 64 values ``step`` apart, and the value's ``_bit``."""
    place = F.floor(value / F.lit(step)) if step > 1 else value
    return rows.withColumns({"_rest": F.pmod(value, F.lit(step)), "_place": place}).withColumns({
        "_block": F.shiftright("_place", 6),
        "_bit": F.expr("shiftleft(1L, CAST(_place & 63 AS INT))")}).drop("_place")


def _step(column: str) -> int:
    """Keys that lie side by side form a block; of timestamps, those of one time of day."""
    return X.MICROS_PER_DAY if column in ("tiempo_key", "fecha_completa") else 1


def _near_repeats(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose long or timestamp ``key`` lies in a block of 64 values that holds some value twice.

    A block keeps its row count and one bit per value seen, so unique keys cost about a bit each
    when they are combined, not a row. Runs one action.
    """
    value = X.time_key(key) if key == "fecha_completa" else F.col(key)
    blocks = _in_blocks(rows, value, _step(key))
    full = blocks.groupBy("_block", "_rest").agg(
        F.count(F.lit(1)).alias("_n"), F.bit_or("_bit").alias("_seen")).where(
        F.bit_count("_seen") < F.col("_n")).select("_block", "_rest")
    if full.isEmpty():
        return rows.where(F.lit(False))
    return blocks.join(full, ["_block", "_rest"], "left_semi")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values of unique columns that occur more than once: ``tabla, columna, valor, veces``."""
    parts = []
    for table, cols in UNIQUE_COLUMNS.items():
        for c in cols:
            rows = tables[table].select(c).where(F.col(c).isNotNull())
            if table in ("fact_transacciones", "dim_tiempo"):  # by far the largest tables
                rows = _near_repeats(rows, c)
            dup = (rows.groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("veces"))
                   .where(F.col("veces") > 1))
            parts.append(dup.select(F.lit(table).alias("tabla"), F.lit(c).alias("columna"),
                                    F.col("_v").cast("string").alias("valor"), "veces"))
    return _union(parts, "unique")


def _near_missing(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame | None:
    """``valor`` and ``_known`` of the keys of both tables in blocks where ``fact`` has one that ``dim`` lacks.

    A block keeps one bit for each of 64 keys and table: neighbouring keys, or for time keys those of the
    same time of day. None if no block lacks a key. Runs one action.
    """
    valor = F.col(key).cast("long").alias("valor")
    both = fact.select(valor, F.lit(False).alias("_known")).unionByName(
        dim.select(valor, F.lit(True).alias("_known"))).where(F.col("valor").isNotNull())
    blocks = _in_blocks(both, F.col("valor"), _step(key))
    used, there = F.col("_used"), F.col("_there")
    short = blocks.groupBy("_block", "_rest").agg(
        F.bit_or("_bit").alias("_used"),
        F.coalesce(F.bit_or(F.when(F.col("_known"), F.col("_bit"))), F.lit(0)).alias("_there")).where(
        used != there).select("_block", "_rest")
    if short.isEmpty():
        return None
    return blocks.join(short, ["_block", "_rest"], "left_semi").select("valor", "_known")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Fact key values with no dimension row: ``columna, valor, filas``.

    The keys of both tables are counted together, so no dimension is ever gathered in one place.
    """
    fact = tables["fact_transacciones"]
    parts = [fact.sparkSession.createDataFrame([], "columna string, valor long, filas long")]
    for key, dim in FOREIGN_KEYS:
        both = _near_missing(fact, tables[dim], key)
        if both is not None:
            missing = both.groupBy("valor").agg(F.count(F.lit(1)).alias("filas"),
                                                F.max("_known").alias("_known")).where(~F.col("_known"))
            parts.append(missing.select(F.lit(key).alias("columna"), "valor", "filas"))
    return _union(parts, "foreign_keys")


def check_bounds(tables: dict[str, DataFrame]) -> DataFrame:
    """Values too long or too large for the declared sizes: ``tabla, columna, valor, motivo``.

    Reads each table once, before rounding: a number violates its limit when its
    magnitude after rounding to the column's scale reaches the limit.
    """
    broken: dict[str, list[Column]] = {}
    any_broken: dict[str, Column] = {}

    def rule(table: str, column: str, too_big: Column, reason: str) -> None:
        any_broken[table] = any_broken.get(table, F.lit(False)) | too_big
        broken.setdefault(table, []).append(F.when(too_big, F.struct(
            F.lit(column).alias("columna"), F.col(column).cast("string").alias("valor"),
            F.lit(reason).alias("motivo"))))

    present = {(t, c) for t, df in tables.items() for c in df.columns}
    for (table, column), limit in TEXT_LIMITS.items():
        if (table, column) in present:
            rule(table, column, F.char_length(F.col(column).cast("string")) > limit, "longitud")
    for (table, column), (scale, limit) in NUMERIC_LIMITS.items():
        if (table, column) in present:
            value = F.col(column)
            if not isinstance(tables[table].schema[column].dataType, T.DoubleType):
                value = value.cast(T.DecimalType(38, 10))
            size = F.abs(value.cast("double"))  # rounding is slow, so only values near the limit are rounded
            too_big = (size >= float(limit - 1)) & ~F.isnan(size) & (
                F.abs(F.round(value, scale).cast("double")) >= float(limit))
            rule(table, column, too_big, "desborde")
    return _union([
        tables[table].where(any_broken[table])
        .select(F.explode(F.array_compact(F.array(*rules))).alias("b"))
        .select(F.lit(table).alias("tabla"), "b.columna", "b.valor", "b.motivo")
        for table, rules in broken.items()], "bounds")


CHECKS = {
    "not_null": lambda tables: check_not_null(tables).where(F.col("nulos") > 0),
    "unique": check_unique,
    "foreign_keys": check_foreign_keys,
    "bounds": check_bounds,
}


def validation_summary(tables: dict[str, DataFrame],
                       checks: tuple[str, ...] = tuple(CHECKS)) -> DataFrame:
    """One row per check: ``chequeo, violaciones``.

    For ``not_null`` only columns with nulls count as violations.
    """
    parts = [CHECKS[name](tables).agg(F.count(F.lit(1)).alias("violaciones")).select(
        F.lit(name).alias("chequeo"), "violaciones") for name in checks]
    return reduce(DataFrame.unionByName, parts)


def assert_valid(summary: DataFrame) -> dict[str, int]:
    """Raises ``ValidationError`` naming every failing check; returns the counts."""
    counts = {r["chequeo"]: int(r["violaciones"]) for r in summary.collect()}
    failing = sorted(k for k, v in counts.items() if v > 0)
    if failing:
        raise ValidationError(f"load rejected, failing checks: {', '.join(failing)} ({counts})")
    return counts
