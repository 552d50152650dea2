"""Comparing a Spark result with a DuckDB result as rows (multisets or ordered lists)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from centinela.schemas import SOURCES


def duckdb_over(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for stem, _schema in SOURCES.values():
        con.execute(f"CREATE VIEW {stem} AS SELECT * FROM read_parquet('{source_dir}/{stem}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6f}")
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare_rows(spark_rows, duck_rows, ordered=False, tol=1e-9):
    """Returns a list of differences (empty when the results agree)."""
    s = [tuple(_norm(v) for v in r) for r in spark_rows]
    d = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(s) != len(d):
        return [f"row counts differ: spark {len(s)} vs duckdb {len(d)}"]
    if not ordered:
        s.sort(key=_key)
        d.sort(key=_key)
    diffs = []
    for i, (a, b) in enumerate(zip(s, d)):
        if len(a) != len(b) or not all(_close(x, y, tol) for x, y in zip(a, b)):
            diffs.append(f"row {i}: spark {a} vs duckdb {b}")
            if len(diffs) > 5:
                break
    return diffs
