"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6g}"))
        elif isinstance(v, (dt.date, dt.datetime)):
            key.append((1, v.isoformat()))
        else:
            key.append((1, repr(v)))
    return key


def _same(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare_rows(spark_rows, oracle_rows, rel: float = 1e-9) -> list[str]:
    """Order-insensitive comparison; returns a list of differences (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in oracle_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_same(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark={a} oracle={b}")
            if len(problems) > 5:
                break
    return problems
