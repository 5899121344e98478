"""Helpers that run reference SQL on DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), f"{x:.3f}" if isinstance(x, float) else str(x)) for x in r)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (int, float)) and not isinstance(y, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def compare(spark_cols, spark_rows, ref_cols, ref_rows) -> str | None:
    """None when equal as multisets (floats to a relative 1e-9), else a short description."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {list(spark_cols)} vs {list(ref_cols)}"
    a, b = normalise(spark_rows), normalise(ref_rows)
    if len(a) == len(b) and all(len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)) for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return f"rows differ: spark {len(a)} vs reference {len(b)}; spark only {only_a}; reference only {only_b}"
