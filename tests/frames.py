"""Comparison of a Spark result with an expected pandas frame, column by column."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is None:
            v = v.tz_localize("UTC")
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def records(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for row in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in row))
    return rows


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None, tol: float = 1e-9, limit: int = 5):
    """Return a list of human-readable differences between two multisets of rows (empty when equal)."""
    columns = columns or list(expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}"]
    a = sorted(records(actual, columns), key=repr)
    b = sorted(records(expected, columns), key=repr)
    if len(a) != len(b):
        sa, sb = set(map(repr, a)), set(map(repr, b))
        return [f"row count {len(a)} != {len(b)}", f"only actual: {sorted(sa - sb)[:limit]}", f"only expected: {sorted(sb - sa)[:limit]}"]
    out = []
    for x, y in zip(a, b):
        if not _same(x, y, tol):
            out.append(f"{x} != {y}")
            if len(out) >= limit:
                break
    return out


LANDED_TABLES = ("station_messages", "status_snapshots", "info_snapshots", "legacy_average_lines", "accident_reports")


def duck(folder: str):
    """A DuckDB connection with the landed tables of a folder as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con
