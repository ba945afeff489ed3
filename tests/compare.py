"""Helpers that compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the tables of a folder registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s)
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.map(lambda v: None if pd.isna(v) else v.isoformat())
        elif s.dtype == object and s.map(lambda v: hasattr(v, "isoformat")).any():
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else pd.Timestamp(v).isoformat())
        else:
            out[c] = s
    return out


def _same(a, b, rel: float, abs_: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NA
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NA
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None,
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert that two frames hold the same rows (as a multiset), comparing
    numbers with a tolerance. Columns must match by name and order."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    a = _normalise(actual)
    e = _normalise(expected)
    order = keys or list(a.columns)
    a = a.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    bad = []
    for i in range(len(a)):
        for c in a.columns:
            if not _same(a.at[i, c], e.at[i, c], rel, abs_):
                bad.append((i, c, a.at[i, c], e.at[i, c]))
                if len(bad) > 10:
                    break
        if len(bad) > 10:
            break
    assert not bad, f"mismatches (row, column, actual, expected): {bad}"
