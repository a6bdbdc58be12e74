"""Comparison helpers: Spark results against DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    return v


def rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is not None, str(type(x).__name__) if x is None else "", x if not isinstance(x, float) else round(x, 6)) for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False,
              rel: float = 1e-9) -> str | None:
    """None when equal as bags (or lists), else a description of a difference."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=lambda r: tuple(("" if x is None else str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r))
        expected = sorted(expected, key=lambda r: tuple(("" if x is None else str(round(x, 6)) if isinstance(x, float) else str(x)) for x in r))
    for a, e in zip(actual, expected):
        if len(a) != len(e):
            return f"width {len(a)} != {len(e)}"
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if not (x is None and y is None):
                        return f"{a} != {e}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6):
                    return f"{a} != {e}"
            elif x != y:
                return f"{a} != {e}"
    return None
