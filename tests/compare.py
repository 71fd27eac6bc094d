"""Helpers to compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("landing_files", "report_lines", "app_users", "events")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_to_pandas(sdf) -> pd.DataFrame:
    rows = [r.asDict(recursive=True) for r in sdf.collect()]
    return pd.DataFrame(rows, columns=sdf.columns)


def diff(spark_df, duck_df: pd.DataFrame, float_tol: float = 1e-6) -> str | None:
    """None when equal as multisets of rows; otherwise a short description."""
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return f"columns missing in SQL result: {missing}"
    a = normalized_rows(spark_to_pandas(spark_df), cols)
    b = normalized_rows(duck_df, cols)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            if all(_close(u, v, float_tol) for u, v in zip(x, y)):
                continue
            return f"first differing row: spark {x} vs sql {y}"
    return None


def _close(u, v, tol):
    if isinstance(u, float) and isinstance(v, float):
        return abs(u - v) <= tol * max(1.0, abs(u), abs(v))
    if isinstance(u, (int, float)) and isinstance(v, (int, float)):
        return abs(u - v) <= tol * max(1.0, abs(u), abs(v))
    return u == v
