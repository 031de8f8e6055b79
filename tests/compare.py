"""Compare a Spark result with a DuckDB result of reference SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["flights", "pagecount_lines", "book_lines", "people", "calling_codes", "points", "time_texts"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def sort_key(row):
    return tuple((0, "") if x is None else (1, repr(x)) for x in row)


def mismatches(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-6) -> str | None:
    """None when both multisets of rows agree (floats to ~1e-6 relative), else a short description."""
    if len(spark_rows) != len(duck_rows):
        return f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = sorted(spark_rows, key=sort_key)
    b = sorted(duck_rows, key=sort_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"width {len(x)} != {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
