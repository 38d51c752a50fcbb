"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["purchases", "purchase_feed", "ip_ranges", "card_txns", "model_coefficients"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]

    def key(r):
        return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in r)
    return sorted(out, key=key)


def same_values(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_tables(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9) -> list[str]:
    """Up to 10 differences between two row sets compared as sorted multisets."""
    a, b = rows_of(spark_rows), rows_of(sql_rows)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(same_values(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra}\n      sql {rb}")
            if len(problems) >= 10:
                break
    return problems


def spark_records(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def sql_records(con, sql: str) -> list[tuple]:
    return [tuple(r) for r in con.execute(sql).fetchall()]
