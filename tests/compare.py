"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("order_lines", "report_requests", "sentiment_lexicon")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return float(v) if places is None else round(float(v), places)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, places: int = 6):
    """Rows with plain values, sorted by their values rounded to ``places``."""
    pairs = [(tuple(_norm(v, places) for v in r), tuple(_norm(v, None) for v in r)) for r in rows]
    return [raw for _, raw in sorted(pairs, key=lambda p: _key(p[0]))]


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    res = con.sql(sql)
    return res.columns, [tuple(r) for r in res.fetchall()]


def diff(a, b, places: int = 6, rel: float = 1e-9):
    """Return a short description of the first difference, or None."""
    na, nb = normalize(a, places), normalize(b, places)
    if len(na) != len(nb):
        return f"row counts differ: {len(na)} vs {len(nb)}"
    for x, y in zip(na, nb):
        if len(x) != len(y):
            return f"width differs: {x} vs {y}"
        for u, v in zip(x, y):
            if u == v:
                continue
            if isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=rel, abs_tol=10 ** -places):
                continue
            return f"row differs:\n  spark {x}\n  duck  {y}"
    return None
