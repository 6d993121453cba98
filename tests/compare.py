"""Order-independent comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (2, str(v)) for v in row)


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    return a == b


def compare(left, right, rtol=1e-6, atol=1e-6, limit=5):
    """Return a list of differences (empty when the multisets agree)."""
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} vs {len(right)}")
    a, b = sorted(left, key=_key), sorted(right, key=_key)
    for x, y in zip(a, b):
        if not _close(x, y, rtol, atol):
            problems.append(f"{x} != {y}")
            if len(problems) >= limit:
                break
    return problems


def spark_rows(df):
    cols = df.columns
    return rows_of([r.asDict() for r in df.collect()], cols), cols


def duckdb_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    records = [dict(zip(names, r)) for r in data]
    return rows_of(records, columns)
