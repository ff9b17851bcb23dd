"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("health_records", "risk_scores", "model_terms", "int8_artifacts", "intake_forms", "uploads", "upload_rows")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, places: int = 3, tol: float = 1e-9):
    """Assert same columns and the same multiset of rows (doubles within ``tol``)."""
    con = duck(data_dir)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    drows = res.fetchall()
    assert list(spark_df.columns) == dcols, (spark_df.columns, dcols)
    srows = [tuple(_norm(v, 15) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v, 15) for v in r) for r in drows]
    assert len(srows) == len(drows), (len(srows), len(drows))
    rkey = lambda r: _key(tuple(_norm(v, places) for v in r))
    s_sorted = sorted(srows, key=rkey)
    d_sorted = sorted(drows, key=rkey)
    for a, b in zip(s_sorted, d_sorted):
        assert _close(a, b, tol), (a, b)
