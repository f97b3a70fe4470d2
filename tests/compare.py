"""Helpers to compare a Spark result with a DuckDB reference result as row multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "raw_orders", "raw_customers", "raw_products", "raw_weather_forecast", "raw_transit_lines",
    "raw_transit_departures", "storage_listing", "api_registry", "api_responses", "load_audit",
    "stored_files",
)


def duckdb_result(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, dict):
        return ("map", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and all(isinstance(i, tuple) and len(i) == 2 for i in items):
            return ("map", tuple(sorted((str(k), _norm(x)) for k, x in items)))
        return tuple(_norm(i) for i in items)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _equal(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_df, root: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    """The Spark result holds the same rows as the SQL (floats to 1e-9 relative)."""
    cols, rows = duckdb_result(root, sql)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    names = [cols[i] for i in keep]
    missing = [c for c in names if c not in spark_df.columns]
    assert not missing, f"columns missing from the Spark result: {missing}"
    expected = sorted((tuple(_norm(r[i]) for i in keep) for r in rows), key=_sort_key)
    actual = sorted(spark_rows(spark_df, names), key=_sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows from Spark, {len(expected)} expected"
    for a, e in zip(actual, expected):
        assert _equal(a, e), f"row differs:\n spark  {a}\n duckdb {e}"
