"""Comparison helpers: Spark results against DuckDB statements or pandas brute force."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

FEED_TABLES = ["service_requests", "taxi_lines", "bike_trips", "collisions", "crime_complaints",
               "property_assessments", "weather_readings", "census_income"]


def duckdb_over(folder: str):
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (pd.Timestamp,)):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v)
                         for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Same rows (order ignored), matched on ``key``; doubles compared with a tolerance."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    a = {tuple(r[: len(key)]): r for r in rows_of(actual, key + [c for c in cols if c not in key])}
    e = {tuple(r[: len(key)]): r for r in rows_of(expected, key + [c for c in cols if c not in key])}
    assert len(a) == len(actual), "key not unique in actual"
    assert len(e) == len(expected), "key not unique in expected"
    missing = set(e) - set(a)
    extra = set(a) - set(e)
    assert not missing and not extra, (sorted(missing, key=str)[:5], sorted(extra, key=str)[:5])
    bad = []
    for k, er in e.items():
        ar = a[k]
        for x, y in zip(ar, er):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
            else:
                ok = x == y
            if not ok:
                bad.append((k, ar, er))
                break
    assert not bad, bad[:3]


def assert_same_multiset(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same rows with the same multiplicities, in any order (for tables without a key)."""
    cols = list(expected.columns)
    assert list(actual.columns) == cols, (list(actual.columns), cols)
    assert len(actual) == len(expected)

    def canon(row):
        return tuple(round(v, 9) if isinstance(v, float) else v for v in row)

    a = sorted(map(canon, rows_of(actual, cols)), key=repr)
    e = sorted(map(canon, rows_of(expected, cols)), key=repr)
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, bad[:3]
