"""Approximate counts, the validation report, latest-version tables and the daily panel, against
pandas brute force over the test tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from citygrid.plans import collisions, quality, requests


def test_approx_counts_within_bounds(spark, sf001):
    exact = {(r.day, r.zip): r for r in requests.run_daily_zip(spark, sf001).collect()}
    approx = {(r.day, r.zip): r for r in requests.run_daily_zip_approx(spark, sf001).collect()}
    assert set(exact) == set(approx)
    total = strict = 0
    for key, e in exact.items():
        a = approx[key]
        for name in requests.FEATURES:
            if name in requests.BOROUGH_FEATURES:
                assert a[name] == e[name]
                continue
            assert a[name] >= 1
            diff = abs(a[name] - e[name])
            assert diff <= max(0.15 * e[name], 2)
            total += 1
            strict += diff <= max(0.05 * e[name], 1)
    assert strict >= 0.99 * total


def _pandas_report(folder):
    def read(t):
        return pd.read_parquet(os.path.join(folder, f"{t}.parquet"))

    def repeated(df):
        return len(df) - len(df.astype(str).drop_duplicates())

    out = {}
    sr = read("service_requests")
    day = pd.to_datetime(sr.created_date.str[:10], format="%m/%d/%Y", errors="coerce")
    z = sr.incident_zip
    zip_missing = z.isna() | (z.fillna("").str.strip() == "") | z.isin(["nan", "N/A"])
    out["requests"] = (len(sr), 0, 0, int(day.isna().sum()), int(zip_missing.sum()), repeated(sr))
    col = read("collisions")
    cday = pd.to_datetime(col.crash_date, format="%m/%d/%Y", errors="coerce")
    czip = col.zip_code.isna() | (col.zip_code.fillna("").str.strip() == "")
    out["collisions"] = (len(col), 0, 0, int(cday.isna().sum()), int(czip.sum()), repeated(col))
    pr = read("property_assessments")
    out["property"] = (len(pr), 0, 0, None, int((pr.postcode.isna() | (pr.postcode == "")).sum()), repeated(pr))
    cr = read("crime_complaints")
    crday = pd.to_datetime(cr.cmplnt_fr_dt, format="%m/%d/%Y", errors="coerce")
    out["crime"] = (len(cr), 0, 0, int(crday.isna().sum()), None, repeated(cr))
    return out


def test_quality_report_matches_pandas(spark, odd):
    got = {r.feed: r for r in quality.report(spark, odd).collect()}
    assert set(got) == {"requests", "taxi", "bike", "collisions", "crime", "property", "weather"}
    for feed, expected in _pandas_report(odd).items():
        r = got[feed]
        assert (r.rows_in, r.skipped, r.invalid, r.unknown_day, r.unknown_zip, r.repeated) == expected, feed
    taxi = got["taxi"]
    lines = pd.read_parquet(os.path.join(odd, "taxi_lines.parquet"))
    assert taxi.rows_in == len(lines) and taxi.unknown_day == 0 and taxi.unknown_zip is None


def test_collisions_upsert_matches_pandas(spark, odd):
    clean = collisions.run_clean(spark, odd).toPandas()
    versions = clean.astype(str).drop_duplicates()
    got = {r.collision_id: r for r in collisions.run_upsert(spark, odd).collect()}
    expected_ids = set()
    for cid, group in versions.groupby("collision_id"):
        top = group[group.ingested_at == group.ingested_at.max()]
        if len(top) == 1:
            expected_ids.add(int(cid))
            r = got[int(cid)]
            assert r.versions == len(group)
            assert str(r.ingested_at) == top.ingested_at.iloc[0]
    assert set(got) == expected_ids
