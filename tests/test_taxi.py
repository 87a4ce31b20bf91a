"""Taxi lines against a plain-Python brute force built with the csv module."""

from __future__ import annotations

import csv
import math
import os
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest

from citygrid.functions.csvline import csv_fields
from citygrid.plans import taxi


def _read_lines(folder):
    return pd.read_parquet(os.path.join(folder, "taxi_lines.parquet"))


def _number(text):
    try:
        v = float(text.strip())
    except ValueError:
        return None
    return None if math.isnan(v) else v


def _ts(text):
    try:
        if len(text) != 19:
            return None
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def brute_force(lines: pd.DataFrame):
    first = lines.sort_values("line_no").groupby("source_file")["line"].first().to_dict()
    trips, invalid, data = [], [], []
    for f, no, line in lines[["source_file", "line_no", "line"]].itertuples(index=False):
        if line == "" or line == first[f]:
            continue
        data.append((f, no))
        fields = next(csv.reader([line]))
        if len(fields) < 16:
            invalid.append((f, no, "short"))
            continue
        p, d = _ts(fields[1]), _ts(fields[2])
        if p is None or d is None:
            invalid.append((f, no, "bad_time"))
            continue
        fare, tip = (fields[10], fields[13]) if len(fields) == 17 else (fields[12], fields[15])
        minutes = ((d.replace(second=0) - p.replace(second=0)).total_seconds()) / 60
        trips.append(dict(source_file=f, line_no=no, day=p.date(), hour=p.hour, trip_time=minutes,
                          passengers=_number(fields[3]), distance=_number(fields[4]),
                          fare=_number(fare), tip=_number(tip)))
    return trips, invalid, data


@pytest.fixture(scope="module")
def taxi_case(odd):
    lines = _read_lines(odd)
    return lines, brute_force(lines)


def test_fields_match_csv_reader(spark, odd):
    lines = _read_lines(odd)
    got = {(r.source_file, r.line_no): list(r.fields)
           for r in taxi.run_line_fields(spark, odd).collect()}
    expected = {(f, n): next(csv.reader([line]))
                for f, n, line in lines[["source_file", "line_no", "line"]].itertuples(index=False)
                if line != ""}
    assert got == expected


def test_odd_quoting(spark):
    # Lines made up for the test: quoted commas, doubled quotes, empty and comma-only lines.
    samples = ['a,"b,c",d', '"x""y",z', ',,', '"",a', 'plain', 'a,,"",b']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [list(r.f) for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got == [next(csv.reader([s])) for s in samples]


def test_data_lines_and_quarantine_partition(spark, odd, taxi_case):
    _, (trips, invalid, data) = taxi_case
    data_keys = {(r.source_file, r.line_no) for r in taxi.run_data_lines(spark, odd).collect()}
    assert data_keys == set(data)
    bad = {(r.source_file, r.line_no, r.reason) for r in taxi.run_invalid_lines(spark, odd).collect()}
    assert bad == set(invalid)
    good = {(r.source_file, r.line_no) for r in taxi.run_trips(spark, odd).collect()}
    assert good == {(t["source_file"], t["line_no"]) for t in trips}
    assert not good & {(f, n) for f, n, _ in bad}


def test_hourly_matches_brute_force(spark, odd, taxi_case):
    _, (trips, _, _) = taxi_case
    groups = defaultdict(list)
    for t in trips:
        groups[(t["day"], t["hour"])].append(t)
    got = {(r.day, r.hour): r for r in taxi.run_hourly(spark, odd).collect()}
    assert set(got) == set(groups)
    for key, ts in groups.items():
        row = got[key]
        for col, src in [("trip_time", "trip_time"), ("pass", "passengers"), ("dis", "distance"),
                         ("fare", "fare"), ("tip", "tip")]:
            vals = [t[src] for t in ts if t[src] is not None]
            mean_name = "mean_dic" if col == "dis" else f"mean_{col}"
            if not vals:
                assert row[f"sum_{col}"] is None and row[mean_name] is None
                continue
            assert math.isclose(row[f"sum_{col}"], sum(vals), rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(row[mean_name], sum(vals) / len(vals), rel_tol=1e-9, abs_tol=1e-9)


def test_trip_minutes_drop_seconds_and_cross_midnight(spark):
    # Two made-up 17-field lines: seconds dropped (12 minutes) and a trip over midnight (20).
    header = ",".join(f"h{i}" for i in range(17))
    body = ["1,2015-01-02 23:00:50,2015-01-02 23:12:10,1,2.0" + ",x" * 12,
            "1,2015-01-02 23:50:00,2015-01-03 00:10:00,3,4.0" + ",x" * 12]
    rows = [("f.csv", 1, header)] + [("f.csv", i + 2, b) for i, b in enumerate(body)]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    got = sorted(r.trip_time for r in taxi.trips(lines).collect())
    assert got == [12.0, 20.0]
