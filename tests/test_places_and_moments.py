"""As-of joins, nearest places and the bike network against plain loops over made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest

from citygrid.operators.asof import join_last_reading
from citygrid.operators.nearest import EARTH_METRES, nearest_place
from citygrid.plans import bike_network, collision_weather, station_area


def test_last_reading_equals_a_plain_search(spark):
    rng = np.random.default_rng(1)
    readings = {(k, int(t)) for k, t in zip(rng.choice(["a", "b", ""], 80), rng.integers(-50, 900, 80))}
    events = [(i, str(k) or None, int(t) if t < 1000 else None) for i, (k, t) in
              enumerate(zip(rng.choice(["a", "b", "", "c"], 300), rng.integers(-60, 1100, 300)))]
    got = join_last_reading(spark.createDataFrame(events, "id int, k string, at long"),
                            spark.createDataFrame([(k or None, t, t * 2) for k, t in readings], "k string, at long, v long"), "k", "at", 40)
    for row in got.collect():
        fits = [t for k, t in readings if (k or None) == row.k and row.at is not None and 0 <= row.at - t <= 40]
        assert (row.reading and (row.reading["at"], row.reading.v)) == ((max(fits), max(fits) * 2) if fits else None)
    assert got.count() == len(events)


def test_weather_of_collisions(spark):
    crashes = [(1, "01/02/2015", "0:10", "10001", "2", 1), (1, "01/02/2015", "1:10", "10001", "3", 2), (2, "01/02/2015", "1:10", "x", "", 1),
               (3, "01/02/2015", "25:00", "10001", None, 1), (4, "01/02/2015", "9:00", None, "1", 1), (5, "01/03/2015", "1:00", None, "1", 1),
               (5, "01/03/2015", "2:00", None, "1", 1)]
    readings = [("20150102", "51", "5", "", "40", "T", "S1"), ("20150102", "51", "7", "9", "42", "1", "S1"), ("20150102", "101", "1", "2", "3", "4", "S2"),
                ("20150102", "2400", "1", "1", "1", "1", "S1"), ("20150102", "559", "8", "8", "8", "8", "S2")]
    got = collision_weather.collision_weather(
        spark.createDataFrame(crashes, "collision_id long, crash_date string, crash_time string, zip_code string, persons_injured string, ingested_at int"),
        spark.createDataFrame(readings, "obs_date string, obs_time string, wind_speed string, visibility string, temperature string, "
                                        "precipitation string, station_id string"),
        spark.createDataFrame([("10001", "S1")], "zip string, station_id string"))
    day = dt.datetime(2015, 1, 2)
    assert {tuple(r) for r in got.collect()} == {
        (1, day.replace(hour=1, minute=10), 3.0, "S1", 19, 6.0, 9.0, 41.0, 1.0), (2, day.replace(hour=1, minute=10), None, None, 9, 1.0, 2.0, 3.0, 4.0),
        (3, None, None, "S1", None, None, None, None, None), (4, day.replace(hour=9), 1.0, None, None, None, None, None, None)}


def metres(a, b):
    (p, x), (q, y) = (map(math.radians, side) for side in (a, b))
    half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * EARTH_METRES * math.asin(math.sqrt(min(1, half)))


@pytest.mark.parametrize("centre, spread, radius", [((40.7, -74), 0.02, 500), ((0, 180), 0.5, 20_000), ((89.9, 10), 0.2, 9_000),
                                                    ((-60, 0), 30, 2_000_000)])
def test_nearest_place_equals_a_plain_search(spark, centre, spread, radius):
    rng = np.random.default_rng(4)

    def spots(n):
        lat, lon = (c + rng.uniform(-spread, spread, n) for c in centre)
        return list(zip(np.clip(lat, -90, 90).tolist(), ((lon + 180) % 360 - 180).tolist()))

    places, points = spots(40), spots(200)
    places += places[:1]
    got = nearest_place(spark.createDataFrame(points, "latitude double, longitude double"),
                        spark.createDataFrame([(f"p{i:02}", *p) for i, p in enumerate(places)], "id string, latitude double, longitude double"), "id", radius)
    expected = {}
    for point in points:
        near = [(metres(point, p), f"p{i:02}") for i, p in enumerate(places)]
        near = [n for n in near if n[0] <= radius]
        if near:
            expected[point] = min(name for d, name in near if d <= min(near)[0] + 0.001)
    assert {(r.latitude, r.longitude): r.id for r in got.collect()} == expected and expected


def test_station_panel(spark):
    trips = spark.createDataFrame([("A", 40.0, -74.0, "B"), ("A", 40.0, -74.0, None), ("B", 40.01, -74.0, "A"), ("C", None, 0.0, "A")],
                                  "start_station_id string, start_station_latitude double, start_station_longitude double, end_station_id string")
    spots = spark.createDataFrame([(40.001, -74.0), (40.001, -74.0), (40.0095, -74.0), (41.0, -74.0), (None, 1.0), (float("nan"), 1.0)],
                                  "latitude double, longitude double")
    got = station_area.station_area_panel(trips, {"requests": spots, "crimes": spots.limit(0)})
    assert {(r.station_id, r.trips_started, r.trips_ended, r.requests, r.crimes) for r in got.collect()} == {("A", 2, 2, 2, 0), ("B", 1, 1, 1, 0)}


TRIP = "bike_id string, start_time string, stop_time string, start_station_id string, end_station_id string"


def test_relocations(spark):
    rows = [("x", "1/5/2015 8:00", "1/5/2015 8:30", "A", "B"), ("x", "1/5/2015 8:00", "1/5/2015 8:30", "A", "B"),
            ("x", "2015-01-05 09:00:30.25", "2015-01-05 09:10:00", "C", "D"), ("x", "1/9/2015 07:00:00", "1/9/2015 07:05:00", "E", "nan"),
            ("x", "2015-01-10 07:00:00", "2015-01-10 07:05:00", "F", "G"), ("x", "bad", "2015-01-10 08:05:00", "Q", "Q"),
            ("y", "2015-01-10 07:00:00", "2015-01-10 07:05:00", "A", "A"), ("y", "2015-01-10 07:01:00", "2015-01-10 07:09:00", "B", "B")]
    got = {(r.bike_id, r.from_station, r.to_station, round(r.minutes, 3)) for r in bike_network.relocations(spark.createDataFrame(rows, TRIP)).collect()}
    parked = (dt.datetime(2015, 1, 9, 7) - dt.datetime(2015, 1, 5, 9, 10)).total_seconds() / 60
    assert got == {("x", "B", "C", 30.5), ("x", "D", "E", parked), ("y", "A", "B", -4.0)}


def plain_relocations(rows):
    trips = {}
    for bike, start, stop, a, b in set(rows):
        if bike is not None and start and stop:
            trips.setdefault(bike, []).append((start, stop, a or "", b or ""))
    pairs = [(bike, p, q) for bike, all_trips in trips.items() for p, q in zip(sorted(all_trips), sorted(all_trips)[1:])]
    return sorted((bike, p[3], p[1], q[2], q[0]) for bike, p, q in pairs if p[3] and q[2] and p[3] != q[2])


def test_relocations_equal_a_plain_search(spark):
    # Made-up trips at few times and stations, so that many are repeated, tie or lack a bike or station.
    rng = np.random.default_rng(8)
    pick = lambda values: [values[i] for i in rng.integers(0, len(values), 600)]
    times = [f"2015-01-0{day} 0{hour}:00:00" for day in (1, 2, 5) for hour in range(4)]
    rows = list(zip(pick(["x", "x", "x", "y", "", None]), pick([*times, None]), pick([*times, ""]), pick(["A", "B", None]), pick(["A", "B", None])))
    got = bike_network.relocations(spark.createDataFrame(rows + rows[:200], TRIP)).collect()
    assert sorted((r.bike_id, r.from_station, str(r.parked_at), r.to_station, str(r.taken_at)) for r in got) == plain_relocations(rows)


def test_relocations_shuffle_each_trip_once(spark):
    rows = [("x", "2015-01-05 08:00:00", "2015-01-05 08:30:00", "A", "B"), ("x", "2015-01-06 08:00:00", "2015-01-06 08:30:00", "A", "B")]
    found = bike_network.relocations(spark.createDataFrame(rows, TRIP))
    assert found.count() == len(found.collect()) == 1
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # One exchange deals out the trips, its second reader shares it, and one brings the days together.
    assert len(re.findall(r"[-:] Exchange", plan)) == 2 and "ReusedExchange" in plan and "Join" not in plan


def test_centrality_solves_its_equation(spark):
    rng = np.random.default_rng(6)
    trips = [("b", "", "", f"s{a}", f"s{b}") for a, b in zip(rng.integers(0, 9, 60), rng.integers(0, 12, 60))] + [("b", "", "", "nan", "s1")]
    got = {r.station_id: r for r in bike_network.station_rank(spark.createDataFrame(trips, TRIP)).collect()}
    names = sorted({s for t in trips[:-1] for s in t[3:]})
    counts = np.zeros((len(names), len(names)))
    for *_, a, b in trips[:-1]:
        counts[names.index(a), names.index(b)] += 1
    started = counts.sum(1, keepdims=True)
    passes = np.where(started > 0, counts / np.maximum(started, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * passes.T, np.full(len(names), 0.15 / len(names)))
    np.testing.assert_allclose([got[n].centrality for n in names], exact, rtol=1e-6)
    assert [got[n].trips_started for n in names] == started[:, 0].tolist() and [got[n].trips_ended for n in names] == counts.sum(0).tolist()
    assert bike_network.station_rank(spark.createDataFrame([], TRIP)).count() == 0
