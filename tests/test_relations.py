"""Cross-feed reports against pandas over the daily panel, and panels against counts of their feeds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from citygrid.plans import collisions, exports, hourly_panel, taxi, zip_demand
from citygrid.sources.tables import read_raw


@pytest.fixture(scope="module")
def days() -> pd.DataFrame:
    """Made-up features of two feeds: bike_x follows taxi_x by two days; some days are missing."""
    rng = np.random.default_rng(3)
    day = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    x = rng.normal(size=400)
    season = np.array([d.month * 10.0 + d.weekday() for d in day])
    frame = pd.DataFrame({"day": day, "taxi_x": x, "taxi_season": season,
                          "bike_x": np.roll(x, 2) + season + rng.normal(scale=0.1, size=400), "bike_same": 4.0})
    frame.loc[::17, "bike_x"] = np.nan
    return frame.drop(index=range(50, 55))


@pytest.fixture(scope="module")
def panel(spark, days):
    rows = [tuple(None if v != v else v for v in r) for r in days.itertuples(index=False)]
    return spark.createDataFrame(rows, "day date, taxi_x double, taxi_season double, bike_x double, bike_same double")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_hourly_panel_counts_every_timed_row(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = hourly_panel.run_hourly_city_panel(spark, folder).toPandas()
    assert not got.duplicated(["day", "hour"]).any() and got.hour.between(0, 23).all()
    assert got.taxi_trips.sum() == taxi.run_trips(spark, folder).count()
    crashes = read_raw(spark, folder, "collisions").toPandas()
    hour = pd.to_datetime(crashes.crash_time, format="%H:%M", errors="coerce").dt.hour
    day = pd.to_datetime(crashes.crash_date, format="%m/%d/%Y", errors="coerce")
    known = pd.DataFrame({"day": day.dt.date, "hour": hour}).dropna().value_counts()
    counted = got.dropna(subset="collisions").set_index(["day", "hour"]).collisions
    assert {(d, int(h)): n for (d, h), n in known.items()} == counted.to_dict()


def test_hours_as_written(spark):
    rows = [("01/02/2015 12:00:00 AM", "1/2/2015 0:05"), ("01/02/2015 12:30:00 PM", "2015-01-02 23:05:00.1230"),
            ("01/02/2015 11:59:59 PM", "1/2/2015 25:00"), ("01/02/2015", None)]
    got = spark.createDataFrame(rows, "us string, mixed string").select(
        hourly_panel.hour_from_us_time("us"), hourly_panel.hour_after_day("mixed")).collect()
    assert [tuple(r) for r in got] == [(0, 0), (12, 23), (23, None), (None, None)]


def test_zip_demand_by_hand(spark):
    trips = spark.createDataFrame(
        [("1/2/2015 0:05", "1", "2"), ("1/2/2015 0:05", "1", "2"), ("2016-03-01 10:00:00", "2", "9"), ("nan", "1", "1")],
        "start_time string, start_station_id string, end_station_id string")
    stations = spark.createDataFrame([("1", "10001"), ("1", "10001"), ("2", "10002"), ("9", " ")], "station_id string, zip string")
    got = {tuple(r) for r in zip_demand.trips_by_zip(trips, stations).select("year", "zip", "trips_started", "trips_ended").collect()}
    assert got == {(2015, "10001", 2, None), (2015, "10002", None, 2), (2016, "10002", 1, None)}
    readings = spark.createDataFrame(
        [("20150101", "51", "1", "9", "10", "T", "A"), ("20150101", "55", "1", "9", "20", "T", "A"),
         ("20150101", "151", "1", "9", "30", "0.5", "A"), ("20150101", "51", "1", "9", "99", "1", "B")],
        "obs_date string, obs_time string, wind_speed string, visibility string, temperature string, "
        "precipitation string, station_id string")
    zones = spark.createDataFrame([("10001", "A"), ("10002", "C")], "zip string, station_id string")
    rows = zip_demand.weather_by_zip(readings, zones).select("year", "zip", "mean_Temp", "mean_Prec").collect()
    assert [tuple(r) for r in rows] == [(2015, "10001", 22.5, 0.5)]


def test_keyed_features_carry_the_collision_export(spark, odd, scratch_dir):
    raw = {feed: read_raw(spark, odd, exports.KEYED_FEEDS[feed][0]) for feed in ("collisions", "property", "taxi")}
    got = exports.keyed_features(raw, f"{scratch_dir}/out").toPandas()
    totals = got[got.feed == "collisions"].pivot(index="key", columns="feature", values="value")
    expected = collisions.run_keyed_export(spark, odd).toPandas().set_index("key")
    pd.testing.assert_frame_equal(totals[expected.columns].sort_index(), expected.sort_index().astype(float), check_names=False)
    assert got[got.feed == "taxi"].key.str.endswith(",3,-1,-1,1").all()
    assert got[got.feed == "property"].key.str.fullmatch(r"[^,]+,-1,-1,-1,0,[^,]+,1").all()
    written = spark.read.option("header", "true").csv(f"{scratch_dir}/out/collisions")
    assert set(written.select("key").toPandas().key) == set(expected.index)
