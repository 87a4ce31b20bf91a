"""Hand-worked rows for each feed's cleaning rules. All input rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from citygrid.functions.keys import day_zip_key, key_day, key_hour, key_zip, legacy_hour_key
from citygrid.plans import (analyses, bike, census, collisions, crime, requests, taxi,
                            weather)
from citygrid.sources.schemas import RAW_TABLES

D = dt.date


def raw(spark, table, rows):
    schema = RAW_TABLES[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_requests_rules(spark):
    base = dict(request_id=1, agency="NYPD", complaint_type="Noise", descriptor="Loud",
                location_type="Street", city="NEW YORK", status="Open", borough="MANHATTAN",
                school_city="X", ingested_at=dt.datetime(2015, 1, 2, 12))
    rows = [
        dict(base, created_date="01/02/2015 10:00:00 AM", incident_zip="10001"),
        dict(base, created_date="01/02/2015 11:00:00 PM", incident_zip="10001", descriptor="  ",
             location_type=None, city="", borough="BROOKLYN"),
        dict(base, created_date="01/02/2015 11:00:00 PM", incident_zip="10001", descriptor="NotSpecified"),
        dict(base, created_date="01/02/2015 01:00:00 PM", incident_zip="N/A", borough="Unspecified"),
        dict(base, created_date="01/02/2015 02:00:00 PM", incident_zip="nan", borough="Brooklyn"),
        dict(base, created_date="01/02/2015 03:00:00 PM", incident_zip=" "),
        dict(base, created_date="01/02/2015 03:00:00 PM", incident_zip="NA", borough="STATEN ISLAND"),
        dict(base, created_date="13/45/2015 03:00:00 PM", incident_zip="11211-0420"),
    ]
    got = by_key(requests.daily_zip(raw(spark, "service_requests", rows)), "day", "zip")
    assert set(got) == {(D(2015, 1, 2), "10001"), (D(2015, 1, 2), None), (D(2015, 1, 2), "NA"),
                        (None, "11211-0420")}
    z = got[(D(2015, 1, 2), "10001")]
    # 'Loud' and the merged blank / literal NotSpecified descriptor
    assert (z["cont_Descriptor"], z["cont_LocationType"], z["cont_City"]) == (2, 2, 2)
    assert (z["cont_MANHATTAN"], z["cont_BROOKLYN"]) == (2, 1)
    unknown = got[(D(2015, 1, 2), None)]
    assert (unknown["cont_unspecified"], unknown["cont_BROOKLYN"], unknown["cont_MANHATTAN"]) == (1, 0, 1)
    assert got[(D(2015, 1, 2), "NA")]["cont_STATENISLAND"] == 1


def test_bike_rules(spark):
    rows = [
        dict(trip_duration="600", start_time="2014-10-15 07:00:00.1234", start_station_name="A",
             end_station_name="B", user_type="Subscriber", birth_year="1980", gender="1"),
        dict(trip_duration=" 300 ", start_time="10/15/2014 08:00:25", start_station_name="A",
             end_station_name="nan", user_type="Customer", birth_year="nan", gender="0"),
        dict(trip_duration="x", start_time="10/15/2014 9:05", start_station_name="C",
             end_station_name="", user_type="Subscriber", birth_year="\\N", gender="2"),
        dict(trip_duration="120", start_time="9/1/2014 0:01", start_station_name="A",
             end_station_name="B", user_type="", birth_year=None, gender=" 0"),
    ]
    got = by_key(bike.daily(raw(spark, "bike_trips", rows)), "day")
    oct15 = got[(D(2014, 10, 15),)]
    assert (oct15["endStation"], oct15["birthYear"], oct15["startStation"]) == (2, 3, 2)
    assert oct15["mean_tripDuration"] == 450.0
    assert (oct15["Customer"], oct15["Subscriber"], oct15["gender_unknown"], oct15["male"],
            oct15["female"]) == (1, 2, 1, 1, 1)
    sep1 = got[(D(2014, 9, 1),)]
    assert (sep1["Customer"], sep1["Subscriber"], sep1["gender_unknown"]) == (0, 0, 1)


def test_collision_rules(spark):
    c = dict(crash_date="01/02/2015", collision_id=1, ingested_at=dt.datetime(2015, 1, 3))
    rows = [
        dict(c, zip_code="10001", persons_injured="2", cyclists_injured="1", persons_killed=" 0 "),
        dict(c, zip_code="10001", persons_injured="1", cyclists_injured="", persons_killed="x"),
        dict(c, zip_code="  ", persons_injured="3"),
        dict(c, crash_date="bad", zip_code=None, persons_injured="4"),
    ]
    df = raw(spark, "collisions", rows)
    got = by_key(collisions.daily_zip(df), "day", "zip")
    z = got[(D(2015, 1, 2), "10001")]
    assert (z["TOTAL_PER_I"], z["TOTAL_CYC_I"], z["TOTAL_PER_K"], z["TOTAL_MOT_I"]) == (3.0, 1.0, 0.0, None)
    assert got[(D(2015, 1, 2), None)]["TOTAL_PER_I"] == 3.0
    assert got[(None, None)]["TOTAL_PER_I"] == 4.0
    city = by_key(collisions.daily_city(df), "day")
    assert city[(D(2015, 1, 2),)]["TOTAL_PER_I"] == 6.0
    lines = {r.line for r in collisions.report_lines(collisions.daily_zip(df)).collect()}
    assert "2015,01,02,-1,2,10001,1\t3.00, 0.00, null, null,1.00, null, null, null" in lines
    keys = {r.key for r in collisions.keyed_export(collisions.daily_zip(df)).collect()}
    assert keys == {"2015,01,02,-1,2,10001,1", "2015,01,02,-1,2,-1,1", "-1,-1,-1,-1,2,-1,1"}


def test_crime_rules(spark):
    c = dict(cmplnt_num=1, juris_desc="CITY", law_cat_cd="FELONY", ky_cd="1", rpt_dt="01/02/2015")
    rows = [
        dict(c, cmplnt_num=1, cmplnt_fr_dt="01/02/2015", ofns_desc="ROBBERY", crm_atpt_cptd_cd="COMPLETED",
             boro_nm="BRONX", prem_typ_desc="STREET"),
        dict(c, cmplnt_num=2, cmplnt_fr_dt="01/02/2015", ofns_desc="nan", crm_atpt_cptd_cd="ATTEMPTED",
             law_cat_cd="MISDEMEANOR", boro_nm="STATEN ISLAND", prem_typ_desc=""),
        dict(c, cmplnt_num=3, cmplnt_fr_dt="", ofns_desc="FRAUD", crm_atpt_cptd_cd="nan",
             law_cat_cd="VIOLATION", juris_desc="TRANSIT", boro_nm="nan", prem_typ_desc="SHOP"),
        dict(c, cmplnt_num=4, cmplnt_fr_dt="03/04/1999", ofns_desc="FRAUD", boro_nm="QUEENS"),
    ]
    got = by_key(crime.daily(raw(spark, "crime_complaints", rows)), "day")
    d = got[(D(2015, 1, 2),)]
    assert (d["PREM_TYP_DESC"], d["JURIS_DESC"], d["OFNS_DESC"]) == (2, 1, 2)
    assert (d["BRONX"], d["STATEN_ISLAND"], d["COMPLETED"], d["ATTEMPTED"], d["FELONY"], d["MISDEMEANOR"]) == (1, 1, 1, 1, 1, 1)
    u = got[(None,)]
    assert (u["BRONX"], u["COMPLETED"], u["ATTEMPTED"], u["VIOLATION"]) == (0, 0, 0, 1)
    assert (D(1999, 3, 4),) in got


def test_weather_rules(spark):
    w = dict(obs_date="20150102", station_id="S1")
    rows = [
        dict(w, obs_time="5", wind_speed="2", visibility="1001", temperature=" 10 ", precipitation="0"),
        dict(w, obs_time="51", wind_speed="4", visibility="", temperature="12", precipitation="T"),
        dict(w, obs_time="951", wind_speed="6", visibility="8000", temperature="14", precipitation="1"),
        dict(w, obs_time="1451", wind_speed="8", visibility=None, temperature="M", precipitation="0"),
        dict(w, obs_time="2400", wind_speed="1", visibility="1", temperature="1", precipitation="0"),
        dict(w, obs_time="12345", wind_speed="1", visibility="1", temperature="1", precipitation="0"),
    ]
    df = raw(spark, "weather_readings", rows)
    filled = by_key(weather.hourly(df), "day", "hour")
    day = D(2015, 1, 2)
    assert set(filled) == {(day, 0), (day, 9), (day, 14), (day, 24), (day, None)}
    assert filled[(day, 0)]["mean_Visb"] == 5500.0 and filled[(day, 0)]["mean_Temp"] == 11.0
    assert filled[(day, 0)]["mean_Prec"] == 0.0
    assert filled[(day, 14)]["mean_Visb"] == 9999.0 and filled[(day, 14)]["mean_Temp"] is None
    unfilled = by_key(weather.hourly(df, visibility_fill=None), "day", "hour")
    assert unfilled[(day, 0)]["mean_Visb"] == 1001.0 and unfilled[(day, 14)]["mean_Visb"] is None
    daily = by_key(weather.daily(df), "day")
    assert daily[(day,)]["mean_Spd"] == pytest.approx((3 + 6 + 8 + 1 + 1) / 5)


def test_census_zip_text(spark):
    rows = [dict(geo_id="a", id2=501, geography="x", total_households=1),
            dict(geo_id="b", id2=10001, geography="y", total_households=2),
            dict(geo_id="c", id2=1234567, geography="z", total_households=3)]
    got = [r.zip for r in census.by_zip(raw(spark, "census_income", rows)).collect()]
    assert got == ["00501", "10001", "1234567"]


def test_keys_round_trip(spark):
    df = spark.createDataFrame([(D(2015, 1, 2), "10001", 7), (None, None, None), (D(2016, 12, 31), "11211 ", 23)],
                               "day date, zip string, hour int")
    out = df.select("day", "zip", "hour", day_zip_key("day", "zip").alias("k"),
                    legacy_hour_key("day", "hour").alias("h")).select(
        "day", "zip", "hour", key_day("k").alias("kd"), key_zip("k").alias("kz"), key_hour("k").alias("kh"),
        key_day("h").alias("hd"), key_hour("h").alias("hh"), key_zip("h").alias("hz")).collect()
    for r in out:
        assert (r.kd, r.kz, r.kh) == (r.day, r.zip, None)
        assert (r.hd, r.hh, r.hz) == (r.day, r.hour, None)


def test_weather_crime_daily_scaling(spark):
    weather_daily = spark.createDataFrame([(D(2015, 1, 1), 30.0, 10.0), (D(2015, 1, 2), 50.0, 20.0),
                                           (D(2015, 1, 3), 70.0, None), (None, 1.0, 1.0)],
                                          "day date, mean_Temp double, mean_Visb double")
    crime_daily = spark.createDataFrame([(D(2015, 1, 1), 1, 2, 3, 4, 5), (D(2015, 1, 2), 1, 1, 1, 1, 1),
                                         (D(2015, 1, 3), 0, 0, 0, 0, 9), (None, 7, 7, 7, 7, 7)],
                                        "day date, BRONX long, BROOKLYN long, MANHATTAN long, QUEENS long, STATEN_ISLAND long")
    got = by_key(analyses.weather_crime_daily(weather_daily, crime_daily), "day")
    assert set(got) == {(D(2015, 1, 1),), (D(2015, 1, 2),), (D(2015, 1, 3),)}
    assert [got[(D(2015, 1, d),)]["mean_Visb_norm"] for d in (1, 2, 3)] == [0.0, 1.0, None]
    bands = by_key(analyses.crime_by_temperature(weather_daily, crime_daily, [40, 55]), "band_lo", "band_hi")
    assert bands[(None, 40.0)]["days"] == 1 and bands[(40.0, 55.0)]["BRONX"] == 1
    assert bands[(55.0, None)]["STATEN_ISLAND"] == 9
    yearly = analyses.weather_crime_calendar(weather_daily, crime_daily, "year").collect()
    assert [(r.year, r.STATEN_ISLAND, r.mean_Temp) for r in yearly] == [(2015, 15, 50.0)]


def test_taxi_layouts(spark):
    old_header = ",".join(f"o{i}" for i in range(19))
    new_header = ",".join(f"n{i}" for i in range(17))
    old = "1,2015-01-02 10:00:00,2015-01-02 10:30:59,2,3.0" + "".join(f",{i}" for i in range(5, 19))
    new = "2,2017-01-02 10:00:00,2017-01-02 10:05:00,1,1.5" + "".join(f",{i}" for i in range(5, 17))
    rows = [("old.csv", 1, old_header), ("old.csv", 2, old), ("old.csv", 3, old_header), ("old.csv", 4, ""),
            ("new.csv", 1, new_header), ("new.csv", 2, new), ("new.csv", 3, "2,2017/01-02 10:00:00,x" + ",y" * 14),
            ("new.csv", 4, "cut,off")]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    trips = {r.source_file: r for r in taxi.trips(lines).collect()}
    assert (trips["old.csv"].fare, trips["old.csv"].tip, trips["old.csv"].trip_time) == (12.0, 15.0, 30.0)
    assert (trips["new.csv"].fare, trips["new.csv"].tip, trips["new.csv"].trip_time) == (10.0, 13.0, 5.0)
    bad = {(r.line_no, r.reason) for r in taxi.invalid_lines(lines).collect()}
    assert bad == {(3, "bad_time"), (4, "short")}
