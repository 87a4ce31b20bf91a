"""Declared schemas of the raw feeds as they land, before any cleaning.

Fields are text exactly as exported, except identifiers, coordinates and landing times, which the
landing zone already types. Reading with these schemas (instead of inferring) keeps every run on
the same plan and makes a drifted export fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {"STRING": T.StringType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
          "TIMESTAMP_NTZ": T.TimestampNTZType()}


def _schema(spec: str) -> T.StructType:
    """``"name TYPE, name TYPE, ..."`` as a StructType of nullable fields."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SERVICE_REQUESTS = _schema(
    "request_id BIGINT, created_date STRING, closed_date STRING, agency STRING, agency_name STRING, "
    "complaint_type STRING, descriptor STRING, location_type STRING, incident_zip STRING, "
    "incident_address STRING, city STRING, status STRING, resolution_description STRING, "
    "borough STRING, school_city STRING, latitude DOUBLE, longitude DOUBLE, ingested_at TIMESTAMP_NTZ")

TAXI_LINES = _schema("source_file STRING, line_no BIGINT, line STRING")

EXPORT_LINES = _schema("source_file STRING, line_no BIGINT, feed STRING, line STRING")

BIKE_TRIPS = _schema(
    "trip_duration STRING, start_time STRING, stop_time STRING, start_station_id STRING, "
    "start_station_name STRING, start_station_latitude DOUBLE, start_station_longitude DOUBLE, "
    "end_station_id STRING, end_station_name STRING, end_station_latitude DOUBLE, "
    "end_station_longitude DOUBLE, bike_id STRING, user_type STRING, birth_year STRING, gender STRING")

COLLISIONS = _schema(
    "crash_date STRING, crash_time STRING, borough STRING, zip_code STRING, latitude DOUBLE, "
    "longitude DOUBLE, location STRING, on_street_name STRING, cross_street_name STRING, "
    "off_street_name STRING, persons_injured STRING, persons_killed STRING, "
    "pedestrians_injured STRING, pedestrians_killed STRING, cyclists_injured STRING, "
    "cyclists_killed STRING, motorists_injured STRING, motorists_killed STRING, "
    "contributing_factor_1 STRING, contributing_factor_2 STRING, collision_id BIGINT, "
    "vehicle_type_1 STRING, vehicle_type_2 STRING, ingested_at TIMESTAMP_NTZ")

CRIME_COMPLAINTS = _schema(
    "cmplnt_num BIGINT, cmplnt_fr_dt STRING, cmplnt_fr_tm STRING, cmplnt_to_dt STRING, "
    "cmplnt_to_tm STRING, rpt_dt STRING, ky_cd STRING, ofns_desc STRING, pd_cd STRING, "
    "crm_atpt_cptd_cd STRING, law_cat_cd STRING, juris_desc STRING, boro_nm STRING, "
    "addr_pct_cd STRING, loc_of_occur_desc STRING, prem_typ_desc STRING, latitude DOUBLE, "
    "longitude DOUBLE")

PROPERTY_ASSESSMENTS = _schema(
    "bble STRING, boro STRING, block STRING, lot STRING, easement STRING, owner STRING, "
    "bldgcl STRING, taxclass STRING, ltfront STRING, ltdepth STRING, ext STRING, stories STRING, "
    "fullval STRING, avland STRING, avtot STRING, exland STRING, extot STRING, excd1 STRING, "
    "staddr STRING, postcode STRING, exmptcl STRING, bldfront STRING, blddepth STRING, "
    "period STRING, year STRING, valtype STRING")

WEATHER_READINGS = _schema(
    "obs_date STRING, obs_time STRING, wind_speed STRING, visibility STRING, temperature STRING, "
    "precipitation STRING, station_id STRING")

CENSUS_INCOME = _schema(
    "geo_id STRING, id2 BIGINT, geography STRING, total_households BIGINT, "
    "households_with_earnings BIGINT, median_household_income DOUBLE, mean_earnings DOUBLE, "
    "mean_social_security DOUBLE")

BIKE_STATIONS = _schema("station_id STRING, zip STRING")

WEATHER_ZONES = _schema("zip STRING, station_id STRING")

# Table name in a landing folder -> declared schema.
RAW_TABLES = {
    "service_requests": SERVICE_REQUESTS,
    "taxi_lines": TAXI_LINES,
    "export_lines": EXPORT_LINES,
    "bike_trips": BIKE_TRIPS,
    "collisions": COLLISIONS,
    "crime_complaints": CRIME_COMPLAINTS,
    "property_assessments": PROPERTY_ASSESSMENTS,
    "weather_readings": WEATHER_READINGS,
    "census_income": CENSUS_INCOME,
    "bike_stations": BIKE_STATIONS,
    "weather_zones": WEATHER_ZONES,
}
