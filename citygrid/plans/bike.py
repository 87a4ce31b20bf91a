"""Bike-share trips: clean trips and daily station variety, duration and rider mix.

Start times come in several shapes by period (``M/d/yyyy H:mm``, ``MM/dd/yyyy HH:mm:ss``,
``yyyy-MM-dd HH:mm:ss[.ffff]``); the day is the calendar date written at the start, whatever the
shape. Missing stations and birth years (NULL, blank, ``nan``) are one ``NotSpecified`` value;
any other text, ``\\N`` included, is a value as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.dates import day_from_mixed
from citygrid.functions.text import fill_label, to_integer, to_number
from citygrid.operators.aggregate import category_counts, distinct_counts, sort_chronological
from citygrid.sources.tables import read_raw

TABLE = "bike_trips"

# Texts that mean "missing" besides NULL and blank.
MISSING = ("nan",)

DISTINCT_FEATURES = {"endStation": "end_station", "birthYear": "birth_year",
                     "startStation": "start_station"}
USER_TYPE_FEATURES = {"Customer": "Customer", "Subscriber": "Subscriber"}
# Gender code: 0 unknown, 1 male, 2 female.
GENDER_FEATURES = {"gender_unknown": 0, "male": 1, "female": 2}

FEATURES = (list(DISTINCT_FEATURES) + ["mean_tripDuration"] + list(USER_TYPE_FEATURES)
            + list(GENDER_FEATURES))


def day_column() -> F.Column:
    """The trip's start day, from any of the start-time shapes."""
    return day_from_mixed("start_time")


def clean(raw: DataFrame) -> DataFrame:
    """One typed trip per raw row, repeats kept."""
    return raw.select(
        day_column().alias("day"),
        to_number("trip_duration").alias("trip_duration"),
        fill_label("start_station_name", MISSING).alias("start_station"),
        fill_label("end_station_name", MISSING).alias("end_station"),
        "user_type",
        fill_label("birth_year", MISSING).alias("birth_year"),
        to_integer("gender").alias("gender"))


def daily(raw: DataFrame) -> DataFrame:
    """Features per start day; an unreadable start time forms the unknown-day row."""
    trips = clean(raw)
    return trips.groupBy("day").agg(
        *distinct_counts(DISTINCT_FEATURES),
        F.avg("trip_duration").alias("mean_tripDuration"),
        *category_counts("user_type", USER_TYPE_FEATURES),
        *category_counts("gender", GENDER_FEATURES),
    ).select("day", *FEATURES)


def daily_job(raw: DataFrame) -> DataFrame:
    return sort_chronological(daily(raw), ["day"])


def run_clean(spark: SparkSession, location: str) -> DataFrame:
    return clean(read_raw(spark, location, TABLE))


def run_daily(spark: SparkSession, location: str) -> DataFrame:
    return daily_job(read_raw(spark, location, TABLE))


# DuckDB statement stating what daily returns, over a view named bike_trips.
DAILY_SQL = """
WITH c AS (
  SELECT
    coalesce(try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d'),
             try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y'))::DATE AS day,
    try_cast(trim(trip_duration) AS DOUBLE) AS trip_duration,
    CASE WHEN start_station_name IS NULL OR trim(start_station_name) = '' OR start_station_name = 'nan'
         THEN 'NotSpecified' ELSE start_station_name END AS start_station,
    CASE WHEN end_station_name IS NULL OR trim(end_station_name) = '' OR end_station_name = 'nan'
         THEN 'NotSpecified' ELSE end_station_name END AS end_station,
    CASE WHEN birth_year IS NULL OR trim(birth_year) = '' OR birth_year = 'nan'
         THEN 'NotSpecified' ELSE birth_year END AS birth_year,
    user_type,
    try_cast(trim(gender) AS INTEGER) AS gender
  FROM bike_trips
)
SELECT day,
  count(DISTINCT end_station) AS endStation,
  count(DISTINCT birth_year) AS birthYear,
  count(DISTINCT start_station) AS startStation,
  avg(trip_duration) AS mean_tripDuration,
  count(*) FILTER (WHERE user_type = 'Customer') AS Customer,
  count(*) FILTER (WHERE user_type = 'Subscriber') AS Subscriber,
  count(*) FILTER (WHERE gender = 0) AS gender_unknown,
  count(*) FILTER (WHERE gender = 1) AS male,
  count(*) FILTER (WHERE gender = 2) AS female
FROM c
GROUP BY day
"""

# DuckDB statement stating what clean returns: one row per raw row.
CLEAN_SQL = """
SELECT
  coalesce(try_strptime(split_part(start_time, ' ', 1), '%Y-%m-%d'),
           try_strptime(split_part(start_time, ' ', 1), '%m/%d/%Y'))::DATE AS day,
  CASE WHEN isnan(try_cast(trim(trip_duration, ' \t\n\r\v\f') AS DOUBLE)) THEN NULL
       ELSE try_cast(trim(trip_duration, ' \t\n\r\v\f') AS DOUBLE) END AS trip_duration,
  CASE WHEN (start_station_name IS NULL OR trim(start_station_name, ' \t\n\r\v\f') = '') OR start_station_name = 'nan' THEN 'NotSpecified' ELSE start_station_name END AS start_station,
  CASE WHEN (end_station_name IS NULL OR trim(end_station_name, ' \t\n\r\v\f') = '') OR end_station_name = 'nan' THEN 'NotSpecified' ELSE end_station_name END AS end_station,
  user_type,
  CASE WHEN (birth_year IS NULL OR trim(birth_year, ' \t\n\r\v\f') = '') OR birth_year = 'nan' THEN 'NotSpecified' ELSE birth_year END AS birth_year,
  try_cast(trim(gender, ' \t\n\r\v\f') AS INTEGER) AS gender
FROM bike_trips
"""
