"""The hourly city panel: every feed with a time of day on one row per hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.dates import hour_after_day, hour_from_clock, hour_from_us_time
from citygrid.functions.text import to_number
from citygrid.operators.aggregate import sort_chronological
from citygrid.plans import bike, collisions, crime, requests, taxi, weather
from citygrid.sources.tables import read_raw

COLUMNS = ["requests", "bike_trips", "collisions", "persons_injured", "complaints", "taxi_trips", "mean_Temp",
           "mean_Prec"]


def _per_hour(rows: DataFrame, day: Column, hour: Column, name: str, *more: Column) -> DataFrame:
    return rows.groupBy(day.alias("day"), hour.alias("hour")).agg(F.count(F.lit(1)).alias(name), *more)


def hourly_feeds(spark: SparkSession, location: str) -> list[DataFrame]:
    """Each feed's rows per day and hour as written; an unreadable day or time gives NULL."""
    raw = {feed.TABLE: read_raw(spark, location, feed.TABLE)
           for feed in (requests, bike, collisions, crime, taxi, weather)}
    return [
        _per_hour(raw[requests.TABLE], requests.day_column(), hour_from_us_time("created_date"), "requests"),
        _per_hour(raw[bike.TABLE], bike.day_column(), hour_after_day("start_time"), "bike_trips"),
        _per_hour(raw[collisions.TABLE], collisions.day_column(), hour_from_clock("crash_time", seconds=False),
                  "collisions", F.sum(to_number("persons_injured")).alias("persons_injured")),
        _per_hour(raw[crime.TABLE], crime.day_column(), hour_from_clock("cmplnt_fr_tm", seconds=True), "complaints"),
        _per_hour(taxi.trips(raw[taxi.TABLE]), F.col("day"), F.col("hour"), "taxi_trips"),
        weather.hourly(raw[weather.TABLE]).select("day", "hour", "mean_Temp", "mean_Prec"),
    ]


def hourly_city_panel(feeds: list[DataFrame]) -> DataFrame:
    """One row per known day and hour (0 to 23) of any feed; a feed without the hour gives NULL.

    The feeds have a row per hour at most, so they are stacked and grouped once instead of joined.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    return (stacked.filter(F.col("day").isNotNull() & F.col("hour").between(0, 23))
            .groupBy("day", "hour").agg(*[F.max(c).alias(c) for c in COLUMNS]))


def run_hourly_city_panel(spark: SparkSession, location: str) -> DataFrame:
    """How do traffic, crime, collisions, requests and weather compare within the day?"""
    return sort_chronological(hourly_city_panel(hourly_feeds(spark, location)), ["day", "hour"])
