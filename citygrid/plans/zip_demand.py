"""Bike demand and weather per year and zip, beside service requests and collision injuries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygrid.functions.text import is_blank
from citygrid.operators.align import join_on
from citygrid.plans import bike, collisions, requests, weather
from citygrid.plans.analyses import zip_year_activity
from citygrid.sources.tables import read_raw

KEY = ["year", "zip"]
WEATHER = ["mean_Temp", "mean_Prec"]


def trips_by_zip(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips started and ended per year of the start day and zip of the station.

    Trips are counted per station before stations get their zips, so a busy station is one row. A
    station without a zip, or not listed, belongs to no zip.
    """
    ends = F.explode(F.array(F.struct(F.col("start_station_id").alias("station_id"), F.lit(True).alias("starts")),
                             F.struct(F.col("end_station_id").alias("station_id"), F.lit(False).alias("starts"))))
    counted = (trips.select(F.year(bike.day_column()).alias("year"), ends.alias("end")).filter("year is not null")
               .groupBy("year", "end.station_id", "end.starts").agg(F.count(F.lit(1)).alias("n")))
    placed = stations.filter(~is_blank("zip")).select("station_id", "zip").distinct()
    return (counted.join(placed, "station_id").groupBy(*KEY)
            .agg(F.sum(F.when(F.col("starts"), F.col("n"))).alias("trips_started"),
                 F.sum(F.when(~F.col("starts"), F.col("n"))).alias("trips_ended")))


def weather_by_zip(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Yearly means of the hourly means of the station that stands for each zip."""
    yearly = (weather.station_hourly(readings).groupBy("station_id", F.year("day").alias("year"))
              .agg(*[f(c).alias(f"{name}_{c}") for c in WEATHER for name, f in (("sum", F.sum), ("n", F.count))]))
    return (zones.select("zip", "station_id").distinct().join(yearly, "station_id").groupBy(*KEY)
            .agg(*[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}")).alias(c) for c in WEATHER]))


def zip_year_bike_weather(activity: DataFrame, trips: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per year and zip with a request, a collision or a trip; what a zip lacks is NULL."""
    busy = join_on(activity, trips, KEY, how="full")
    return join_on(busy, conditions, KEY, how="left").select(
        F.col("year").cast("int").alias("year"), "zip", "requests", "TOTAL_PER_I", "TOTAL_CYC_I", "trips_started",
        "trips_ended", *WEATHER)


def run_zip_year_bike_weather(spark: SparkSession, location: str) -> DataFrame:
    """How does bike demand compare with requests, injuries and weather, by year and zip?"""
    activity = zip_year_activity(requests.clean(read_raw(spark, location, requests.TABLE)),
                                 collisions.daily_zip(read_raw(spark, location, collisions.TABLE)))
    return zip_year_bike_weather(
        activity, trips_by_zip(read_raw(spark, location, bike.TABLE), read_raw(spark, location, "bike_stations")),
        weather_by_zip(read_raw(spark, location, weather.TABLE), read_raw(spark, location, "weather_zones")))
